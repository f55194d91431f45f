"""DuckDB SQL equivalent of the ``streaming.scoring`` output after all input has been processed."""

from shelfcast.plans.scoring_sql import ACCEPTED_PREDICTIONS, REQUEST_ADMISSION

STREAM_SCORE_REQUESTS = f"""
SELECT arrival_no, outcome, predictions FROM ({REQUEST_ADMISSION})
LEFT JOIN (SELECT arrival_no, list(prediction ORDER BY row_index) AS predictions
           FROM ({ACCEPTED_PREDICTIONS}) GROUP BY arrival_no) USING (arrival_no)"""
