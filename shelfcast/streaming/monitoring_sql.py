"""DuckDB SQL equivalents of the ``streaming.monitoring`` results after all input has been processed."""

from shelfcast.plans.logs_sql import LABELLED_OBSERVATIONS, OBSERVATIONS
from shelfcast.plans.monitoring_sql import DRIFT_SCORES, WINDOW_STREAKS

STREAM_UNIQUE_OBSERVATIONS = f"""
SELECT request_id, row_index, line_no, model_version, event_time, prediction FROM ({OBSERVATIONS})"""

STREAM_LABEL_JOIN = f"""
SELECT request_id, row_index, model_version, event_time, prediction, CASE WHEN in_time THEN actual END AS actual,
       CASE WHEN in_time THEN observed_time END AS observed_time
FROM (SELECT *, observed_time <= event_time + INTERVAL 720 HOURS AS in_time FROM ({LABELLED_OBSERVATIONS}))"""

STREAM_FEATURE_DRIFT = DRIFT_SCORES

STREAM_RETRAIN_TRIGGER = f"""
SELECT model_version, window_no AS last_window, mae AS last_mae,
       (count(*) FILTER (degraded) OVER (PARTITION BY model_version))::INT AS degraded_windows,
       streak, streak >= 2 AS retrain_trigger
FROM ({WINDOW_STREAKS}) QUALIFY window_no = newest"""
