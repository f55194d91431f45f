"""DuckDB SQL equivalents of the ``plans.retraining`` results that need no model fitting, under default settings."""

from shelfcast.plans.logs_sql import (
    LABELLED_OBSERVATIONS,
    OBSERVATION_IDENTITY,
    REPLAYED_OBSERVATIONS,
)
from shelfcast.plans.monitoring_sql import DRIFT_CHECK, WINDOW_ACCURACY, WINDOW_STREAKS
from shelfcast.plans.scoring_sql import RECORD_FIELDS

SPLIT_OBSERVATIONS = f"""
WITH dated AS (SELECT *, epoch_us(event_time) // 86400000000 AS day_no FROM ({LABELLED_OBSERVATIONS})
               WHERE log_name = 'live' AND actual IS NOT NULL),
cuts AS (
    SELECT model_version, to_timestamp(86400 * day_no) AS cut_time
    FROM (SELECT DISTINCT model_version, day_no FROM dated)
    WINDOW dates AS (PARTITION BY model_version)
    QUALIFY count(*) OVER dates >= 3 AND row_number() OVER (dates ORDER BY day_no) - 1 = 4 * count(*) OVER dates // 5
)
SELECT *, CASE WHEN event_time >= cut_time THEN 'holdout' WHEN event_time + INTERVAL 168 HOURS < cut_time THEN 'train'
               ELSE 'embargo' END AS split_role
FROM dated JOIN cuts USING (model_version)"""

EMBARGO_SPLIT = f"""
SELECT request_id, row_index, model_version, event_time, cut_time, split_role FROM ({SPLIT_OBSERVATIONS})"""

DAILY_MONITORING_RUN = f"""
WITH versions AS (
    SELECT model_version, sum(live_rows)::BIGINT AS live_rows, count(*) AS identities, bool_and(real_data) AS real_data
    FROM ({OBSERVATION_IDENTITY}) GROUP BY model_version
),
findings AS (
    SELECT model_version, count(*)::INT AS windows, (count(*) FILTER (window_status = 'alert'))::INT AS alerting,
           arg_max(streak, window_no) AS streak
    FROM ({DRIFT_CHECK}) GROUP BY model_version
)
SELECT model_version, live_rows,
       CASE WHEN windows IS NULL THEN 'no_reference' WHEN identities > 1 THEN 'mixed_identity'
            WHEN NOT real_data THEN 'not_real_data' ELSE 'checked' END AS run_status,
       CASE WHEN run_status = 'checked' THEN windows END AS window_count,
       CASE WHEN run_status = 'checked' THEN alerting END AS alert_windows,
       CASE WHEN run_status = 'checked' THEN streak END AS last_streak,
       coalesce(last_streak >= 2, false) AS retrain_trigger
FROM versions LEFT JOIN findings USING (model_version) WHERE live_rows > 0"""

MATURE_RETRAIN_TRIGGER = f"""
WITH status AS (SELECT model_version, run_status FROM ({DAILY_MONITORING_RUN})),
windows AS (
    SELECT *, max(window_no) FILTER (labelled_rows >= 30) OVER (PARTITION BY model_version) AS judged
    FROM ({WINDOW_STREAKS}) JOIN status USING (model_version) WHERE run_status = 'checked'
),
findings AS (
    SELECT model_version, max(usual.mae) AS reference_mae, max(judged) AS judged_window,
           max(windows.mae) FILTER (windows.window_no = judged) AS judged_mae,
           (count(*) FILTER (windows.window_no > coalesce(judged, -1)))::INT AS pending_windows,
           coalesce(max(streak) FILTER (windows.window_no = judged), 0) AS streak
    FROM windows JOIN ({WINDOW_ACCURACY}) usual USING (model_version) WHERE usual.window_no = -1 GROUP BY model_version
)
SELECT *, coalesce(streak >= 2, false) AS retrain_trigger FROM status LEFT JOIN findings USING (model_version)"""

# The retraining output columns that do not depend on the fitted challenger.
RETRAINING_OUTCOMES = f"""
WITH split AS ({SPLIT_OBSERVATIONS}),
records AS (SELECT line_no AS id, model_version, features AS record FROM split),
evidence AS (
    SELECT split.model_version, count(*) AS total, count(*) FILTER (split_role = 'train') AS train,
           count(*) FILTER (split_role = 'holdout') AS holdout,
           bool_or(json_keys(split.features) IS DISTINCT FROM [spec.feature_name FOR spec IN feature_specs]
                   OR (split_role = 'holdout' AND mismatch)) AS strays,
           avg(abs(replayed - actual)) FILTER (split_role = 'holdout') AS mae
    FROM split LEFT JOIN model_bundles USING (model_version) LEFT JOIN ({REPLAYED_OBSERVATIONS}) USING (line_no)
    GROUP BY split.model_version
),
judged AS (
    SELECT *, CASE
        WHEN NOT retrain_trigger THEN 'not_triggered'
        WHEN (total >= 100 AND train >= 50 AND holdout >= 20) IS NOT TRUE THEN 'too_few_rows'
        WHEN model_version IN (SELECT model_version FROM ({RECORD_FIELDS}) WHERE isfinite(number) IS NOT TRUE)
        THEN 'non_numeric_features'
        WHEN strays THEN 'replay_mismatch' ELSE 'trained' END AS outcome
    FROM ({DAILY_MONITORING_RUN}) LEFT JOIN evidence USING (model_version)
)
SELECT model_version, outcome, coalesce(train, 0) AS train_rows, coalesce(holdout, 0) AS holdout_rows,
       CASE WHEN outcome = 'trained' THEN mae END AS champion_mae
FROM judged"""
