"""DuckDB SQL equivalents of ``plans.monitoring`` under default settings."""

from shelfcast.functions.metrics_sql import DEMAND_SEGMENT, ERROR_METRICS
from shelfcast.plans.logs_sql import ATTACH_ROW_KEYS, LABELLED_OBSERVATIONS
from shelfcast.plans.scoring_sql import RECORD_FIELDS

# Reference observations are assigned to window -1.
WINDOWED_OBSERVATIONS = f"""
SELECT *, CASE log_name WHEN 'reference' THEN -1 ELSE
    (epoch_us(event_time) - min(epoch_us(event_time)) OVER (PARTITION BY model_version, log_name)) // 604800000000
    END::INT AS window_no
FROM ({LABELLED_OBSERVATIONS}) WHERE log_name IN ('reference', 'live')"""

WINDOW_ACCURACY = f"""
SELECT * REPLACE (CASE WHEN labelled_rows >= 30 THEN mae END AS mae,
                  CASE WHEN labelled_rows >= 30 THEN rmse END AS rmse,
                  CASE WHEN labelled_rows >= 30 THEN wape END AS wape)
FROM (SELECT model_version, window_no, count(*) AS row_count, count(actual) AS labelled_rows,
             min(event_time) AS first_time, max(event_time) AS last_time, {ERROR_METRICS}
      FROM ({WINDOWED_OBSERVATIONS}) GROUP BY model_version, window_no)"""

OBSERVATION_WINDOWS = f"SELECT * FROM ({WINDOW_ACCURACY}) WHERE window_no >= 0"

LIVE_SEGMENT_ERRORS = f"""
WITH labelled AS (SELECT * FROM ({WINDOWED_OBSERVATIONS}) WHERE actual IS NOT NULL),
cutoffs AS (SELECT model_version, floor(round(quantile_cont(actual, 0.95), 9))::BIGINT AS high_cutoff
            FROM labelled WHERE window_no = -1 GROUP BY model_version)
SELECT model_version, window_no, high_cutoff, {DEMAND_SEGMENT} AS segment, count(*) AS row_count, {ERROR_METRICS},
       avg(actual) AS mean_actual, avg(prediction) AS mean_prediction, avg(prediction - actual) AS bias
FROM labelled JOIN cutoffs USING (model_version) WHERE window_no >= 0 GROUP BY ALL"""

WORST_LIVE_SKUS = f"""
WITH totals AS (
    SELECT model_version, sku_id, count(*) AS row_count, sum(abs(prediction - actual)) AS total_absolute_error
    FROM ({LABELLED_OBSERVATIONS}) JOIN ({ATTACH_ROW_KEYS}) USING (request_id, row_index, model_version, prediction)
    WHERE log_name = 'live' AND actual IS NOT NULL AND key_status = 'mapped' GROUP BY ALL
)
SELECT model_version,
       (row_number() OVER (PARTITION BY model_version ORDER BY round(total_absolute_error, 6) DESC, sku_id))::INT
           AS rank_no,
       sku_id, row_count, total_absolute_error
FROM totals QUALIFY rank_no <= 10"""

# Map each observation's value for every reference feature of its model version to a bin or category.
PLACED_VALUES = f"""
WITH records AS (SELECT line_no AS id, model_version, window_no, features AS record FROM ({WINDOWED_OBSERVATIONS})),
fields AS ({RECORD_FIELDS}),
known AS (
    SELECT model_version, feature_name,
           CASE WHEN bool_or(kind <> 'NULL') AND bool_and(kind = 'NULL' OR coalesce(isfinite(number), false))
                THEN quantile_cont(number, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) END AS deciles
    FROM fields JOIN records USING (id, model_version) WHERE window_no = -1 GROUP BY ALL
),
binned AS (SELECT *, list_sort(list_distinct([round(edge, 9) FOR edge IN deciles])) AS edges FROM known)
SELECT model_version, window_no, feature_name, edges,
       CASE WHEN isfinite(number) THEN len([edge FOR edge IN edges IF edge <= number]) ELSE -1 END::INT AS bin_no,
       coalesce(content::VARCHAR, 'null') AS category_json
FROM records JOIN binned USING (model_version) LEFT JOIN fields USING (id, model_version, feature_name)"""

BIN_SHARES = f"""
WITH placed AS (SELECT * FROM ({PLACED_VALUES}) WHERE edges IS NOT NULL),
bins AS (SELECT *, unnest(range(-1, len(edges) + 1))::INT AS bin_no
         FROM (SELECT model_version, window_no, feature_name, edges, count(*) AS total FROM placed GROUP BY ALL)),
filled AS (SELECT model_version, window_no, feature_name, bin_no, count(*) AS hits FROM placed GROUP BY ALL)
SELECT *, coalesce(hits, 0) AS row_count, row_count / total AS row_share
FROM bins LEFT JOIN filled USING (model_version, window_no, feature_name, bin_no)"""

NUMERIC_REFERENCE_BINS = f"""
SELECT model_version, feature_name, bin_no, CASE WHEN bin_no > 0 THEN edges[bin_no] END AS lower_edge,
       CASE WHEN bin_no >= 0 THEN edges[bin_no + 1] END AS upper_edge, row_count, row_share
FROM ({BIN_SHARES}) WHERE window_no = -1"""

CATEGORY_SHARES = f"""
SELECT model_version, window_no, feature_name, category_json, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, window_no, feature_name) AS row_share
FROM ({PLACED_VALUES}) WHERE edges IS NULL GROUP BY model_version, window_no, feature_name, category_json"""

CATEGORICAL_REFERENCE_SHARES = (
    f"SELECT * EXCLUDE (window_no) FROM ({CATEGORY_SHARES}) WHERE window_no = -1"
)

PSI_DRIFT = f"""
WITH shares AS (SELECT *, greatest(row_share, 1e-6) AS raised FROM ({BIN_SHARES}))
SELECT model_version, q.window_no, feature_name, q.total AS row_count,
       round_even(sum((q.raised - p.raised) * ln(q.raised / p.raised)), 6) AS psi, psi >= 0.2 AS drifted
FROM shares q JOIN shares p USING (model_version, feature_name, bin_no)
WHERE p.window_no = -1 AND q.window_no >= 0 GROUP BY model_version, q.window_no, feature_name, q.total"""

TVD_DRIFT = f"""
WITH shares AS ({CATEGORY_SHARES})
SELECT model_version, q.window_no, feature_name, sum(q.row_count)::BIGINT AS row_count,
       round_even(sum(greatest(q.row_share - coalesce(p.row_share, 0), 0))::DECIMAL(18, 13), 6)::DOUBLE AS tvd,
       tvd >= 0.2 AS drifted
FROM (FROM shares WHERE window_no >= 0) q
LEFT JOIN (FROM shares WHERE window_no = -1) p USING (model_version, feature_name, category_json)
GROUP BY model_version, q.window_no, feature_name"""

DRIFT_SCORES = f"""
SELECT model_version, window_no, feature_name, 'psi' AS metric_name, row_count, psi AS score, drifted FROM ({PSI_DRIFT})
UNION ALL SELECT model_version, window_no, feature_name, 'tvd', row_count, tvd, drifted FROM ({TVD_DRIFT})"""

BUILD_DRIFT_REFERENCE = f"""
SELECT model_version, row_count, labelled_rows, first_time AS period_start, last_time AS period_end,
       labelled_rows >= 30 AS usable, mae, rmse, wape, numeric_features, categorical_features
FROM ({WINDOW_ACCURACY})
JOIN (SELECT model_version, (count(DISTINCT feature_name) FILTER (edges IS NOT NULL))::INT AS numeric_features,
             (count(DISTINCT feature_name) FILTER (edges IS NULL))::INT AS categorical_features
      FROM ({PLACED_VALUES}) GROUP BY model_version) USING (model_version)
WHERE window_no = -1"""

WINDOW_STREAKS = f"""
WITH accuracy AS ({WINDOW_ACCURACY}),
judged AS (
    SELECT live.*, coalesce(live.mae >= 1.25 * usual.mae AND live.mae - usual.mae >= 2, false) AS degraded
    FROM accuracy live JOIN accuracy usual USING (model_version)
    WHERE live.window_no >= 0 AND usual.window_no = -1 AND usual.labelled_rows >= 30
),
runs AS (SELECT *, window_no - row_number() OVER (PARTITION BY model_version, degraded ORDER BY window_no) AS run
         FROM judged)
SELECT *, max(window_no) OVER (PARTITION BY model_version) AS newest,
       (count(*) FILTER (degraded) OVER (PARTITION BY model_version, degraded, run ORDER BY window_no))::INT AS streak
FROM runs"""

DEGRADATION_STREAKS = f"""
SELECT model_version, min(window_no) AS first_window, max(window_no) AS last_window, count(*)::INT AS window_count,
       max(mae) AS peak_mae, window_count >= 2 AND last_window = newest AS calls_for_retraining
FROM ({WINDOW_STREAKS}) WHERE degraded GROUP BY model_version, run, newest"""

DRIFT_CHECK = f"""
WITH moved AS (SELECT model_version, window_no, list(feature_name ORDER BY feature_name) AS names
               FROM ({DRIFT_SCORES}) WHERE drifted AND row_count >= 30 GROUP BY ALL)
SELECT model_version, window_no, row_count, labelled_rows, mae, coalesce(names, []) AS drifted_features,
       row_count >= 30 AND labelled_rows < 30 AS labels_pending,
       list_where(['data_drift', 'performance_degradation', 'suspected_concept_drift'],
                  [names IS NOT NULL, degraded, degraded AND names IS NULL]) AS alerts,
       CASE WHEN row_count < 30 THEN 'insufficient_data' WHEN len(alerts) > 0 THEN 'alert' ELSE 'ok' END
           AS window_status,
       streak
FROM ({WINDOW_STREAKS}) LEFT JOIN moved USING (model_version, window_no)"""
