"""DuckDB SQL equivalents of ``plans.logs`` under default settings."""

from shelfcast.plans.preparation_sql import (
    DENSE_DAILY_PANEL,
    DENSE_PANEL_FEATURES,
    PREPARE_DEMAND_PANEL,
)
from shelfcast.plans.scoring_sql import NUMBER_TYPES, RECORD_PREDICTIONS

OFFSET_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)

VALIDATED_LOG = f"""
WITH checked AS (
    SELECT *, CASE WHEN regexp_full_match(logged_at, '{OFFSET_TIMESTAMP_PATTERN}') THEN try_cast(logged_at AS TIMESTAMPTZ) END
                  AS event_time,
           CASE WHEN event_time IS NULL THEN 'bad_time'
                WHEN coalesce(len(json_keys(CASE WHEN json_valid(features) THEN features END)), 0) = 0
                THEN 'bad_features'
                WHEN isfinite(prediction) IS NOT TRUE THEN 'bad_prediction' END AS fault
    FROM prediction_log
)
SELECT *, coalesce(fault, CASE WHEN line_no = min(line_no) OVER (PARTITION BY request_id, row_index, fault)
                               THEN 'accepted' ELSE 'duplicate' END) AS verdict
FROM checked"""

INGEST_PREDICTION_LOG = (
    f"SELECT line_no, request_id, row_index, event_time, verdict FROM ({VALIDATED_LOG})"
)

OBSERVATIONS = f"SELECT * EXCLUDE (fault, verdict) FROM ({VALIDATED_LOG}) WHERE verdict = 'accepted'"

VALIDATED_LABELS = f"""
WITH checked AS (
    SELECT delayed_labels.*,
           CASE WHEN regexp_full_match(observed_at, '{OFFSET_TIMESTAMP_PATTERN}') THEN try_cast(observed_at AS TIMESTAMPTZ) END
               AS observed_time,
           CASE WHEN request_id IS NULL OR row_index IS NULL THEN 'bad_key'
                WHEN (isfinite(actual) AND actual >= 0) IS NOT TRUE THEN 'bad_actual'
                WHEN observed_time IS NULL THEN 'bad_time' WHEN event_time IS NULL THEN 'orphan'
                WHEN observed_time < event_time + INTERVAL 168 HOURS THEN 'premature' END AS fault
    FROM delayed_labels LEFT JOIN ({OBSERVATIONS}) USING (request_id, row_index)
)
SELECT *, coalesce(fault, CASE WHEN line_no = min(line_no) OVER (PARTITION BY request_id, row_index, fault)
                               THEN 'accepted' ELSE 'duplicate' END) AS verdict
FROM checked"""

INGEST_DELAYED_LABELS = f"SELECT line_no, request_id, row_index, observed_time, verdict FROM ({VALIDATED_LABELS})"

LABELLED_OBSERVATIONS = f"""
SELECT logged.*, actual, observed_time FROM ({OBSERVATIONS}) logged
LEFT JOIN (SELECT * FROM ({VALIDATED_LABELS}) WHERE verdict = 'accepted') USING (request_id, row_index)"""

JOIN_DELAYED_LABELS = f"""
SELECT request_id, row_index, model_version, event_time, prediction, actual, observed_time,
       abs(prediction - actual) AS absolute_error
FROM ({LABELLED_OBSERVATIONS})"""

OBSERVATION_IDENTITY = f"""
SELECT model_version, model_name, data_kind, array_to_string(json_keys(features), ',') AS feature_names,
       count(*) FILTER (log_name = 'reference') AS reference_rows, count(*) FILTER (log_name = 'live') AS live_rows,
       count(*) OVER (PARTITION BY model_version) = 1 AS consistent, data_kind = 'group_project' AS real_data
FROM ({OBSERVATIONS}) GROUP BY model_version, model_name, data_kind, feature_names"""

REPLAYED_OBSERVATIONS = f"""
WITH logged AS ({OBSERVATIONS}), records AS (SELECT line_no AS id, model_version, features AS record FROM logged)
SELECT logged.*, again.prediction AS replayed, abs(replayed - logged.prediction) AS difference,
       difference > 1e-5 + 1e-5 * abs(logged.prediction) AS mismatch
FROM logged JOIN ({RECORD_PREDICTIONS}) again ON again.id = logged.line_no"""

REPLAY_LOGGED_PREDICTIONS = f"""
SELECT model_version, count(*) AS row_count, count(*) FILTER (mismatch) AS mismatch_rows,
       max(difference) AS max_difference, avg(replayed) AS mean_replayed, mismatch_rows = 0 AS reproduced
FROM ({REPLAYED_OBSERVATIONS}) GROUP BY model_version"""

RECONCILE_RECEIPTS = f"""
WITH lines AS (
    SELECT true AS sent, request_id, position::INT AS row_index, model_name, model_version,
           sent_records[position + 1] AS features, predictions[position + 1] AS prediction
    FROM (SELECT *, unnest(range(len(predictions))) AS position FROM client_receipts)
    UNION ALL SELECT false, request_id, row_index, model_name, model_version, features, prediction FROM prediction_log
),
contents AS (
    SELECT features, list([field.key, CASE WHEN field.type IN {NUMBER_TYPES} THEN field.value::VARCHAR::DOUBLE::VARCHAR
                                           ELSE field.value::VARCHAR END] ORDER BY field.key) AS content
    FROM (SELECT DISTINCT features FROM lines), json_each(CASE WHEN json_valid(features) THEN features END) field
    WHERE ltrim(features) LIKE '{{%' GROUP BY features
),
sides AS (
    SELECT sent, request_id, row_index, count(*) AS copies, min([model_name, model_version]) AS model,
           min(content) AS content, min(prediction) AS prediction
    FROM lines LEFT JOIN contents USING (features) GROUP BY sent, request_id, row_index
)
SELECT request_id, row_index, kept.copies AS receipt_count, coalesce(logged.copies, 0) AS event_count,
       CASE WHEN kept.copies > 1 THEN 'duplicate_receipt' WHEN logged.copies IS NULL THEN 'missing'
            WHEN logged.copies > 1 THEN 'duplicate_event' WHEN kept.model <> logged.model THEN 'identity_mismatch'
            WHEN (kept.content = logged.content) IS NOT TRUE THEN 'feature_mismatch'
            WHEN (abs(kept.prediction - logged.prediction) < 1e-5) IS NOT TRUE THEN 'prediction_mismatch'
            ELSE 'matched' END AS outcome
FROM (FROM sides WHERE sent) kept LEFT JOIN (FROM sides WHERE NOT sent) logged USING (request_id, row_index)"""

ROW_KEYS = """
SELECT DISTINCT * FROM (
    SELECT request_id, unnest(range(len(row_keys)))::INT AS row_index, unnest(row_keys, max_depth := 2)
    FROM client_receipts
) WHERE sku_id IS NOT NULL AND forecast_origin_date IS NOT NULL"""

ATTACH_ROW_KEYS = f"""
SELECT request_id, row_index, model_version, prediction,
       CASE count(sku_id) WHEN 0 THEN 'unmapped' WHEN 1 THEN 'mapped' ELSE 'ambiguous' END AS key_status,
       CASE count(sku_id) WHEN 1 THEN min(sku_id) END AS sku_id,
       CASE count(sku_id) WHEN 1 THEN min(forecast_origin_date) END AS forecast_origin_date
FROM ({OBSERVATIONS}) LEFT JOIN ({ROW_KEYS}) USING (request_id, row_index)
GROUP BY request_id, row_index, model_version, prediction"""

FEATURES_FOR_REQUESTED_KEYS = f"""
WITH dense AS ({DENSE_DAILY_PANEL}),
spans AS (SELECT sku_id, min(sale_date) AS first_day, max(sale_date) AS last_day FROM dense GROUP BY sku_id),
described AS (SELECT * FROM ({DENSE_PANEL_FEATURES}) WHERE days_since_first_sale >= 28)
SELECT sku_id, forecast_origin_date,
       CASE WHEN first_day IS NULL THEN 'unknown_sku'
            WHEN forecast_origin_date NOT BETWEEN first_day AND last_day THEN 'outside_history'
            WHEN forecast_origin_date < first_day + 28 THEN 'short_history' ELSE 'ok' END AS coverage,
       described.* EXCLUDE (sku_id, forecast_origin_date)
FROM (SELECT DISTINCT sku_id, forecast_origin_date FROM ({ROW_KEYS}))
LEFT JOIN spans USING (sku_id) LEFT JOIN described USING (sku_id, forecast_origin_date)"""

BACKFILL_MATURE_LABELS = f"""
SELECT request_id, row_index, sku_id, forecast_origin_date, demand_next_7d_units AS actual,
       TIMESTAMPTZ '2011-12-19 00:00:00+00' AS observed_time
FROM ({JOIN_DELAYED_LABELS}) logged
JOIN ({ATTACH_ROW_KEYS}) USING (request_id, row_index)
JOIN ({PREPARE_DEMAND_PANEL}) USING (sku_id, forecast_origin_date)
WHERE logged.actual IS NULL AND event_time <= TIMESTAMPTZ '2011-12-12 00:00:00+00'"""
