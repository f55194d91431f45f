"""DuckDB reference queries for the deterministic outputs of ``plans.serving`` under default settings."""

from shelfcast.plans.evaluation_sql import CANDIDATE_QUALITY_GATE
from shelfcast.plans.logs_sql import FEATURES_FOR_REQUESTED_KEYS
from shelfcast.plans.monitoring_sql import WINDOWED_OBSERVATIONS
from shelfcast.plans.preparation_sql import BUILD_FEATURE_SPLITS
from shelfcast.plans.scoring_sql import RECORD_ERRORS, RECORD_PREDICTIONS
from shelfcast.settings import DEFAULTS

_RECORD = f"to_json(struct_pack({', '.join(DEFAULTS.features.names)}))"
_FEATURE_ORDER = "[spec.feature_name FOR spec IN feature_specs]"

BUNDLE_CONTRACT_ERRORS = f"""
SELECT *, [name FOR name IN [
    if(max_batch_size NOT BETWEEN 1 AND 10000, 'bad_batch_size', NULL),
    if(list_bool_or([NOT isfinite(spec.min_value) OR NOT isfinite(spec.max_value) OR spec.min_value > spec.max_value
                     OR (spec.value_type = 'string' AND coalesce(spec.min_value, spec.max_value) IS NOT NULL)
                     FOR spec IN feature_specs]), 'bad_bounds', NULL),
    if(list_bool_or([spec.choices IS NOT NULL AND spec.value_type IS DISTINCT FROM 'string'
                     FOR spec IN feature_specs]), 'bad_choices', NULL),
    if(len(feature_specs) NOT BETWEEN 1 AND 200, 'bad_feature_count', NULL),
    if('' IN (model_name, model_version, data_kind), 'bad_identity', NULL),
    if(list_unique([nullif(name, '') FOR name IN {_FEATURE_ORDER}]) < len(feature_specs), 'bad_name', NULL),
    if(list_bool_or([coalesce(spec.value_type, '') NOT IN ('number', 'integer', 'string')
                     FOR spec IN feature_specs]), 'bad_type', NULL)
] IF name IS NOT NULL] AS contract_errors
FROM model_bundles"""

EXPORT_REGISTERED_BUNDLES = f"""
WITH judged AS (
    SELECT model_version, contract_errors,
           CASE WHEN len(contract_errors) > 0 THEN 'bad_contract' WHEN passed IS NOT TRUE THEN 'gate_failed'
                WHEN {_FEATURE_ORDER} <> {DEFAULTS.features.names} THEN 'feature_mismatch' END AS refusal
    FROM ({BUNDLE_CONTRACT_ERRORS}) LEFT JOIN ({CANDIDATE_QUALITY_GATE}) USING (trial_no)
),
records AS MATERIALIZED (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT {_RECORD} AS record,
               unnest((SELECT list(model_version) FROM judged WHERE refusal IS NULL)) AS model_version
        FROM ({BUILD_FEATURE_SPLITS}) WHERE split_name = 'validation')
),
totals AS (
    SELECT model_version, count(*) AS scored_rows, avg(prediction) AS mean_prediction FROM ({RECORD_PREDICTIONS})
    GROUP BY model_version HAVING NOT bool_or(id IN (SELECT id FROM ({RECORD_ERRORS})))
)
SELECT model_version, contract_errors,
       coalesce(refusal, if(scored_rows IS NULL, 'invalid_records', 'exported')) AS outcome,
       scored_rows, mean_prediction
FROM judged LEFT JOIN totals USING (model_version)"""

AUDIT_REQUESTED_PARITY = f"""
WITH asked AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, {_RECORD} AS record
    FROM (SELECT DISTINCT *
          FROM (SELECT request_id, model_version, unnest(row_keys, max_depth := 2) FROM client_receipts)
          WHERE forecast_origin_date IS NOT NULL)
    LEFT JOIN ({FEATURES_FOR_REQUESTED_KEYS}) USING (sku_id, forecast_origin_date)
    LEFT JOIN (SELECT model_version, {_FEATURE_ORDER} = {DEFAULTS.features.names} AS fits FROM model_bundles)
         USING (model_version)
),
records AS (SELECT id, model_version, record FROM asked WHERE coverage = 'ok' AND fits),
checks AS (
    SELECT request_id, model_version, forecast_origin_date, count(*)::INT AS sku_count, CASE
        WHEN bool_or(coalesce(coverage, 'unknown_sku') = 'unknown_sku') THEN 'unknown_sku'
        WHEN bool_or(coverage = 'outside_history') THEN 'outside_history'
        WHEN bool_or(coverage = 'short_history') THEN 'short_history'
        WHEN max(fits) IS NULL THEN 'no_model' WHEN NOT max(fits) THEN 'feature_mismatch'
        WHEN bool_or(id IN (SELECT id FROM ({RECORD_ERRORS}))) THEN 'invalid_records' ELSE 'passed' END AS outcome,
        sum(prediction) AS total
    FROM asked LEFT JOIN ({RECORD_PREDICTIONS}) USING (id, model_version)
    GROUP BY request_id, model_version, forecast_origin_date
)
SELECT * EXCLUDE (total), if(outcome = 'passed', 0.0::DOUBLE, NULL) AS max_feature_error,
       max_feature_error AS max_prediction_error, if(outcome = 'passed', total, NULL) AS total_prediction
FROM checks"""

SHADOW_SCORE_LIVE_TRAFFIC = f"""
WITH kinds AS (SELECT model_version, stage, model_name, data_kind, {_FEATURE_ORDER} AS names FROM model_bundles),
records AS MATERIALIZED (
    SELECT row_number() OVER () AS id, own.model_version AS production, rival.model_version, features AS record,
           window_no, actual
    FROM ({WINDOWED_OBSERVATIONS}) logged JOIN kinds own ON own.model_version = logged.model_version
    JOIN kinds rival ON (rival.model_name, rival.data_kind, rival.names) = (own.model_name, own.data_kind, own.names)
    WHERE own.stage = 'production' AND window_no >= 0 AND actual IS NOT NULL
),
errors AS (
    SELECT production, model_version, window_no, count(*) AS labelled_rows,
           if(count(*) >= 30, avg(abs(prediction - actual)), NULL) AS mae
    FROM records JOIN ({RECORD_PREDICTIONS}) USING (id, model_version) GROUP BY ALL
)
SELECT production AS model_version, rival.model_version AS rival_version, window_no, own.labelled_rows,
       own.mae AS production_mae, rival.mae AS rival_mae, round(rival.mae, 8) < round(own.mae, 8) AS rival_wins
FROM errors own JOIN errors rival USING (production, window_no)
WHERE own.model_version = production AND rival.model_version <> production"""
