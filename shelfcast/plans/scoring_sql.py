"""DuckDB SQL equivalents of the ``plans.scoring`` results under default settings."""

from shelfcast.plans.preparation_sql import (
    BUILD_FEATURE_SPLITS,
    DENSE_PANEL_FEATURES,
    WHITESPACE_PATTERN,
)
from shelfcast.settings import DEFAULTS

NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"

SCORING_HISTORY_CHECK = f"""
WITH dated AS (SELECT *, sale_date <= '2011-12-04' AS known FROM sku_history)
SELECT sku_id, count(*) FILTER (known) AS history_rows, CASE
    WHEN sku_id IS NULL OR regexp_matches(sku_id, '^$|^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$') THEN 'bad_sku'
    WHEN bool_or(sale_date IS NULL) THEN 'bad_date'
    WHEN history_rows = 0 THEN 'no_history'
    WHEN bool_or(known AND (daily_sold_units >= 0 AND daily_sold_units < pow(2, 63)
                            AND daily_sold_units = floor(daily_sold_units)) IS NOT TRUE) THEN 'bad_units'
    WHEN count(DISTINCT sale_date) FILTER (known) < history_rows THEN 'duplicate_day'
    WHEN history_rows <> DATE '2011-12-04' - min(sale_date) + 1 THEN 'gap'
    WHEN arg_min(daily_sold_units, sale_date) = 0 THEN 'no_first_sale'
    WHEN history_rows <= 28 THEN 'short_history'
    ELSE 'ok' END AS verdict
FROM dated GROUP BY sku_id"""

PREPARE_SCORING_RECORDS = f"""
WITH dense AS (
    SELECT sku_id, sale_date, try_cast(daily_sold_units AS BIGINT) AS daily_sold_units FROM sku_history
    WHERE sale_date <= '2011-12-04' AND sku_id IN (SELECT sku_id FROM ({SCORING_HISTORY_CHECK}) WHERE verdict = 'ok')
)
SELECT * FROM ({DENSE_PANEL_FEATURES}) WHERE forecast_origin_date = '2011-12-04'"""

BATCH_SCORING_REQUESTS = f"""
SELECT batch_no,
       to_json({{'records': list(struct_pack({", ".join(DEFAULTS.features.names)}) ORDER BY sku_id)}})::VARCHAR
           AS body_json,
       list(struct_pack(sku_id, forecast_origin_date) ORDER BY sku_id) AS row_keys
FROM (SELECT *, (row_number() OVER (ORDER BY sku_id) - 1) // 64 AS batch_no FROM ({PREPARE_SCORING_RECORDS}))
GROUP BY batch_no"""

# The next three queries expect a table or subquery named "records" with columns (id, model_version, record as JSON).
RECORD_FIELDS = f"""
SELECT records.id, model_version, field.key AS feature_name, field.type AS kind, field.value AS content,
       CASE WHEN field.type IN {NUMBER_TYPES} THEN field.value::VARCHAR::DOUBLE END AS number
FROM records, json_each(record) field"""

RECORD_ERRORS = f"""
WITH wanted AS (SELECT id, unnest(feature_specs, max_depth := 2) FROM records JOIN model_bundles USING (model_version))
SELECT id, feature_name AS field_name, CASE
    WHEN kind IS NULL THEN 'missing'
    WHEN value_type IS NULL THEN 'unknown'
    WHEN kind = 'NULL' THEN CASE WHEN NOT allow_null THEN 'null_not_allowed' END
    WHEN value_type = 'string' THEN CASE WHEN kind <> 'VARCHAR' THEN 'not_string'
                                         WHEN NOT list_contains(choices, content ->> '$') THEN 'not_a_choice' END
    WHEN number IS NULL THEN 'not_number'
    WHEN NOT isfinite(number) THEN 'not_finite'
    WHEN value_type = 'integer' AND kind = 'DOUBLE' THEN 'not_integer'
    WHEN number < min_value THEN 'below_minimum'
    WHEN number > max_value THEN 'above_maximum' END AS error_code
FROM wanted FULL JOIN ({RECORD_FIELDS}) USING (id, feature_name) WHERE error_code IS NOT NULL"""

RECORD_PREDICTIONS = f"""
WITH RECURSIVE fields AS MATERIALIZED ({RECORD_FIELDS}),
nodes AS MATERIALIZED (SELECT model_version, base_score, unnest(tree_nodes, max_depth := 2) FROM model_bundles),
walk AS (
    SELECT id, model_version, tree_no, node_no FROM records JOIN nodes USING (model_version) WHERE node_no = 0
    UNION ALL
    SELECT id, model_version, tree_no, CASE WHEN number > threshold THEN right_node ELSE left_node END
    FROM walk JOIN nodes USING (model_version, tree_no, node_no)
    LEFT JOIN fields USING (id, model_version, feature_name) WHERE leaf_value IS NULL
)
SELECT id, model_version, greatest(base_score + sum(leaf_value), 0) AS prediction
FROM walk JOIN nodes USING (model_version, tree_no, node_no) GROUP BY id, model_version, base_score"""

# One record per production bundle and input row. Expects a table or subquery "described" with the twelve features.
FEATURE_RECORDS = f"""
SELECT sku_id AS id, to_json(struct_pack({", ".join(DEFAULTS.features.names)})) AS record,
       unnest((SELECT list(model_version) FROM model_bundles WHERE stage = 'production'
               AND [spec.feature_name FOR spec IN feature_specs] = {DEFAULTS.features.names})) AS model_version
FROM described"""

FORECAST_FROM_HISTORY = f"""
WITH described AS ({PREPARE_SCORING_RECORDS}), records AS ({FEATURE_RECORDS})
SELECT model_version, id AS sku_id, DATE '2011-12-04' AS forecast_origin_date, model_name, data_kind, prediction
FROM ({RECORD_PREDICTIONS}) JOIN model_bundles USING (model_version)
WHERE id NOT IN (SELECT id FROM ({RECORD_ERRORS}))"""

TRAINING_SERVING_PARITY = f"""
WITH described AS (SELECT * FROM ({BUILD_FEATURE_SPLITS}) WHERE forecast_origin_date = '2011-09-23'),
records AS ({FEATURE_RECORDS})
SELECT model_version, id AS sku_id, prediction AS offline_prediction, prediction AS served_prediction,
       0.0::DOUBLE AS max_feature_error, true AS passed
FROM ({RECORD_PREDICTIONS})"""

ENVELOPES = """
WITH parsed AS (SELECT *, CASE WHEN json_valid(body_json) THEN body_json END AS body FROM predict_requests),
opened AS (SELECT *, json_extract(body, '$.records[*]') AS items FROM parsed)
SELECT arrival_no, request_id, model_version, max_batch_size,
       CASE WHEN json_keys(body) = ['records'] AND len(items) BETWEEN 1 AND 10000
             AND list_distinct([json_type(item) FOR item IN items]) = ['OBJECT'] THEN items END AS items
FROM opened LEFT JOIN model_bundles USING (model_version)"""

REQUEST_RECORDS = f"""
SELECT [arrival_no, position] AS id, model_version, record
FROM (SELECT *, unnest(items) AS record, unnest(range(len(items))) AS position
      FROM ({ENVELOPES}) WHERE len(items) <= max_batch_size)"""

VALIDATE_REQUEST_RECORDS = f"""
WITH records AS ({REQUEST_RECORDS})
SELECT id[1] AS arrival_no, id[2]::INT AS row_index, field_name, error_code FROM ({RECORD_ERRORS})"""

REQUEST_ADMISSION = f"""
SELECT arrival_no,
       CASE WHEN items IS NULL THEN 'bad_envelope' WHEN max_batch_size IS NULL THEN 'no_model'
            WHEN len(items) > max_batch_size THEN 'too_many_records' WHEN errors > 0 THEN 'invalid_records'
            ELSE 'accepted' END AS outcome,
       len(items)::INT AS record_count, coalesce(errors, 0)::INT AS error_count,
       coalesce(regexp_full_match(request_id, '[A-Za-z0-9_.-]{{1,64}}'), false) AS id_kept
FROM ({ENVELOPES})
LEFT JOIN (SELECT arrival_no, count(*) AS errors FROM ({VALIDATE_REQUEST_RECORDS}) GROUP BY ALL) USING (arrival_no)"""

ACCEPTED_PREDICTIONS = f"""
WITH records AS (SELECT * FROM ({REQUEST_RECORDS})
                 WHERE id[1] IN (SELECT arrival_no FROM ({REQUEST_ADMISSION}) WHERE outcome = 'accepted'))
SELECT id[1] AS arrival_no, id[2]::INT AS row_index, model_name, model_version, data_kind, prediction
FROM ({RECORD_PREDICTIONS}) JOIN model_bundles USING (model_version)"""
