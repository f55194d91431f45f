"""DuckDB reference queries for the outputs of ``plans.validation`` under default settings."""

from shelfcast.plans.preparation_sql import WHITESPACE_PATTERN

HISTORY_ROW_FAULTS = f"""
WITH delivered AS (
    SELECT 'sku_history' AS table_name, sku_id, sale_date AS row_date, daily_sold_units AS a, 0.0::DOUBLE AS b
    FROM sku_history
    UNION ALL
    SELECT 'history_targets', sku_id, forecast_origin_date, daily_sold_units, demand_next_7d_units FROM history_targets
),
counted AS (SELECT *, count(*) OVER (PARTITION BY table_name, sku_id, row_date) AS copies FROM delivered),
faults AS (
    SELECT table_name, sku_id, row_date, unnest([
        CASE WHEN sku_id IS NULL OR row_date IS NULL OR coalesce(isnan(a), true) OR coalesce(isnan(b), true)
             THEN 'missing_value' END,
        CASE WHEN regexp_full_match(sku_id, '{WHITESPACE_PATTERN}*') THEN 'blank_sku' END,
        CASE WHEN isinf(a) OR isinf(b) OR a <> floor(a) OR b <> floor(b) THEN 'not_whole' END,
        CASE WHEN a < 0 OR b < 0 THEN 'negative' END,
        CASE WHEN copies > 1 AND sku_id IS NOT NULL AND row_date IS NOT NULL THEN 'duplicate_key' END
    ]) AS fault FROM counted
)
SELECT * FROM faults WHERE fault IS NOT NULL"""

HISTORY_DAYS = """
SELECT sku_id, sale_date,
       CASE WHEN count(*) = 1 AND min(daily_sold_units) >= 0 AND min(daily_sold_units) = floor(min(daily_sold_units))
            THEN try_cast(min(daily_sold_units) AS BIGINT) END AS units
FROM sku_history WHERE sku_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL"""

HISTORY_GAPS = f"""
WITH present AS ({HISTORY_DAYS}),
spans AS (SELECT sku_id, min(sale_date) AS first_day, (SELECT max(sale_date) FROM present) AS last_day
          FROM present GROUP BY sku_id),
calendar AS (SELECT sku_id, last_day, first_day + unnest(range(last_day - first_day + 1))::INT AS sale_date FROM spans),
missing AS (SELECT *, sale_date - (row_number() OVER (PARTITION BY sku_id ORDER BY sale_date))::INT AS run
            FROM calendar ANTI JOIN present USING (sku_id, sale_date))
SELECT sku_id, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*)::INT AS missing_days,
       CASE WHEN max(sale_date) = last_day THEN 'ends_early' ELSE 'gap' END AS gap_kind
FROM missing GROUP BY sku_id, last_day, run"""

TARGET_AUDIT = f"""
WITH present AS ({HISTORY_DAYS}),
expected AS (
    SELECT origin.sku_id, origin.sale_date AS forecast_origin_date, origin.units,
           count(ahead.units) AS sound_days, sum(ahead.units) AS total
    FROM present origin LEFT JOIN present ahead
      ON ahead.sku_id = origin.sku_id AND ahead.sale_date BETWEEN origin.sale_date + 1 AND origin.sale_date + 7
    WHERE origin.sale_date + 7 <= (SELECT max(sale_date) FROM present) GROUP BY ALL
),
claimed AS (
    SELECT sku_id, forecast_origin_date, count(*) AS copies, min(daily_sold_units) AS claimed_units,
           min(demand_next_7d_units) AS claimed_total
    FROM history_targets WHERE sku_id IS NOT NULL AND forecast_origin_date IS NOT NULL GROUP BY ALL
)
SELECT sku_id, forecast_origin_date,
       CASE WHEN sound_days IS NULL THEN 'unexpected_label' WHEN copies IS NULL THEN 'missing_label'
            WHEN copies > 1 THEN 'repeated_label' WHEN units IS NULL OR sound_days < 7 THEN 'unsound_history'
            WHEN claimed_units IS DISTINCT FROM units THEN 'wrong_units'
            WHEN claimed_total IS DISTINCT FROM total THEN 'wrong_target' END AS finding,
       CASE WHEN finding = 'wrong_target' THEN total::BIGINT END AS expected_target
FROM expected FULL JOIN claimed USING (sku_id, forecast_origin_date) WHERE finding IS NOT NULL"""

VALIDATE_DEMAND_TABLES = f"""
WITH shared AS (SELECT unnest(['empty_table', 'missing_value', 'blank_sku', 'not_whole', 'negative', 'duplicate_key'])),
checks(table_name, check_name) AS (
    SELECT 'sku_history', * FROM shared UNION ALL SELECT 'history_targets', * FROM shared
    UNION ALL SELECT 'sku_history', unnest(['gap', 'ends_early'])
    UNION ALL SELECT 'history_targets', unnest(['unexpected_label', 'missing_label', 'repeated_label',
                                                'unsound_history', 'wrong_units', 'wrong_target', 'last_origin'])
),
found AS (
    SELECT table_name, fault AS check_name FROM ({HISTORY_ROW_FAULTS})
    UNION ALL SELECT 'sku_history', gap_kind FROM ({HISTORY_GAPS})
    UNION ALL SELECT 'history_targets', finding FROM ({TARGET_AUDIT})
    UNION ALL SELECT 'sku_history', 'empty_table' WHERE NOT EXISTS (FROM sku_history)
    UNION ALL SELECT 'history_targets', 'empty_table' WHERE NOT EXISTS (FROM history_targets)
    UNION ALL SELECT 'history_targets', 'last_origin'
    WHERE ((SELECT max(forecast_origin_date) + 7 FROM history_targets WHERE sku_id IS NOT NULL)
           = (SELECT max(sale_date) FROM sku_history WHERE sku_id IS NOT NULL)) IS NOT TRUE
)
SELECT table_name, check_name, count(found.check_name) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN found USING (table_name, check_name) GROUP BY table_name, check_name"""
