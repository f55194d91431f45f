"""DuckDB reference queries for ``plans.exploration`` with default settings."""

from shelfcast.plans.preparation_sql import (
    BUILD_FEATURE_SPLITS,
    CLEANED_LINES,
    PREPARE_DEMAND_PANEL,
)

POSITIVE_LINES = (
    f"SELECT * FROM ({CLEANED_LINES}) WHERE fate IN ('sale', 'non_product')"
)

EXPLORATORY_REPORT = f"""
WITH lines AS (SELECT *, coalesce(left(invoice_id, 1) IN ('C', 'c'), false) AS cancelled,
                      unnest([source_sheet, '*']) AS sheet FROM ({CLEANED_LINES})),
contents AS (SELECT DISTINCT * FROM (SELECT * EXCLUDE (source_sheet), unnest([source_sheet, '*']) AS sheet
                                     FROM invoice_lines))
SELECT sheet AS source_sheet, count(*) AS line_count,
       count(*) - (SELECT count(*) FROM contents WHERE contents.sheet = lines.sheet) AS duplicate_lines,
       count(*) FILTER (cancelled) AS cancelled_lines,
       count(*) FILTER (NOT cancelled AND raw_quantity <= 0) AS non_positive_lines,
       count(*) FILTER (unit_price <= 0) AS non_positive_price_lines,
       count(*) FILTER (fate IN ('sale', 'non_product')) AS positive_lines,
       count(*) FILTER (fate = 'non_product') AS non_product_lines,
       count(DISTINCT sku_id) AS sku_count,
       min(invoice_datetime)::DATE AS first_date, max(invoice_datetime)::DATE AS last_date
FROM lines GROUP BY sheet"""

NULL_PROFILE = """
WITH flags AS (
    SELECT invoice_id IS NULL AS invoice_id, sku_id IS NULL AS sku_id, description IS NULL AS description,
           coalesce(isnan(quantity), true) AS quantity, invoice_datetime IS NULL AS invoice_datetime,
           coalesce(isnan(unit_price), true) AS unit_price, customer_id IS NULL AS customer_id,
           country IS NULL AS country
    FROM invoice_lines
)
SELECT column_name, count(*) FILTER (missing) AS missing_count, avg(missing::INT) AS missing_share
FROM (UNPIVOT flags ON COLUMNS(*) INTO NAME column_name VALUE missing) GROUP BY column_name"""

MONTHLY_UNITS = f"""
SELECT strftime(invoice_datetime, '%Y-%m') AS sale_month, sum(quantity)::BIGINT AS total_units
FROM ({POSITIVE_LINES}) GROUP BY ALL"""

TOP_SKUS = f"""
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, sku_id))::INT AS rank_no, sku_id,
       sum(quantity)::BIGINT AS total_units
FROM ({POSITIVE_LINES}) GROUP BY sku_id QUALIFY rank_no <= 10"""

NON_PRODUCT_CANDIDATES = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, sku_id))::INT AS rank_no, sku_id, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_units,
       first(description ORDER BY invoice_datetime, description) FILTER (description IS NOT NULL)
           AS example_description
FROM ({POSITIVE_LINES}) WHERE NOT regexp_matches(sku_id, '[0-9]') GROUP BY sku_id QUALIFY rank_no <= 15"""

QUANTITY_OUTLIERS = f"""
SELECT (row_number() OVER (ORDER BY quantity DESC, invoice_datetime, invoice_id, sku_id, description))::INT AS rank_no,
       invoice_id, sku_id, description, quantity, invoice_datetime
FROM ({POSITIVE_LINES}) QUALIFY rank_no <= 5"""

QUANTITY_AND_TARGET_QUANTILES = f"""
WITH measures AS (
    SELECT 'line_quantity' AS measure_name, quantity AS amount FROM ({POSITIVE_LINES})
    UNION ALL SELECT 'weekly_target', demand_next_7d_units FROM ({PREPARE_DEMAND_PANEL})
    UNION ALL VALUES ('line_quantity', NULL), ('weekly_target', NULL)
)
SELECT measure_name, count(amount) AS value_count, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.9) AS p90, quantile_cont(amount, 0.99) AS p99, quantile_cont(amount, 0.999) AS p999,
       max(amount) AS max_value
FROM measures GROUP BY measure_name"""

SKU_COVERAGE = f"""
SELECT count(*) AS coverage, count(*) FILTER (daily_sold_units = 0) AS zero_days,
       count(*) FILTER (demand_next_7d_units = 0) AS zero_targets,
       min(forecast_origin_date) AS first_origin, max(forecast_origin_date) AS last_origin
FROM ({PREPARE_DEMAND_PANEL}) GROUP BY sku_id"""

PANEL_PROFILE = f"""
SELECT coalesce(sum(coverage), 0)::BIGINT AS row_count, count(*) AS sku_count,
       min(first_origin) AS first_origin, max(last_origin) AS last_origin,
       coalesce(sum(zero_days), 0)::BIGINT AS zero_day_rows,
       coalesce(sum(zero_targets), 0)::BIGINT AS zero_target_rows,
       median(zero_days / coverage) AS median_zero_share,
       count(*) FILTER (zero_days / coverage >= 0.9) AS mostly_zero_skus,
       min(coverage) AS min_coverage, floor(median(coverage))::BIGINT AS median_coverage, max(coverage) AS max_coverage
FROM ({SKU_COVERAGE})"""

ZERO_SHARE_HISTOGRAM = f"""
SELECT bin_no::INT AS bin_no, count(coverage) AS sku_count
FROM range(10) bins(bin_no)
LEFT JOIN ({SKU_COVERAGE})
  ON (zero_days / coverage > bin_no / 10 OR bin_no = 0) AND zero_days / coverage <= (bin_no + 1) / 10
GROUP BY ALL"""

TARGET_DISTRIBUTION = f"""
SELECT split_name, count(*) AS row_count, avg(demand) AS mean_target, var_pop(demand) AS variance_target,
       variance_target / nullif(mean_target, 0) AS variance_to_mean, avg((demand = 0)::INT) AS zero_share,
       avg((demand <= 1)::INT) AS at_most_1_share, avg((demand <= 5)::INT) AS at_most_5_share,
       floor(quantile_cont(demand::DECIMAL(30, 4), 0.95))::BIGINT AS p95
FROM (SELECT split_name, demand_next_7d_units AS demand FROM ({BUILD_FEATURE_SPLITS}))
WHERE split_name <> 'test' GROUP BY split_name"""
