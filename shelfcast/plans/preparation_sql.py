"""DuckDB SQL equivalents of the ``plans.preparation`` results under default settings."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

CLEANED_LINES = rf"""
WITH typed AS (
    SELECT * REPLACE (
        regexp_replace(invoice_id, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS invoice_id,
        nullif(regexp_replace(regexp_replace(sku_id, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), '^([0-9]+)\.0$', '\1'), '')
            AS sku_id,
        CASE WHEN quantity = floor(quantity) THEN try_cast(quantity AS BIGINT) END AS quantity
    ), quantity AS raw_quantity
    FROM invoice_lines
)
SELECT *, CASE
    WHEN invoice_id IS NULL OR sku_id IS NULL OR quantity IS NULL OR invoice_datetime IS NULL THEN 'invalid'
    WHEN left(invoice_id, 1) IN ('C', 'c') THEN 'cancelled'
    WHEN quantity <= 0 THEN 'not_positive'
    WHEN upper(sku_id) IN ('POST', 'DOT', 'BANK CHARGES', 'AMAZONFEE', 'ADJUST', 'D', 'B', 'S') THEN 'non_product'
    ELSE 'sale' END AS fate
FROM typed"""

CLEAN_INVOICE_LINES = f"SELECT invoice_id, sku_id, quantity, invoice_datetime, fate FROM ({CLEANED_LINES})"

DAILY_SALES = f"""
SELECT sku_id, invoice_datetime::DATE AS sale_date, sum(quantity)::BIGINT AS daily_sold_units, count(*) AS line_count
FROM ({CLEANED_LINES}) WHERE fate = 'sale' GROUP BY ALL"""

DENSE_DAILY_PANEL = f"""
WITH daily AS ({DAILY_SALES}),
starts AS (SELECT sku_id, min(sale_date) AS first_day, (SELECT max(sale_date) FROM daily) AS last_day
           FROM daily GROUP BY sku_id),
calendar AS (SELECT sku_id, first_day + unnest(range(last_day - first_day + 1))::INT AS sale_date FROM starts)
SELECT sku_id, sale_date, coalesce(daily_sold_units, 0) AS daily_sold_units
FROM calendar LEFT JOIN daily USING (sku_id, sale_date)"""

PREPARE_DEMAND_PANEL = f"""
SELECT sku_id, sale_date AS forecast_origin_date, daily_sold_units,
       (sum(daily_sold_units) OVER ahead)::BIGINT AS demand_next_7d_units
FROM ({DENSE_DAILY_PANEL})
WINDOW ahead AS (PARTITION BY sku_id ORDER BY sale_date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
QUALIFY count(*) OVER ahead = 7"""

PREPARATION_SUMMARY = f"""
WITH lines AS ({CLEANED_LINES}), labelled AS ({PREPARE_DEMAND_PANEL})
SELECT count(*) AS source_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'cancelled') AS cancelled_rows,
       count(*) FILTER (fate = 'not_positive') AS not_positive_rows,
       count(*) FILTER (fate = 'non_product') AS non_product_rows,
       count(*) FILTER (fate = 'sale') AS sale_rows,
       min(invoice_datetime::DATE) FILTER (fate = 'sale') AS first_sale_date,
       max(invoice_datetime::DATE) FILTER (fate = 'sale') AS last_sale_date,
       last_sale_date - 7 AS last_origin_date,
       (SELECT count(*) FROM ({DENSE_DAILY_PANEL})) AS daily_rows,
       (SELECT count(*) FROM labelled) AS labelled_rows,
       (SELECT count(DISTINCT sku_id) FROM labelled) AS labelled_skus
FROM lines"""

# Computes the twelve features for every row of a table or subquery named "dense".
DENSE_PANEL_FEATURES = """
SELECT sku_id, sale_date AS forecast_origin_date, daily_sold_units,
       sale_date - min(sale_date) OVER (PARTITION BY sku_id) AS days_since_first_sale,
       lag(daily_sold_units, 1) OVER past AS sales_lag_1,
       lag(daily_sold_units, 7) OVER past AS sales_lag_7,
       lag(daily_sold_units, 14) OVER past AS sales_lag_14,
       lag(daily_sold_units, 28) OVER past AS sales_lag_28,
       (sum(daily_sold_units) OVER (past ROWS 6 PRECEDING))::BIGINT AS sales_rolling_sum_7,
       (sum(daily_sold_units) OVER (past ROWS 13 PRECEDING))::BIGINT AS sales_rolling_sum_14,
       (sum(daily_sold_units) OVER (past ROWS 27 PRECEDING))::BIGINT AS sales_rolling_sum_28,
       (isodow(sale_date) - 1)::INT AS day_of_week,
       month(sale_date)::INT AS month,
       (isodow(sale_date) >= 6)::INT AS is_weekend
FROM dense WINDOW past AS (PARTITION BY sku_id ORDER BY sale_date)"""

BUILD_FEATURE_SPLITS = f"""
WITH dense AS ({DENSE_DAILY_PANEL}), described AS ({DENSE_PANEL_FEATURES}), labelled AS ({PREPARE_DEMAND_PANEL})
SELECT sku_id, forecast_origin_date,
       CASE WHEN forecast_origin_date <= '2011-06-23' THEN 'train'
            WHEN forecast_origin_date BETWEEN '2011-07-01' AND '2011-09-23' THEN 'validation'
            WHEN forecast_origin_date >= '2011-10-01' THEN 'test' END AS split_name,
       described.* EXCLUDE (sku_id, forecast_origin_date), demand_next_7d_units
FROM described JOIN labelled USING (sku_id, forecast_origin_date)
WHERE days_since_first_sale >= 28 AND split_name IS NOT NULL"""

DATA_PREPARATION_RUN = f"""
WITH kept AS ({BUILD_FEATURE_SPLITS}),
ages AS (SELECT forecast_origin_date - min(forecast_origin_date) OVER (PARTITION BY sku_id) AS age
         FROM ({PREPARE_DEMAND_PANEL}))
SELECT split_name, count(*) AS row_count, count(DISTINCT sku_id) AS sku_count,
       min(forecast_origin_date) AS first_origin, max(forecast_origin_date) AS last_origin,
       (SELECT count(*) FROM ages) AS labelled_rows,
       (SELECT count(*) FROM ages WHERE age < 28) AS warmup_rows,
       (SELECT count(*) FROM ages WHERE age >= 28) - (SELECT count(*) FROM kept) AS boundary_rows
FROM kept GROUP BY split_name"""

FOLD_ROWS = f"""
SELECT fold, forecast_origin_date >= opens AS validates, kept.*
FROM ({BUILD_FEATURE_SPLITS}) kept
JOIN (VALUES ('fold_1', DATE '2010-10-01', DATE '2010-12-23'), ('fold_2', DATE '2011-01-01', DATE '2011-03-23'),
             ('fold_3', DATE '2011-04-01', DATE '2011-06-23'), ('fold_4', DATE '2011-07-01', DATE '2011-09-23')
     ) folds(fold, opens, closes)
  ON forecast_origin_date <= opens - 8 OR forecast_origin_date BETWEEN opens AND closes
WHERE split_name <> 'test'"""

FOLD_MANIFEST = f"""
SELECT fold, count(*) FILTER (NOT validates) AS train_rows,
       min(forecast_origin_date) FILTER (NOT validates) AS train_start,
       max(forecast_origin_date) FILTER (NOT validates) AS train_end,
       count(*) FILTER (validates) AS validation_rows,
       min(forecast_origin_date) FILTER (validates) AS validation_start,
       max(forecast_origin_date) FILTER (validates) AS validation_end
FROM ({FOLD_ROWS}) GROUP BY fold"""
