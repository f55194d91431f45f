"""DuckDB reference queries for the baseline and feature outputs of ``plans.forecasts`` with default settings."""

from shelfcast.functions.metrics_sql import DEMAND_SEGMENT, ERROR_METRICS
from shelfcast.plans.exploration_sql import TARGET_DISTRIBUTION
from shelfcast.plans.preparation_sql import FOLD_ROWS
from shelfcast.plans.validation_sql import HISTORY_DAYS

BASELINE_SCORES = f"""
SELECT fold, demand_next_7d_units AS actual, sales_rolling_sum_7 AS prediction FROM ({FOLD_ROWS}) WHERE validates"""

BASELINE_BACKTEST = f"SELECT fold, count(*) AS row_count, {ERROR_METRICS} FROM ({BASELINE_SCORES}) GROUP BY fold"

BASELINE_SEGMENT_ERRORS = f"""
WITH scores AS (SELECT *, (SELECT p95 FROM ({TARGET_DISTRIBUTION}) WHERE split_name = 'train') AS high_cutoff
                FROM ({BASELINE_SCORES}))
SELECT fold, {DEMAND_SEGMENT} AS segment, high_cutoff, count(*) AS row_count, {ERROR_METRICS},
       avg(prediction - actual) AS bias
FROM scores GROUP BY ALL"""

LAGGED_ROLLING_MEAN = f"""
WITH sound AS (SELECT * FROM ({HISTORY_DAYS}) WHERE units IS NOT NULL)
SELECT own.sku_id, own.sale_date,
       max(past.units::DOUBLE) FILTER (past.sale_date = own.sale_date - 1) AS lag_1,
       max(past.units::DOUBLE) FILTER (past.sale_date = own.sale_date - 7) AS lag_7,
       CASE WHEN count(past.units) = 7 THEN avg(past.units) END AS rolling_mean_7,
       (isodow(own.sale_date) - 1)::INT AS day_of_week
FROM sound own LEFT JOIN sound past
  ON past.sku_id = own.sku_id AND past.sale_date BETWEEN own.sale_date - 7 AND own.sale_date - 1
GROUP BY own.sku_id, own.sale_date"""

MEDIAN_IMPUTATION = f"""
WITH lagged AS (SELECT *, sale_date <= '2011-11-20' AS is_training FROM ({LAGGED_ROLLING_MEAN}))
SELECT sku_id, sale_date, is_training,
       coalesce(lag_1, (SELECT median(lag_1) FROM lagged WHERE is_training)) AS lag_1,
       coalesce(lag_7, (SELECT median(lag_7) FROM lagged WHERE is_training)) AS lag_7,
       coalesce(rolling_mean_7, (SELECT median(rolling_mean_7) FROM lagged WHERE is_training)) AS rolling_mean_7,
       (lag_1 IS NULL)::INT + (lag_7 IS NULL)::INT + (rolling_mean_7 IS NULL)::INT AS imputed_count
FROM lagged"""
