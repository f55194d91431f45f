"""Build the daily demand panel, with one row per SKU and calendar day, and its forward-looking label.

Invoice lines are aggregated per SKU and day before any partitioning by SKU. This limits skew: a SKU
has at most one row per calendar day, regardless of its number of lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from shelfcast.operators import cleaning
from shelfcast.session import materialize

SKU = "sku_id"
DAY = "sale_date"
ORIGIN = "forecast_origin_date"
UNITS = "daily_sold_units"
TARGET = "demand_next_7d_units"

# Target number of dense panel rows (SKU-days) for one task to generate, sort and write.
TASK_DAYS = 1_000_000


def sku_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by day. All panel windows use it so they share one sort."""
    return Window.partitionBy(SKU).orderBy(DAY)


def daily_sales(cleaned: DataFrame) -> DataFrame:
    """Aggregate units sold and line counts per SKU and sale date. Supports streaming."""
    grouped = cleaning.sales(cleaned).groupBy(
        SKU, col("invoice_datetime").cast("date").alias(DAY)
    )
    return grouped.agg(F.sum("quantity").alias(UNITS), count("*").alias("line_count"))


def last_sale_date(daily: DataFrame) -> Column:
    """Return the last sale date across all SKUs, as a scalar subquery that reuses the shuffle of ``daily``."""
    return daily.agg(F.max(when(col(UNITS) > 0, col(DAY)))).scalar()


def estimate_panel_partitions(sales: DataFrame) -> int:
    """Estimate how many partitions the dense panel of ``sales`` needs, at about ``TASK_DAYS`` rows each.

    Spark would size partitions from the sparse input, which is a poor predictor of the dense panel's size.
    """
    date_ranges = sales.groupBy(SKU).agg(
        F.min(unix_date(DAY)).alias("first"), F.max(unix_date(DAY)).alias("last")
    )
    row_count = date_ranges.agg(
        count("*") * (F.max("last") + 1) - F.sum("first")
    ).first()[0]
    return partition_count_for_rows(sales.sparkSession, row_count or 0)


def partition_count_for_rows(spark: SparkSession, days: int) -> int:
    """Return the partition count for a dense panel of ``days`` rows, using every core unless the panel is tiny."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(16 * days / TASK_DAYS)
    )
    return max(math.ceil(days / TASK_DAYS), min_partitions, 1)


def densify(daily: DataFrame, last_day: Column | None = None) -> DataFrame:
    """Fill in every day from each SKU's first sale to ``last_day``, with 0 units on days without sales.

    Each sale row is exploded to cover the gap until the next sale, which avoids a calendar join and
    any shuffle of the much larger dense output. ``days_left`` is the number of days until ``last_day``,
    which defaults to the last sale date across all SKUs.
    """
    with_last_day = daily.withColumn(
        "last_day", last_sale_date(daily) if last_day is None else last_day
    )
    gap_days = coalesce(
        datediff(lead(DAY).over(sku_window()), DAY) - 1, datediff("last_day", DAY)
    )
    day_offset = explode(sequence(lit(0), "quiet_days"))
    exploded = with_last_day.withColumn("quiet_days", gap_days).withColumn(
        "step", day_offset
    )
    return exploded.select(
        SKU,
        date_add(DAY, "step").alias(DAY),
        when(col("step") == 0, col(UNITS)).otherwise(0).alias(UNITS),
        (datediff("last_day", DAY) - col("step")).alias("days_left"),
    )


def densify_skus(daily: DataFrame, skus: DataFrame) -> DataFrame:
    """Build the dense panel for the SKUs in ``skus``. It still ends at the last sale date across all SKUs."""
    return densify(
        daily.join(skus.select(SKU).distinct(), SKU, "left_semi"), last_sale_date(daily)
    )


def filter_to_keys(panel: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a dense panel to the (SKU, origin) pairs in ``keys``. Joins on SKU alone to avoid shuffling the panel."""
    # Materialize so the keys adopt the panel's partitioning. Otherwise the panel could be reshuffled to match theirs.
    origins_by_sku = materialize(
        keys.groupBy(SKU).agg(collect_set(ORIGIN).alias("wanted"))
    )
    # Force a sort-merge join: Spark cannot estimate the dense panel's size and might otherwise broadcast it.
    joined = panel.join(origins_by_sku.hint("merge"), SKU)
    return joined.filter(array_contains("wanted", col(ORIGIN))).drop("wanted")


def with_labels(panel: DataFrame, horizon_days: int) -> DataFrame:
    """Convert each day of a dense panel to a forecast origin, labelled with units sold in the next ``horizon_days``.

    Origins whose horizon extends past the end of the data are dropped because their labels would be incomplete.
    """
    labelled = panel.withColumn(
        TARGET, F.sum(UNITS).over(sku_window().rowsBetween(1, horizon_days))
    )
    return (
        labelled.filter(col("days_left") >= horizon_days)
        .drop("days_left")
        .withColumnRenamed(DAY, ORIGIN)
    )


def labels_at(keys: DataFrame, daily: DataFrame, horizon_days: int) -> DataFrame:
    """Return the target for each distinct (SKU, origin) pair in ``keys`` that exists in the labelled panel."""
    labelled = with_labels(densify_skus(daily, keys), horizon_days)
    return filter_to_keys(labelled, keys).select(SKU, ORIGIN, TARGET)


def line_totals(cleaned: DataFrame) -> DataFrame:
    """Aggregate lines by status (``fate``): ``daily_sales`` rows for ``sale``, and one count row per other status.

    This lets a single scan of the raw lines feed both the panel and the counts of excluded lines.
    """
    is_sale = col("fate") == "sale"
    invoice_date = col("invoice_datetime").cast("date")
    grouped = cleaned.groupBy(
        "fate",
        when(is_sale, col(SKU)).alias(SKU),
        when(is_sale, invoice_date).alias(DAY),
    )
    return grouped.agg(
        F.sum(when(is_sale, col("quantity"))).alias(UNITS),
        count("*").alias("line_count"),
    )


def preparation_summary(totals: DataFrame, horizon_days: int) -> DataFrame:
    """Summarize ``line_totals`` in one row: line counts by status and the sizes of both panels, without building them."""
    sku_stats = totals.groupBy("fate", SKU).agg(
        F.sum("line_count").alias("lines"), F.min(DAY).alias("first_day")
    )
    sku_stats = sku_stats.withColumn("last_day", last_sale_date(totals))
    history_days = datediff("last_day", "first_day") + 1

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    return sku_stats.agg(
        sum_or_zero(col("lines")).alias("source_rows"),
        *(
            sum_or_zero(when(col("fate") == status, col("lines"))).alias(
                f"{status}_rows"
            )
            for status in cleaning.LINE_STATUSES
        ),
        F.min("first_day").alias("first_sale_date"),
        F.max("last_day").alias("last_sale_date"),
        date_sub(F.max("last_day"), horizon_days).alias("last_origin_date"),
        sum_or_zero(history_days).alias("daily_rows"),
        sum_or_zero(
            when(history_days > horizon_days, history_days - horizon_days)
        ).alias("labelled_rows"),
        count_if(history_days > horizon_days).alias("labelled_skus"),
    )
