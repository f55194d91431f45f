"""Profiling tables for the exploratory report on raw invoice lines and the panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from shelfcast.functions.logic import holds
from shelfcast.functions.metrics import LOW_DEMAND_UNITS
from shelfcast.operators import cleaning
from shelfcast.operators.fingerprint import row_hashes
from shelfcast.operators.panel import ORIGIN, SKU, TARGET, UNITS
from shelfcast.operators.ranking import approximate_quantiles, exact_quantiles, top_rows
from shelfcast.operators.splits import SPLIT
from shelfcast.session import materialize

SHEET = "source_sheet"
ALL_SHEETS = "*"
TAIL_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}
ZERO_SHARE_BINS = 10

_DISTINCT_SKETCH_BITS = 14


def sheet_profile(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return line counts by category, SKU count and date range per sheet and overall (sheet ``*``).

    Duplicates are detected with a 128-bit row hash to avoid shuffling long descriptions.
    """
    is_cancelled = holds(cleaning.is_cancellation(col("invoice_id")))
    conditions = {
        "line_count": lit(True),
        "cancelled_lines": is_cancelled,
        "non_positive_lines": ~is_cancelled & (col("raw_quantity") <= 0),
        "non_positive_price_lines": col("unit_price") <= 0,
        "positive_lines": col("fate").isin("sale", "non_product"),
        "non_product_lines": col("fate") == "non_product",
    }
    invoice_date = col("invoice_datetime").cast("date")
    sku_stats_df = cleaned_df.groupBy(SHEET, SKU).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        F.min(invoice_date).alias("first_date"),
        F.max(invoice_date).alias("last_date"),
    )
    counts_df = _aggregate_by_sheet_and_overall(
        sku_stats_df,
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in conditions),
        count_distinct(SKU).alias("sku_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    hashes_df = raw_df.select(SHEET, *row_hashes(raw_df.drop(SHEET).columns)).distinct()
    distinct_df = _aggregate_by_sheet_and_overall(
        hashes_df, count_distinct("hash_0", "hash_1").alias("distinct_lines")
    )
    duplicate_count = (col("line_count") - col("distinct_lines")).alias(
        "duplicate_lines"
    )
    return counts_df.join(distinct_df, SHEET).select(
        *counts_df.columns[:2], duplicate_count, *counts_df.columns[2:]
    )


def _aggregate_by_sheet_and_overall(df: DataFrame, *aggregates: Column) -> DataFrame:
    overall_df = df.agg(*aggregates).withColumn(SHEET, lit(ALL_SHEETS))
    return df.groupBy(SHEET).agg(*aggregates).unionByName(overall_df)


def null_profile(df: DataFrame) -> DataFrame:
    """Return the count and share of null or NaN values per column. Blank strings do not count as missing."""
    null_checks = {
        name: (
            isnull(name) | isnan(name) if dtype in ("double", "float") else isnull(name)
        )
        for name, dtype in df.dtypes
    }
    totals_df = df.agg(
        F.count("*").alias("_rows"),
        *(count_if(check).alias(name) for name, check in null_checks.items()),
    )
    counts_df = totals_df.unpivot(
        ["_rows"], list(null_checks), "column_name", "missing_count"
    )
    return counts_df.withColumn(
        "missing_share", try_divide("missing_count", "_rows")
    ).drop("_rows")


def _aggregate_by_month(positive_lines_df: DataFrame, *aggregates: Column) -> DataFrame:
    month = trunc(col("invoice_datetime").cast("date"), "month").alias("sale_month")
    month_label = format_string("%04d-%02d", year("sale_month"), F.month("sale_month"))
    return (
        positive_lines_df.groupBy(month)
        .agg(*aggregates)
        .withColumn("sale_month", month_label)
    )


def monthly_units(positive_lines_df: DataFrame) -> DataFrame:
    """Return the total quantity per calendar month."""
    return _aggregate_by_month(
        positive_lines_df, F.sum("quantity").alias("total_units")
    )


def monthly_sketches(positive_lines_df: DataFrame) -> DataFrame:
    """Compute monthly line count, max quantity, and approximate SKU count and quantity quantiles in one pass."""
    levels = {name: TAIL_LEVELS[name] for name in ("p50", "p90", "p99")}
    monthly_df = _aggregate_by_month(
        positive_lines_df,
        F.count("*").alias("line_count"),
        F.max("quantity").alias("max_quantity"),
        hll_sketch_estimate(hll_sketch_agg(SKU, _DISTINCT_SKETCH_BITS)).alias(
            "sku_count"
        ),
        approximate_quantiles("quantity", list(levels.values())).alias("quantiles"),
    )
    return monthly_df.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(levels)}
    ).drop("quantiles")


def top_skus(positive_lines_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` SKUs by total units, breaking ties by ascending SKU id."""
    totals_df = positive_lines_df.groupBy(SKU).agg(
        F.sum("quantity").alias("total_units")
    )
    return top_rows(totals_df, [desc("total_units"), SKU], n).select(
        "rank_no", *totals_df.columns
    )


def letter_only_codes(positive_lines_df: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most frequent stock codes with no digits, each with its earliest non-null description."""
    dated_description = when(
        isnotnull("description"), struct("invoice_datetime", "description")
    )
    codes_df = (
        positive_lines_df.filter(~col(SKU).rlike("[0-9]"))
        .groupBy(SKU)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_units"),
            F.min(dated_description)["description"].alias("example_description"),
        )
    )
    return top_rows(codes_df, [desc("line_count"), SKU], n).select(
        "rank_no", *codes_df.columns
    )


def largest_lines(positive_lines_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` invoice lines by quantity, breaking ties by earliest invoice time."""
    lines_df = positive_lines_df.select(
        "invoice_id", SKU, "description", "quantity", "invoice_datetime"
    )
    order_cols = [
        desc("quantity"),
        "invoice_datetime",
        "invoice_id",
        SKU,
        asc_nulls_last("description"),
    ]
    return top_rows(lines_df, order_cols, n).select("rank_no", *lines_df.columns)


def tail_quantiles(measures: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact median, tail quantiles and maximum per named single-column DataFrame, including empty ones."""
    measure_dfs = (
        df.toDF("value").withColumn("measure_name", lit(name))
        for name, df in measures.items()
    )
    union_df = reduce(DataFrame.unionByName, measure_dfs)
    quantiles_df = exact_quantiles(union_df, ["measure_name"], "value", TAIL_LEVELS)
    report_df = _dimension_table(union_df, "measure_name", list(measures)).join(
        quantiles_df, "measure_name", "left"
    )
    return report_df.fillna({"value_count": 0}).select(
        "measure_name", "value_count", *TAIL_LEVELS, "max_value"
    )


def sku_coverage(labelled_df: DataFrame) -> DataFrame:
    """Return the row count, origin range, and zero-unit and zero-target counts per SKU in the labelled panel."""
    return labelled_df.groupBy(SKU).agg(
        F.count("*").alias("coverage"),
        count_if(col(UNITS) == 0).alias("zero_days"),
        count_if(col(TARGET) == 0).alias("zero_targets"),
        F.min(ORIGIN).alias("first_origin"),
        F.max(ORIGIN).alias("last_origin"),
    )


def panel_profile(coverage_df: DataFrame) -> DataFrame:
    """Aggregate ``sku_coverage`` output into a one-row summary of panel size, zero counts and intermittency."""
    sku_stats_df = materialize(coverage_df).withColumn(
        "zero_share", col("zero_days") / col("coverage")
    )
    measures_df = sku_stats_df.unpivot(
        [], ["zero_share", "coverage"], "measure", "value"
    )
    medians_df = exact_quantiles(measures_df, ["measure"], "value", {"median": 0.5})
    median_by_measure = {row.measure: row.median for row in medians_df.collect()}
    totals_df = sku_stats_df.agg(
        F.sum("coverage").alias("row_count"),
        F.count("*").alias("sku_count"),
        F.min("first_origin").alias("first_origin"),
        F.max("last_origin").alias("last_origin"),
        F.sum("zero_days").alias("zero_day_rows"),
        F.sum("zero_targets").alias("zero_target_rows"),
        lit(median_by_measure.get("zero_share"))
        .cast("double")
        .alias("median_zero_share"),
        count_if(10 * col("zero_days") >= 9 * col("coverage")).alias(
            "mostly_zero_skus"
        ),
        F.min("coverage").alias("min_coverage"),
        lit(median_by_measure.get("coverage")).cast("long").alias("median_coverage"),
        F.max("coverage").alias("max_coverage"),
    )
    return totals_df.fillna(0, ["row_count", "zero_day_rows", "zero_target_rows"])


def zero_share_histogram(coverage_df: DataFrame) -> DataFrame:
    """Count SKUs by share of zero-sales days in right-closed bins. Integer arithmetic keeps bin edges exact."""
    bin_no = (
        expr(f"greatest({ZERO_SHARE_BINS} * zero_days - 1, 0) div coverage")
        .cast("int")
        .alias("bin_no")
    )
    counts_df = coverage_df.groupBy(bin_no).agg(F.count("*").alias("sku_count"))
    return (
        _dimension_table(coverage_df, "bin_no", range(ZERO_SHARE_BINS))
        .join(counts_df, "bin_no", "left")
        .fillna(0)
    )


def target_distribution(df: DataFrame) -> DataFrame:
    """Summarize the zero inflation and overdispersion of the target per split."""
    counts_df = materialize(df.groupBy(SPLIT, TARGET).count())
    target = col(TARGET).cast("double")
    count = col("count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * count) / F.sum(count)

    # Safe to broadcast: one row per split, and at most three splits.
    means_df = counts_df.groupBy(SPLIT).agg(weighted_mean(target).alias("mean_target"))
    variance = weighted_mean(F.pow(target - col("mean_target"), 2))
    moments_df = (
        counts_df.join(broadcast(means_df), SPLIT)
        .groupBy(SPLIT)
        .agg(
            F.sum(count).alias("row_count"),
            F.max("mean_target").alias("mean_target"),
            variance.alias("variance_target"),
            try_divide(variance, F.max("mean_target")).alias("variance_to_mean"),
            weighted_mean(target == 0).alias("zero_share"),
            weighted_mean(target <= 1).alias("at_most_1_share"),
            weighted_mean(target <= LOW_DEMAND_UNITS).alias("at_most_5_share"),
        )
    )
    quantiles_df = exact_quantiles(counts_df, [SPLIT], TARGET, {"p95": 0.95}, "count")
    return moments_df.join(quantiles_df.select(SPLIT, floor("p95").alias("p95")), SPLIT)


def _dimension_table(df: DataFrame, col_name: str, values: Sequence) -> DataFrame:
    """Build a single-column DataFrame of the keys a report must include even when they have no data."""
    return df.sparkSession.tvf.explode(lit(list(values))).toDF(col_name)
