"""Exact ranks, quantiles and top-N rows within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shelfcast.session import materialize


def with_rows_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Add ``rows_before`` (cumulative weight of preceding rows in the group) and ``group_rows`` (total group weight).

    A window partitioned by group would sort the entire group in one task. Instead, rows are range-partitioned,
    and each partition's running total is offset by the totals of the preceding partitions.
    """
    weight = col(weight_col) if weight_col else lit(1)
    # Range boundaries are sampled, so materialize to give both sides of the join the same partitioning.
    partitioned_df = materialize(df.repartitionByRange(*group_cols, *order_cols))
    keyed_df = partitioned_df.withColumn(
        "_part", struct(*group_cols, spark_partition_id().alias("_range"))
    )
    group_window = Window.partitionBy(*(f"_part.{name}" for name in group_cols))
    partition_totals_df = keyed_df.groupBy("_part").agg(F.sum(weight).alias("_rows"))
    offsets_df = partition_totals_df.select(
        "_part",
        (
            F.sum("_rows").over(group_window.orderBy("_part._range")) - col("_rows")
        ).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_rows"),
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = keyed_df.join(offsets_df, "_part").withColumn(
        "rows_before", col("_offset") + F.sum(weight).over(running_window) - weight
    )
    return ranked_df.drop("_part", "_offset")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight_col: str | None = None,
    fits_one_task: bool = False,
) -> DataFrame:
    """Return ``value_count``, ``max_value`` and linearly interpolated quantiles per group with non-null values.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function aggregates
    value counts before the shuffle, ranks them across range partitions, and interpolates between the two
    values around each position. Set ``fits_one_task`` to skip range partitioning for inputs measured to be small.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.sum(weight_col if weight_col else lit(1)).alias("_count"))
    )
    if fits_one_task:
        window = Window.partitionBy(*group_cols)
        total = F.sum("_count")
        rank_cols = {
            "rows_before": total.over(window.orderBy(value_col)) - col("_count"),
            "group_rows": total.over(window),
        }
        ranked_df = counts_df.withColumns(rank_cols)
    else:
        ranked_df = with_rows_before(counts_df, group_cols, [value_col], "_count")
    first_rank = col("rows_before")
    last_rank = expr("rows_before + _count - 1")
    numeric_value = col(value_col).cast("double")

    def interpolate_quantile(level: float) -> Column:
        # Keep positions as exact fractions so floating-point error cannot push an integer quantile slightly too low.
        numerator, denominator = Fraction(str(level)).as_integer_ratio()
        scaled_position = (col("group_rows") - 1) * numerator
        lower = F.max(when(first_rank * denominator <= scaled_position, numeric_value))
        upper = F.min(when(last_rank * denominator >= scaled_position, numeric_value))
        interpolated = (
            lower + (upper - lower) * F.max(scaled_position % denominator) / denominator
        )
        return when(upper == lower, lower).otherwise(interpolated)

    return ranked_df.groupBy(*group_cols).agg(
        F.max("group_rows").alias("value_count"),
        F.max(value_col).alias("max_value"),
        *(interpolate_quantile(level).alias(name) for name, level in levels.items()),
    )


def approximate_quantiles(value_col: Column | str, levels: Sequence[float]) -> Column:
    """Return an aggregate that estimates quantiles with a mergeable sketch (relative rank error of 1/10,000)."""
    return percentile_approx(value_col, list(levels), 10_000).cast("array<double>")


def top_rows(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    n: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank_no``. Each task applies the limit before the shuffle."""
    if not group_cols:
        df = df.orderBy(*order_cols).limit(n)
    ranked_df = df.withColumn(
        "rank_no",
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked_df.filter(col("rank_no") <= n)
