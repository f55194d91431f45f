"""Skew-aware join of rows to their group aggregates, for when there are too many groups to broadcast.

Aggregates are combined map-side, so each group's exact size is known before the rows are shuffled. Aggregates
for hot keys are broadcast, and only small groups have all their rows in one task. See Xu et al.,
"Handling Data Skew in Parallel Joins in Shared-Nothing Systems" (2008).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

MIN_HOT_ROWS = 128
MAX_HOT_GROUPS = 16_384


def group_totals(df: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Return the row ``count`` and the named aggregates for each ``key``."""
    return df.groupBy(key).agg(
        F.count("*").alias("count"),
        *(expr.alias(name) for name, expr in totals.items()),
    )


def join_totals(df: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to its ``group_totals``, omitting the ``count`` column.

    ``totals`` may omit small groups or have extra columns, and must be fixed-width. Totals for the largest
    ``MAX_HOT_GROUPS`` groups with at least ``MIN_HOT_ROWS`` rows are broadcast, and their rows are salted with a
    content hash to spread them across tasks. Every other group has fewer than ``MIN_HOT_ROWS`` rows or at most
    ``1 / MAX_HOT_GROUPS`` of all rows.
    """
    agg_cols = [name for name in totals.columns if name not in (key, "count")]
    packed_df = totals.filter(isnotnull(key)).select(
        key, struct("count", *agg_cols).alias("_totals")
    )
    count = col("_totals.count")
    hot_keys_df = (
        packed_df.filter(count >= MIN_HOT_ROWS)
        .orderBy(count.desc(), key)
        .limit(MAX_HOT_GROUPS)
        .toDF(key, "_hot")
    )
    salt = when(isnull("_hot"), 0).otherwise(xxhash64(*df.columns))
    salted_df = df.join(broadcast(hot_keys_df), key, "left").withColumn("_lane", salt)
    # The totals all use salt 0. Derive it from a column, since a literal would be optimised out of the join keys.
    joined_df = salted_df.join(
        packed_df.withColumn("_lane", least(count, lit(0))).hint("merge"),
        [key, "_lane"],
        "left",
    )
    matched = coalesce("_hot", "_totals")
    return joined_df.filter(matched.isNotNull()).select(
        *df.columns, *(matched[name].alias(name) for name in agg_cols)
    )


def with_totals(df: DataFrame, key: str, **totals: Column) -> DataFrame:
    """Add group aggregates to each row, like a window function, without concentrating a large group in one task."""
    return join_totals(df, group_totals(df, key, **totals), key)
