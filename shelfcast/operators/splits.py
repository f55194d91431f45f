"""Time-based splits of feature rows that prevent label leakage between training and evaluation periods."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.logic import all_matches, first_match
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.panel import ORIGIN, SKU
from shelfcast.operators.ranking import with_rows_before
from shelfcast.settings import Fold, SplitSettings

SPLIT = "split_name"
SPLIT_NAMES = ("train", "validation", "test")

_SAMPLE_BUCKET_BITS = 12


def with_split(df: DataFrame, splits: SplitSettings, horizon_days: int) -> DataFrame:
    """Add ``split_name``, purging forecast origins whose label horizon would span two splits."""
    origin = col(ORIGIN)
    horizon = timedelta(days=horizon_days)
    rules = {
        "train": origin <= splits.train_label_end - horizon,
        "validation": origin.between(
            splits.validation_start, splits.validation_label_end - horizon
        ),
        "test": origin >= splits.test_start,
    }
    return df.withColumn(SPLIT, first_match(rules)).filter(isnotnull(SPLIT))


def split_sizes(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return the row count, SKU count and origin range per split, plus a row count for each named condition."""
    return df.groupBy(SPLIT).agg(
        count("*").alias("row_count"),
        count_distinct(SKU).alias("sku_count"),
        F.min(ORIGIN).alias("first_origin"),
        F.max(ORIGIN).alias("last_origin"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def is_train_row(fold: Fold, horizon_days: int) -> Column:
    """Check whether a row's label is complete by the end of the fold's training period."""
    return col(ORIGIN) <= fold.train_label_end - timedelta(days=horizon_days)


def validates(fold: Fold) -> Column:
    """Check whether a row's forecast origin is within the fold's validation period."""
    return col(ORIGIN).between(fold.validation_start, fold.validation_end)


def fold_train_rows(
    df: DataFrame, folds: Sequence[Fold], horizon_days: int
) -> DataFrame:
    """Explode each row into one row per ``fold`` whose training set includes it."""
    return df.withColumn(
        "fold",
        explode(
            all_matches({fold.name: is_train_row(fold, horizon_days) for fold in folds})
        ),
    )


def fold_validation_rows(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Assign each row to the first ``fold`` whose validation period includes it, dropping unmatched rows."""
    return df.withColumn(
        "fold", first_match({fold.name: validates(fold) for fold in folds})
    ).dropna(subset="fold")


def fold_manifest(df: DataFrame, folds: Sequence[Fold], horizon_days: int) -> DataFrame:
    """Return training and validation row counts and observed origin ranges per fold. Empty input yields no rows."""
    origin_counts_df = df.groupBy(ORIGIN).count()
    fold_memberships = [
        struct(
            lit(fold.name).alias("fold"),
            is_train_row(fold, horizon_days).alias("train"),
            validates(fold).alias("validation"),
        )
        for fold in folds
    ]

    def summarize_split(split: str) -> list[Column]:
        origin = when(col(split), col(ORIGIN))
        size = F.sum(when(col(split), col("count")).otherwise(0))
        return [
            size.alias(f"{split}_rows"),
            F.min(origin).alias(f"{split}_start"),
            F.max(origin).alias(f"{split}_end"),
        ]

    assigned_df = origin_counts_df.select("*", inline(array(*fold_memberships)))
    return assigned_df.groupBy("fold").agg(
        *summarize_split("train"), *summarize_split("validation")
    )


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``n`` rows per group (all rows of smaller groups), numbered by ``draw_rank``.

    Rows are ranked by a hash of their keys, so the sample is independent of row order and partitioning, and
    any prefix of the ranking is also a uniform sample. Rows are first counted in buckets of leading hash
    bits, so only the buckets containing the lowest ``n`` hashes need to be sorted.
    """
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), *group_cols, *key_cols))
    hashed_df = hashed_df.withColumn(
        "_bucket", shiftright("_draw", 64 - _SAMPLE_BUCKET_BITS)
    )
    bucket_cols = [*group_cols, "_bucket"]
    bucket_offsets_df = with_rows_before(
        hashed_df.groupBy(*bucket_cols).count(), group_cols, ["_bucket"], "count"
    )
    bucket_lookup = Lookup(
        bucket_offsets_df.filter(col("rows_before") < n).select(*bucket_cols),
        bucket_cols,
    )
    ranked_df = with_rows_before(
        bucket_lookup.join(hashed_df), group_cols, ["_draw", *key_cols]
    )
    return ranked_df.filter(col("rows_before") < n).select(
        *df.columns, (col("rows_before") + 1).alias("draw_rank")
    )
