"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from shelfcast.operators.measured import SizedTable, StoreFn
from shelfcast.session import materialize

MAX_BROADCAST_BYTES = 32 << 20

# Kept small because all per-task sketches are merged in one place. It still detects any key with 1% of the rows.
_WATCHED_KEYS = 100


def key_sketch(keys: Sequence[str]) -> Column:
    """Aggregate the row count and the hashes and approximate counts of the most frequent keys into JSON."""
    top_keys = call_function(
        "approx_top_k", xxhash64(*keys), lit(_WATCHED_KEYS), lit(2 * _WATCHED_KEYS)
    )
    return to_json(struct(F.count("*").alias("rows"), top_keys.alias("frequent")))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sketch: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting each hot key of ``df`` across partitions in proportion to its row count.

    Only hot keys are replicated in ``lookup``; a right join also returns their unmatched replicas. Hot keys
    are detected with a ``key_sketch``, computed here unless one observed at write time is passed in. Sketch
    errors can affect partition balance but never the join result.
    """
    salt_counts = _hot_key_salt_counts(df, keys, sketch)
    if not salt_counts:
        return df.join(lookup, list(keys), how)
    hot_key_hashes = lit(list(salt_counts)).cast("array<bigint>")
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    num_salts = coalesce(
        map_from_arrays(hot_key_hashes, lit(list(salt_counts.values())))[key_hash],
        lit(1),
    )
    # Unlike a random salt, the partition ID is stable across task retries.
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _hot_key_salt_counts(
    df: DataFrame, keys: Sequence[str], sketch: str | None
) -> dict[int, int]:
    """Return salt counts by key hash for keys with more rows than an average shuffle partition."""
    if df.isStreaming:
        return {}
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_stats = json.loads(sketch or df.agg(key_sketch(keys)).first()[0])
    salt_counts = {
        entry["item"]: math.ceil(entry["count"] * num_partitions / key_stats["rows"])
        for entry in key_stats["frequent"]
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}


class Lookup:
    """A per-group lookup table for joining back to detail rows, materialized once and sized as it is stored.

    Up to ``MAX_BROADCAST_BYTES`` it is broadcast (``is_broadcast``), which avoids shuffling the detail rows.
    Larger tables use a ``salted_join``.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], store: StoreFn = materialize
    ) -> None:
        self.measured = SizedTable.of(table, store)
        self.table = self.measured.table
        self.keys = list(keys)
        self.is_broadcast = self.measured.size_bytes <= MAX_BROADCAST_BYTES
        self.is_empty = not self.measured.size_bytes

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, to this table."""
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table.hint("merge"), self.keys, how)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this table (semi join). Skips scanning ``df`` if the table is empty."""
        return (
            df.limit(0)
            if self.is_empty
            else self.join(df, "left_semi").select(*df.columns)
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in this table (anti join)."""
        return df if self.is_empty else self.join(df, "left_anti").select(*df.columns)
