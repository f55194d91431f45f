"""Distributed sorted arrays of hash keys, range-partitioned so that a prefix covers only a few shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
)

from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranking import with_rows_before
from shelfcast.sources.folders import stored

_TREE = ["length", "tree"]


class PrefixRanges:
    """Prefix index over materialized rows with a unique ``row`` id, a ``length`` and ``keys`` (one hash key per tree).

    For each tree and length, rows are ranked by key and split into shards of ``shard_rows``, so shards stay balanced
    even with duplicate keys. Each row is stored once, along with its shard id in every tree.
    """

    def __init__(
        self, df: DataFrame, trees: int, key_bits: int, shard_rows: int
    ) -> None:
        self._trees, self._key_bits = trees, key_bits
        entries = df.select("row", "length", posexplode("keys").alias("tree", "key"))
        ranked_df = stored(
            with_rows_before(entries, _TREE, ["key", "row"]).drop("group_rows")
        )
        shard = self._shard(expr(f"rows_before div {shard_rows}"))
        assignments = ranked_df.groupBy("row").agg(collect_list(shard).alias("shards"))
        self._rows = stored(df.drop("keys").join(assignments, "row").drop("row"))
        self._first_keys = stored(
            ranked_df.filter(col("rows_before") % shard_rows == 0).select(*_TREE, "key")
        )

    def _shard(self, shard_index: Column) -> Column:
        return (shard_index * self._trees + col("tree")).alias("shard")

    def covered(self, queries: DataFrame) -> DataFrame:
        """Return ``row, length, shard`` for the shards that may match the first ``depth`` bits of a query's ``keys``.

        The empty prefix matches every row, so it needs only one tree. Both bounds of a prefix range are ranked against
        the shards' first keys, so those keys do not have to fit on a single machine.
        """
        query_keys = queries.select(
            "row", "length", "depth", posexplode("keys").alias("tree", "key")
        )
        width = expr(f"shiftleft(1L, {self._key_bits} - depth)")
        lower_bound = col("key") - col("key") % width
        bounds = query_keys.filter("depth > 0 or tree = 0").select(
            *_TREE,
            explode(array(lower_bound, lower_bound + width)).alias("key"),
            lit(0).alias("opens"),
            "row",
        )
        combined_df = bounds.unionByName(
            self._first_keys.withColumn("opens", lit(1)), allowMissingColumns=True
        )
        ranked_df = with_rows_before(
            combined_df, _TREE, ["key", "opens", "row"], "opens"
        ).filter("opens = 0 and group_rows > 0")
        shard_index = greatest(col("rows_before") - 1, lit(0))
        shard_ranges = ranked_df.groupBy("row", *_TREE).agg(
            sequence(F.min(shard_index), F.max(shard_index)).alias("places")
        )
        return shard_ranges.withColumn("place", explode("places")).select(
            "row", "length", self._shard(col("place"))
        )

    def rows_of(self, probes: DataFrame) -> DataFrame:
        """Return the rows of each distinct ``length, shard`` in ``probes``, once per shard."""
        shard_lookup = Lookup(
            probes.select("length", "shard").distinct(), ["length", "shard"]
        )
        return shard_lookup.among(
            self._rows.withColumn("shard", explode("shards")).drop("shards")
        )
