"""Approximate nearest neighbour search by cosine similarity, using LSH forests.

A few routing trees are distributed across the cluster: each sorts all rows by hash key and range-partitions
them into shards of bounded size. A query first probes its own shard in each tree, then expands in rounds to the
shards covered by shorter prefixes, until its current results show that a nearer neighbour is unlikely to remain.
Within a shard, a forest with many more trees is searched in the same way.

See Bawa, Condie and Ganesan, "LSH Forest" (2005); the stopping criterion is from Aumüller et
al., "PUFFINN" (2019).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfcast.errors import SettingsError
from shelfcast.functions.numbers import is_finite
from shelfcast.llm.arrays import list_array, ranges
from shelfcast.llm.frames import column, with_batch_columns
from shelfcast.llm.prefix_ranges import PrefixRanges
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranking import top_rows
from shelfcast.sources.folders import stored

# A key is the tree index followed by this many hash bits, so one sorted array can hold all trees.
HASH_BITS = 48

_ROWS_AT_ONCE = 256
_BITS_PER_ROUND = 3
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. Each true neighbour is found with probability at least ``recall`` on any data; 1 is exact.

    More trees and larger shards reduce comparisons; a task holds ``shard_rows * trees`` keys. More
    ``routing_trees`` let a query stop at a longer prefix, but each adds a copy of the rows in the first round.
    """

    recall: float = 0.95
    trees: int = 128
    shard_rows: int = 16_384
    seed: int = 0
    routing_trees: int = 6

    def __post_init__(self) -> None:
        tree_counts = self.trees, self.routing_trees
        if not (
            0 < self.recall <= 1
            and max(tree_counts) < 1 << 15
            and min(*tree_counts, self.shard_rows) > 0
        ):
            raise SettingsError(
                "recall must be in (0, 1], trees below 32768, and the sizes positive"
            )


class PrefixForest:
    """In-memory LSH forest in which each tree holds the rows sorted by their random-hyperplane hash."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> None:
        self._ids = ids
        self._vectors = _rescale(vectors)
        self._settings = settings
        self._norms = np.sqrt((self._vectors**2).sum(axis=1))
        self._planes = _random_hyperplanes(
            vectors.shape[1], settings.trees, settings.seed
        )
        keys = _hash_keys(self._vectors, self._planes).T
        order = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = -1.0,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and cosine similarities of the ``k`` nearest rows found per query, excluding its own id.

        ``min_scores`` holds, per query, a similarity that ``k`` rows elsewhere already reach. The search does not
        expand to find rows below it.
        """
        queries = _rescale(queries)
        keys = _hash_keys(queries, self._planes)
        return map(
            partial(self._nearest, k),
            ids,
            queries,
            keys,
            np.broadcast_to(min_scores, len(ids)),
        )

    def _ascend(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Find the longest prefix match for the keys in any tree, then shorten the prefix in all trees at once.

        Yields each prefix length with the indices of the rows it adds.
        """
        low = high = np.searchsorted(self._keys, keys)
        differing_bits = self._keys.take([low - 1, low], mode="clip") ^ keys
        for suffix_bits in range(int(differing_bits.min()).bit_length(), HASH_BITS):
            prefixes = keys >> suffix_bits << suffix_bits
            next_low, next_high = np.searchsorted(
                self._keys, [prefixes, prefixes + (1 << suffix_bits)]
            )
            if (next_high - next_low).sum() > 4 * len(self._ids):
                break
            new_positions = ranges(
                np.concatenate([next_low, high]),
                np.concatenate([low - next_low, next_high - high]),
            )
            yield HASH_BITS - suffix_bits, self._rows[new_positions]
            low, high = next_low, next_high
        # The empty prefix matches every row, and one full scan is cheaper than the remaining levels.
        yield 0, np.arange(len(self._ids))

    def _nearest(
        self, k: int, query_id: int, query: np.ndarray, keys: np.ndarray, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        norm = np.sqrt((query**2).sum())
        unseen = self._ids != query_id
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for depth, rows in self._ascend(keys):
            if len(rows := rows[unseen[rows]]):
                rows = np.sort(rows)
                rows = rows[np.diff(rows, prepend=-1) > 0]
                unseen[rows] = False
                cosines = np.einsum("ij,j->i", self._vectors[rows], query) / (
                    self._norms[rows] * norm
                )
                ids, scores = _select_top_scores(
                    np.append(ids, self._ids[rows]), np.append(scores, cosines), k
                )
            min_score = max(floor, scores[-1]) if len(ids) == k else floor
            collision_prob = 1 - math.acos(max(-1.0, min(1.0, min_score))) / math.pi
            if (
                1 - collision_prob**depth
            ) ** self._settings.trees < 1 - self._settings.recall:
                break
        return ids, scores


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` approximate nearest rows, or all if fewer, as ``query_id, rank, vec_id, score``.

    ``score`` is the exact cosine similarity in double precision, and ties go to the smaller id. Rows with the
    query's id or a different dimension are not candidates. Rows with a null id are skipped, as are vectors that are
    null, empty, all zero or contain a null or non-finite value. Duplicate rows count once; queries with the same
    id share one result list. Other columns are ignored, and an empty input returns an empty DataFrame.

    Routing is skipped when it cannot save a probe: in an exact search, or with no more shards than routing trees.
    """
    if k < 1:
        raise SettingsError("k must be positive")
    valid_vectors, valid_queries = (
        _select_valid_vectors(df, vec_id, embedding) for df in (vectors, queries)
    )
    shard_counts = valid_vectors.groupBy("length").agg(
        ceil(count("*") / settings.shard_rows).alias("shards")
    )
    shard_lookup = Lookup(shard_counts, ["length"])
    max_shards = shard_lookup.table.agg(F.max("shards")).first()[0] or 0
    if max_shards > settings.routing_trees and settings.recall < 1:
        top_k_df = _search_by_prefix(
            valid_vectors, valid_queries, k, settings, max_shards.bit_length()
        )
    else:
        sharded_vectors = shard_lookup.join(valid_vectors).withColumn(
            "shard", pmod(xxhash64("id", "vector"), "shards")
        )
        replicated_queries = shard_lookup.join(valid_queries).withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        )
        top_k_df = _top_k_neighbours(
            _visit(
                sharded_vectors,
                replicated_queries.withColumn("floor", lit(-1.0)),
                k,
                settings,
            ),
            k,
        )
    return top_k_df.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    **columns: str,
) -> float | None:
    """Return the recall relative to a brute-force search, or None if there are no true neighbours."""
    exact_df = nearest_neighbours(
        vectors, queries, k, replace(settings, recall=1, trees=1), **columns
    )
    approx_df = (
        nearest_neighbours(vectors, queries, k, settings, **columns)
        .select("query_id", "vec_id")
        .distinct()
    )
    hits = exact_df.join(
        approx_df.withColumn("hit", lit(1)), ["query_id", "vec_id"], "left"
    )
    return hits.agg(avg(coalesce("hit", lit(0)))).first()[0]


def _select_valid_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    vectors = df.select(
        column(vec_id).cast("long").alias("id"), column(embedding).alias("vector")
    )
    all_finite = forall("vector", lambda value: value.isNotNull() & is_finite(value))
    is_valid = isnotnull("id") & all_finite & exists("vector", lambda value: value != 0)
    return vectors.filter(is_valid).distinct().withColumn("length", size("vector"))


def _search_by_prefix(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings,
    shard_bits: int,
) -> DataFrame:
    """Search the routing trees with a shorter prefix each round. A prefix of ``shard_bits`` covers about one shard."""
    # Split the allowed miss rate evenly between routing and the per-shard forests.
    settings = replace(settings, recall=(1 + settings.recall) / 2)
    # Ties go to the smaller id, so only the first k + 1 ids of identical vectors can appear in a result.
    candidates = top_rows(rows, ["id"], k + 1, ["vector"]).drop("rank_no")
    index = PrefixRanges(
        _with_routing_keys(candidates, settings),
        settings.routing_trees,
        HASH_BITS,
        settings.shard_rows,
    )
    pending_df = _with_routing_keys(queries, settings).withColumns(
        {"depth": lit(HASH_BITS), "floor": lit(-1.0)}
    )
    top_k_df = rows.sparkSession.createDataFrame([], f"{_FOUND}, rank_no int")
    probed_df = rows.sparkSession.createDataFrame(
        [], "row long, length int, shard long"
    )

    depth = col("depth")
    target_depth = _sufficient_depth(col("floor"), settings)
    reduced_depth = greatest(
        target_depth, least(depth, lit(shard_bits)) - _BITS_PER_ROUND
    )
    # Fall back to the empty prefix (a full scan) once the prefixes together cover as much as one whole tree.
    next_depth = when(
        reduced_depth > math.log2(settings.routing_trees), reduced_depth
    ).otherwise(0)
    while not pending_df.isEmpty():
        probes = stored(
            index.covered(pending_df).join(probed_df, probed_df.columns, "left_anti")
        )
        matches = _visit(
            index.rows_of(probes),
            pending_df.join(probes.drop("length"), "row"),
            k,
            settings,
        )
        top_k_df = stored(
            _top_k_neighbours(top_k_df.drop("rank_no").union(matches).distinct(), k)
        )
        probed_df = probed_df.union(probes)
        min_scores = (
            top_k_df.filter(col("rank_no") == k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        updated_df = (
            pending_df.drop("floor")
            .join(min_scores, "id", "left")
            .fillna(-1.0, ["floor"])
        )
        pending_df = stored(
            updated_df.filter(target_depth < depth).withColumn("depth", next_depth)
        )
    return top_k_df


def _sufficient_depth(cosine: Column, settings: ForestSettings) -> Column:
    """Return the longest prefix length at which some routing tree finds a row of this cosine at the target recall."""
    angle = acos(greatest(least(cosine, lit(1 - 1e-12)), lit(1e-12 - 1)))
    per_tree_recall = 1 - (1 - settings.recall) ** (1 / settings.routing_trees)
    return least(
        F.floor(math.log(per_tree_recall) / log1p(-angle / math.pi)), lit(HASH_BITS)
    ).cast("int")


def _with_routing_keys(rows: DataFrame, settings: ForestSettings) -> DataFrame:
    """Add a unique ``row`` id and the routing tree ``keys``, then materialize the result."""

    def hash_batch(vectors: pa.Array) -> Iterator[list[pa.Array]]:
        dims = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), settings.routing_trees), np.int64)
        for dim in np.unique(dims):
            values = (
                vectors.filter(dims == dim).flatten().to_numpy(zero_copy_only=False)
            )
            planes = _random_hyperplanes(dim, settings.routing_trees, settings.seed + 1)
            keys[dims == dim] = _hash_keys(
                _rescale(values.astype(np.float64).reshape(-1, dim)), planes
            )
        yield [list_array(keys.ravel(), [settings.routing_trees] * len(keys))]

    hashed_df = with_batch_columns(rows, col("vector"), "keys array<long>", hash_batch)
    return stored(hashed_df.withColumn("row", monotonically_increasing_id()))


def _visit(
    rows: DataFrame, visitors: DataFrame, k: int, settings: ForestSettings
) -> DataFrame:
    """Run each query in ``visitors`` against its shard. Each shard builds its forest once and streams the queries."""
    common_cols = "length", "shard", "id", "vector"
    combined_df = visitors.select(*common_cols, "floor").unionByName(
        rows.select(*common_cols), allowMissingColumns=True
    )
    return (
        combined_df.withColumn("is_query", isnotnull("floor"))
        .repartition("length", "shard")
        .sortWithinPartitions("length", "shard", "is_query")
        .mapInArrow(partial(_search_shards, k, settings), _FOUND)
    )


def _top_k_neighbours(matches: DataFrame, k: int) -> DataFrame:
    return top_rows(matches, [desc("score"), "vec_id"], k, ["query_id"])


def _search_shards(
    k: int, settings: ForestSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            dims, shards, is_query, ids = (
                batch[name].to_pylist()
                for name in ("length", "shard", "is_query", "id")
            )
            vectors = np.split(
                batch["vector"].flatten().to_numpy(zero_copy_only=False),
                np.cumsum(dims)[:-1],
            )
            yield from zip(
                zip(dims, shards), is_query, ids, vectors, batch["floor"].to_pylist()
            )

    indexed_shard = forest = None
    for (shard, is_query), rows in groupby(iter_rows(), itemgetter(0, 1)):
        if not is_query:
            _, _, ids, vectors, _ = zip(*rows)
            indexed_shard = shard
            forest = PrefixForest(
                np.array(ids), np.array(vectors, np.float64), settings
            )
        elif shard == indexed_shard:
            for chunk in batched(rows, _ROWS_AT_ONCE):
                _, _, ids, vectors, min_scores = zip(*chunk)
                match_ids, scores = zip(
                    *forest.search(
                        np.array(ids),
                        np.array(vectors, np.float64),
                        k,
                        np.array(min_scores),
                    )
                )
                columns = [
                    np.repeat(ids, list(map(len, match_ids))),
                    np.concatenate(match_ids),
                    np.concatenate(scores),
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _random_hyperplanes(dim: int, trees: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(
        (dim, trees * HASH_BITS), np.float32
    )


def _hash_keys(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute each vector's hash key in every tree."""
    chunks = (
        vectors[start : start + _ROWS_AT_ONCE].astype(np.float32)
        for start in range(0, len(vectors), _ROWS_AT_ONCE)
    )
    sign_bits = np.concatenate(
        [np.packbits(chunk @ planes > 0, axis=1) for chunk in chunks]
    )
    padded = np.pad(
        sign_bits.reshape(len(vectors), -1, HASH_BITS // 8),
        ((0, 0), (0, 0), (8 - HASH_BITS // 8, 0)),
    )
    return padded.view(">i8")[..., 0] | np.arange(padded.shape[1]) << HASH_BITS


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by powers of two to keep squares in range without changing cosines or their rounding."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _select_top_scores(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
