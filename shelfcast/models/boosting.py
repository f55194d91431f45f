"""Gradient-boosted trees with absolute or Poisson loss, fitted on all rows.

A group of fits (e.g. trials times folds) reads one table that stores each subset's rows once: the subset's binned
features, at one byte each, and a running score per fit. As in Spark ML's solvers, rows are stacked into blocks,
because passing them to a task individually would cost more than the aggregation itself. In a *pass*, every task
sums the statistics needed by each in-progress tree. Spark merges these partial sums by tree until one remains, or
a few small ones. Only those are collected, and their size is bounded by the model settings. Sums are compressed
for transfer.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate, count
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions.logic import holds
from shelfcast.models.booster import Booster
from shelfcast.models.examples import Examples, SubsetSummary
from shelfcast.models.histograms import Bins
from shelfcast.models.routing import BinnedRows
from shelfcast.models.transport import compress_array, decompress_array
from shelfcast.models.trees import TreeEnsemble
from shelfcast.session import default_options, run_in_parallel, materialize
from shelfcast.settings import Boosting

BATCH_ROWS = 262_144
PARTITION_ROWS = 2_000_000
MERGE_FAN_IN = 16
# While a fit's sums average at most this size per pass, collecting the last partials is cheaper than another shuffle.
PASS_BYTES = 1 << 20
ROUNDS_PER_RESCORE = 3
ROUNDS_PER_CHECKPOINT = 18

# One group of fits keeps the cluster busy while the driver selects splits for the other.
_TEAMS = 2
_LEVELS_PER_ROUND = 2
_ORDERING_FEATURES = 3
# Stream blocks to tasks one at a time. An Arrow batch holding a whole partition is copied whenever its buffers grow.
_BLOCK_BY_BLOCK = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}
_BLOCK = pa.schema(
    {
        "pool": pa.int32(),
        "labels": pa.binary(),
        "draws": pa.binary(),
        "bins": pa.binary(),
    }
)
_LABEL_TYPES = {1: np.uint8, 2: np.uint16, 4: np.uint32, 8: np.float64}
_PIECE = _BLOCK.append(pa.field("partition", pa.int32()))
_SUMS = pa.schema(
    {"pool": pa.int32(), "fit": pa.int32(), "tree": pa.int32(), "sums": pa.binary()}
)

Fit = tuple[Boosting, str]
# (subset name, bin count): fits with the same key form a pool and share their binned rows.
_PoolKey = tuple[str, int]
# Keyed by (pool index within the group, fit index within the pool).
_Boosters = Mapping[tuple[int, int], Booster]
_Sums = dict[tuple[int, int, int], np.ndarray]


def fit_boosted(
    examples: Examples,
    summaries: Mapping[str, SubsetSummary],
    fits: Sequence[Fit],
    seed: int,
) -> dict[Fit, TreeEnsemble]:
    """Fit each (parameters, subset name) pair. Fit grouping and row partitioning do not affect the trees."""
    spark = examples.rows.sparkSession
    boosters = {
        (params, subset): Booster(params, summaries[subset], seed)
        for params, subset in fits
    }
    pools: dict[_PoolKey, list[Booster]] = defaultdict(list)
    for (params, subset), booster in boosters.items():
        pools[subset, params.bins].append(booster)
    sizes = {pool: summaries[pool[0]].row_count for pool in pools}
    groups: list[list[_PoolKey]] = [[] for _ in range(min(_TEAMS, len(pools)))]
    for pool in sorted(pools, key=sizes.get, reverse=True):
        min(groups, key=lambda group: sum(map(sizes.get, group))).append(pool)

    def fit_group(group: Sequence[_PoolKey]) -> None:
        rows_per_core = max(
            sum(map(sizes.get, group)) / spark.sparkContext.defaultParallelism,
            BATCH_ROWS / 8,
        )
        # Every pass waits for its last task, so give each core the same number of tasks.
        partition_rows = rows_per_core / math.ceil(rows_per_core / PARTITION_ROWS)
        partitions = [max(round(sizes[pool] / partition_rows), 1) for pool in group]
        table = _blocks(
            examples, [(pool[0], pools[pool][0].bins) for pool in group], partitions
        )
        group_boosters = {
            (pool_id, fit): booster
            for pool_id, pool in enumerate(group)
            for fit, booster in enumerate(pools[pool])
        }
        _boost(
            table.withColumns({f"scores_{fit}": lit(b"") for _, fit in group_boosters}),
            group_boosters,
            max(partitions),
        )

    with default_options(spark, _BLOCK_BY_BLOCK):
        run_in_parallel(spark, *(partial(fit_group, group) for group in groups))
    return {fit: booster.model() for fit, booster in boosters.items()}


def _blocks(
    examples: Examples, pools: Sequence[tuple[str, Bins]], partitions: Sequence[int]
) -> DataFrame:
    """Build each pool's row blocks in dedicated partitions, with a hash of the row keys for deterministic sampling.

    A block's ``labels``, ``draws`` and ``bins`` are raw arrays of doubles (after ``_downcast_labels``), 32-bit
    integers and bytes. Rows are read once for all pools and binned map-side, so they are shuffled as block
    fragments rather than individually.
    """
    input_df = examples.rows.where(
        reduce(or_, (examples.subsets[subset] for subset, _ in pools))
    ).select(
        col(examples.label).cast("double").alias("label"),
        F.hash(*examples.keys).alias("draw"),
        *(
            holds(examples.subsets[subset]).alias(f"in_{pool_id}")
            for pool_id, (subset, _) in enumerate(pools)
        ),
        *(
            col(name).cast("double").alias(f"input_{index}")
            for index, name in enumerate(examples.features)
        ),
    )
    partition_offsets = [0, *accumulate(partitions)]

    def bin_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for parts in _batch_parts(batches, len, BATCH_ROWS):
            labels, row_hashes, *columns = map(
                np.asarray, pa.concat_batches(parts).columns
            )
            for pool_id, (_, bins) in enumerate(pools):
                if not len(indices := np.flatnonzero(columns[pool_id])):
                    continue
                buckets = (row_hashes.take(indices) % partitions[pool_id]).astype(
                    np.min_scalar_type(partitions[pool_id])
                )
                indices, ends = indices.take(
                    np.argsort(buckets, kind="stable")
                ), np.cumsum(np.bincount(buckets))
                binned = np.stack(
                    bins.encode(
                        [values.take(indices) for values in columns[len(pools) :]]
                    )
                )
                arrays = (
                    _downcast_labels(labels.take(indices)),
                    row_hashes.take(indices),
                    binned,
                )
                for partition, (start, end) in enumerate(
                    zip([0, *ends], ends), partition_offsets[pool_id]
                ):
                    if start < end:
                        fragment = (
                            [values[..., start:end].tobytes()] for values in arrays
                        )
                        yield pa.record_batch(
                            [[pool_id], *fragment, [partition]], _PIECE
                        )

    def assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            _Block(batch, row, {}) for batch in batches for row in range(len(batch))
        )
        for parts in _batch_parts(
            fragments, lambda fragment: len(fragment.labels), PARTITION_ROWS
        ):
            labels, row_hashes, binned = map(
                np.hstack,
                zip(*((part.labels, part.draws, part.rows.columns) for part in parts)),
            )
            for indices in _partition_similar_rows(labels, binned):
                arrays = (
                    _downcast_labels(labels.take(indices)),
                    row_hashes.take(indices),
                    binned.take(indices, axis=1),
                )
                yield pa.record_batch(
                    [[parts[0].pool], *([values.tobytes()] for values in arrays)],
                    _BLOCK,
                )

    partitioned_df = input_df.mapInArrow(
        bin_and_partition, from_arrow_schema(_PIECE)
    ).repartitionById(partition_offsets[-1], "partition")
    return materialize(
        partitioned_df.mapInArrow(assemble_blocks, from_arrow_schema(_BLOCK))
    )


def _partition_similar_rows(labels: np.ndarray, binned: np.ndarray) -> list[np.ndarray]:
    """Return each block's row indices. Multiple blocks are clustered by the features most correlated with the label.

    Trees split on those features first, so a block's rows reach fewer nodes and more trees can share an aggregation.
    """
    if (num_blocks := round(len(labels) / BATCH_ROWS)) < 2:
        return [np.arange(len(labels))]
    signs = np.sign(labels - np.median(labels))
    signs -= signs.mean()
    correlations = [
        abs((signs * codes).sum()) / (codes.std() or 1.0) for codes in binned
    ]
    return np.array_split(
        np.lexsort(binned[np.argsort(correlations)[-_ORDERING_FEATURES:]]), num_blocks
    )


def _downcast_labels(labels: np.ndarray) -> np.ndarray:
    """Downcast count labels to the smallest unsigned type, as every pass transfers them. Leave others unchanged."""
    with np.errstate(invalid="ignore"):
        int_labels = labels.astype(np.uint32)
    return (
        int_labels.astype(np.min_scalar_type(int_labels.max()))
        if np.array_equal(int_labels, labels)
        else labels
    )


def _batch_parts(
    parts: Iterator, count_rows: Callable[..., int], min_rows: int
) -> Iterator[list]:
    """Group consecutive parts into batches of at least ``min_rows`` rows. The last batch may be smaller."""
    for first in parts:
        batch, num_rows = [first], count_rows(first)
        while num_rows < min_rows and (part := next(parts, None)) is not None:
            batch.append(part)
            num_rows += count_rows(part)
        yield batch


def _boost(table: DataFrame, boosters: _Boosters, partitions: int) -> None:
    cached_dfs = [table.persist()]
    collector = _TreeAggregator(partitions)
    try:
        for round_no in count(1):
            active = {
                key: booster for key, booster in boosters.items() if not booster.is_done
            }
            if not active:
                return
            if round_no % ROUNDS_PER_RESCORE == 0 and any(
                booster.unscored for booster in active.values()
            ):
                table = _update_scores(table, active)
                table = (
                    materialize(table)
                    if round_no % ROUNDS_PER_CHECKPOINT == 0
                    else table
                )
                cached_dfs.append(table.persist())
            _run_round(table, active, collector)
            while len(cached_dfs) > 1:
                cached_dfs.pop(0).unpersist()
    finally:
        for df in cached_dfs:
            df.unpersist()


def _run_round(table: DataFrame, active: _Boosters, collector: _TreeAggregator) -> None:
    """Run one boosting round. Passes after tree growth only refine medians, so their count does not affect trees."""
    for booster in active.values():
        booster.begin_round()
    for pass_no in count():
        grow = pass_no < _LEVELS_PER_ROUND
        pending = {
            key: booster.for_tasks()
            for key, booster in active.items()
            if booster.due(grow)
        }
        if not pending:
            break
        pruned_df = _select_booster_scores(table, pending)
        merged = collector.collect(
            pruned_df.mapInArrow(
                partial(_measure, pending, grow), from_arrow_schema(_SUMS)
            ),
            pending,
        )
        for key in pending:
            active[key].advance(
                {
                    tree_key[2]: sums
                    for tree_key, sums in merged.items()
                    if tree_key[:2] == key
                }
            )
    for booster in active.values():
        booster.end_round()


def _select_booster_scores(table: DataFrame, boosters: _Boosters) -> DataFrame:
    """Prune the score columns of other fits to avoid sending unused data to every task."""
    return table.select(
        *_BLOCK.names, *sorted({f"scores_{fit}" for _, fit in boosters})
    )


class _TreeAggregator:
    """Merges each tree's partial sums, one per task in its pool, at most ``MERGE_FAN_IN`` at a time.

    The final merge runs on the driver until collected data exceeds the ``PASS_BYTES`` budget, and in a task afterwards.
    """

    def __init__(self, num_parts: int) -> None:
        self._parts = num_parts
        self._collected_parts = MERGE_FAN_IN
        self._spare_bytes = 0

    def collect(self, sums: DataFrame, boosters: _Boosters) -> _Sums:
        num_parts = self._parts
        if num_parts > self._collected_parts:
            sums = sums.withColumn("part", spark_partition_id().cast("long"))
        while num_parts > self._collected_parts:
            num_parts = math.ceil(num_parts / MERGE_FAN_IN)
            groups = sums.withColumn("into", expr(f"part div {MERGE_FAN_IN}")).groupBy(
                "pool", "fit", "tree", "into"
            )
            sums = groups.applyInArrow(
                _make_merge_fn(boosters, is_last=num_parts == 1), sums.schema
            )
        collected = sums.toArrow()
        self._spare_bytes += PASS_BYTES * len(boosters) - collected.nbytes
        if self._spare_bytes < 0:
            self._collected_parts = 1
        return _merged(boosters, collected)


def _make_merge_fn(
    boosters: _Boosters, is_last: bool
) -> Callable[[tuple, pa.Table], pa.Table]:
    def merge_group(key: tuple, group: pa.Table) -> pa.Table:
        sums = _merged(boosters, group.sort_by("part"))
        if is_last:
            sums = {
                tree_key: boosters[tree_key[:2]].condensed(tree_key[2], total)
                for tree_key, total in sums.items()
            }
        return pa.table(_sums_to_batch(sums)).append_column(
            "part", [pa.repeat(key[-1], 1)]
        )

    return merge_group


def _merged(boosters: _Boosters, sums: pa.Table) -> _Sums:
    partials = defaultdict(list)
    for tree_key, values in zip(
        zip(*(sums[name].to_pylist() for name in _SUMS.names[:3])), sums["sums"]
    ):
        partials[tree_key].append(decompress_array(values, float))
    return {
        tree_key: boosters[tree_key[:2]].merge(tree_key[2], arrays)
        for tree_key, arrays in partials.items()
    }


def _sums_to_batch(sums: _Sums) -> pa.RecordBatch:
    return pa.record_batch(
        [*zip(*sums), [compress_array(values) for values in sums.values()]], _SUMS
    )


class _Block:
    """One row of the block table, deserialized inside a task."""

    def __init__(self, batch: pa.RecordBatch, row: int, boosters: _Boosters) -> None:
        self._fields = {name: batch[name][row] for name in batch.schema.names}
        self.pool = self._fields["pool"].as_py()
        self.boosters = {
            fit: booster
            for (pool, fit), booster in boosters.items()
            if pool == self.pool
        }
        self.draws = self._array("draws", np.uint32)
        label_type = _LABEL_TYPES[
            self._fields["labels"].as_buffer().size // len(self.draws)
        ]
        self.labels = self._array("labels", label_type).astype(np.float64, copy=False)
        self.rows = BinnedRows(
            self._array("bins", np.uint8).reshape(-1, len(self.labels))
        )

    def _array(self, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(self._fields[name].as_buffer(), kind)

    def scores(self, fit: int) -> np.ndarray:
        """Return a fit's stored scores, or zeros if no trees have been added to them yet."""
        name = f"scores_{fit}"
        return (
            self._array(name, np.float64)
            if self._fields[name].as_buffer().size
            else np.zeros(len(self.labels))
        )


def _measure(
    boosters: _Boosters, grow: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: _Sums = {}
    for block in (
        _Block(batch, row, boosters) for batch in batches for row in range(len(batch))
    ):
        for fit, booster in block.boosters.items():
            for tree_index, sums in booster.measure(
                block.rows, block.labels, block.draws, block.scores(fit), grow
            ):
                tree_key = block.pool, fit, tree_index
                totals[tree_key] = (
                    booster.merge(tree_index, [totals[tree_key], sums])
                    if tree_key in totals
                    else sums
                )
    if totals:
        yield _sums_to_batch(totals)


def _update_scores(table: DataFrame, active: _Boosters) -> DataFrame:
    """Add the predictions of finished trees to the stored scores, so later passes need not recompute them.

    Partitions on a lost executor are rebuilt from the last checkpoint and the trees, with the same result.
    """
    boosters = {key: booster.for_tasks() for key, booster in active.items()}

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            block = _Block(batch, row, boosters)
            columns = dict(zip(batch.schema.names, batch.slice(row, 1).columns))
            for fit, booster in block.boosters.items():
                columns[f"scores_{fit}"] = [
                    booster.fold_in(block.rows, block.scores(fit)).tobytes()
                ]
            yield pa.record_batch(columns)

    for booster in active.values():
        booster.mark_scored()
    pruned_df = _select_booster_scores(table, active)
    return pruned_df.mapInArrow(rescore, pruned_df.schema)
