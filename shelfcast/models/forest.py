"""Random forest regression (squared error), trained on the full dataset with features binned at exact quantiles.

No split can separate rows with identical binned features, and zero-sales days of slow-moving items produce many such
rows. They are therefore aggregated into a few weighted samples (*packs*), each with its total units and row count.
Gains and leaf values match those of the original rows; the only difference is that each tree samples whole packs.

Near the root, nodes are few and large: each task builds partial histograms and Spark sums them. At deeper levels the
histograms would be larger than the data, so once a node is small enough its packs are shuffled to a single task, which
grows the whole subtree. A node is identified by its heap index (*path*): the root is 1; p has children 2p and 2p + 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shelfcast.models.examples import Examples, SubsetSummary
from shelfcast.models.histograms import Bins, Tally, find_best_splits
from shelfcast.models.routing import BinnedRows, listed
from shelfcast.models.transport import compress_array, decompress_array
from shelfcast.models.trees import LEAF, Tree, TreeEnsemble
from shelfcast.session import run_in_parallel, materialize
from shelfcast.settings import Forest

BLOCK_PACKS = 262_144
PARTITION_ROWS = 2_000_000
# Subtrees with at most this many rows are grown in a single task.
SUBTREE_ROWS = 2_000_000
# Train trees in groups to limit histogram memory and shuffle size.
TREES_PER_GROUP = 20
# Maximum packs per distinct binned feature vector. The chance that a tree samples none is about 1 in 9 million.
PACKS = 16

# Expected fraction of distinct rows in a bootstrap. Sampling without replacement means min_leaf_rows counts real rows.
_ROW_SHARE = 0.632
# Node batch size, chosen so that the histograms fit in the CPU cache.
_NODES_AT_ONCE = 64
_SPLIT = np.dtype(
    [
        ("path", "i4"),
        ("feature", "i4"),
        ("last_left_bin", "u1"),
        ("rows", "f8", 2),
        ("units", "f8", 2),
    ]
)

Fit = tuple[Forest, str]


def fit_forests(
    examples: Examples,
    summaries: Mapping[str, SubsetSummary],
    fits: Sequence[Fit],
    seed: int,
) -> dict[Fit, TreeEnsemble]:
    """Fit a forest for each (parameters, subset name) pair. Tree groups share one job queue to limit memory use."""
    spark = examples.rows.sparkSession
    bins = {
        (subset, params.bins): summaries[subset].bins(params.bins)
        for params, subset in fits
    }

    def build_blocks(subset: str, num_bins: int) -> DataFrame:
        return _blocks(
            _pack_examples(
                examples, subset, summaries[subset].row_count, bins[subset, num_bins]
            )
        )

    blocks = dict(
        zip(
            bins, run_in_parallel(spark, *(partial(build_blocks, *key) for key in bins))
        )
    )

    def fit_trees(params: Forest, subset: str, start: int) -> list[Tree]:
        salts = np.random.default_rng(seed % 2**64).integers(
            2**63, size=params.trees, dtype=np.uint64
        )
        growers = [
            _TreeGrower(params, bins[subset, params.bins], salt)
            for salt in salts[start : start + TREES_PER_GROUP]
        ]
        fitted = _fit_group(blocks[subset, params.bins], summaries[subset], growers)
        return [
            bins[subset, params.bins].decode(
                tree.with_values(tree.value / params.trees)
            )
            for tree in fitted
        ]

    groups = [
        (fit, start)
        for fit in reversed(fits)
        for start in range(0, fit[0].trees, TREES_PER_GROUP)
    ]
    jobs = (partial(fit_trees, *fit, start) for fit, start in groups)
    trees: dict[Fit, list[Tree]] = {fit: [] for fit in fits}
    for (fit, _), fitted in zip(groups, run_in_parallel(spark, *jobs)):
        trees[fit] += fitted
    return {fit: TreeEnsemble(0.0, fitted) for fit, fitted in trees.items()}


def _pack_examples(
    examples: Examples, subset: str, row_count: int, bins: Bins
) -> DataFrame:
    """Aggregate a subset into packs (one byte per feature), hash-partitioned by content and sorted for compression."""

    @arrow_udf("binary")
    def bin_features(*inputs: pa.Array) -> pa.Array:
        codes = np.column_stack(bins.encode([values.to_numpy() for values in inputs]))
        return pa.Array.from_buffers(
            pa.binary(len(inputs)), len(codes), [None, pa.py_buffer(codes)]
        ).cast(pa.binary())

    binned_df = examples.rows.filter(examples.subsets[subset]).select(
        bin_features(*(col(name).cast("double") for name in examples.features)).alias(
            "features"
        ),
        pmod(xxhash64(*examples.keys), lit(PACKS)).alias("pack"),
        col(examples.label).cast("double").alias("label"),
    )
    num_cores = min(
        binned_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / BLOCK_PACKS),
    )
    partitioned_df = binned_df.repartition(
        max(math.ceil(row_count / PARTITION_ROWS), num_cores), "features", "pack"
    )
    packs_df = partitioned_df.groupBy("features", "pack").agg(
        F.sum("label").alias("units"), F.count("*").alias("rows")
    )
    return packs_df.withColumn(
        "label", col("units") / col("rows")
    ).sortWithinPartitions("features", "pack")


def _blocks(packs_df: DataFrame) -> DataFrame:
    """Serialise packs into array blocks: feature-major ``bins``, ``weights`` (rows, units) and sampling hashes."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffered = [first_batch]
            while (
                sum(map(len, buffered)) < BLOCK_PACKS
                and (batch := next(batches, None)) is not None
            ):
                buffered.append(batch)
            features, hashes, *weights = pa.concat_batches(buffered).columns
            codes = np.frombuffer(
                features.buffers()[2], np.uint8, features.total_values_length
            )
            arrays = (
                codes.reshape(len(hashes), -1).T,
                np.array(weights, float),
                hashes.to_numpy(),
            )
            yield pa.record_batch(
                [[values.tobytes()] for values in arrays], ["bins", "weights", "draws"]
            )

    hashed_df = packs_df.select(
        "features", xxhash64("features", "pack"), "rows", "units"
    )
    return materialize(
        hashed_df.mapInArrow(
            serialize_blocks, "bins binary, weights binary, draws binary"
        )
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[BinnedRows, np.ndarray, np.ndarray]]:
    for block in (block for batch in batches for block in zip(*batch.columns)):
        bins, weights, hashes = (
            np.frombuffer(blob.as_buffer(), dtype)
            for blob, dtype in zip(block, ("u1", "f8", "u8"))
        )
        yield BinnedRows(bins.reshape(-1, len(hashes))), weights.reshape(2, -1), hashes


@dataclass(frozen=True)
class _TreeGrower:
    """Sampling and split logic for one tree. Randomness depends only on the salt and the pack or path, not the task."""

    params: Forest
    bins: Bins
    salt: np.uint64

    def _random(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ self.salt) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)

    def drawn(self, draws: np.ndarray) -> np.ndarray:
        """Return a bitmap of the packs sampled for this tree, given their sampling hashes."""
        return np.packbits(self._random(draws) < np.uint64(_ROW_SHARE * 2**64))

    def count(
        self,
        columns: np.ndarray,
        weights: np.ndarray,
        indices: np.ndarray,
        group_ids: np.ndarray,
        num_groups: int,
    ) -> np.ndarray:
        """Sum the row counts and units of the packs at ``indices`` by group and histogram cell."""
        return Tally(columns, self.bins, indices).sums(
            group_ids, num_groups, *weights.take(indices, axis=1), counted=False
        )

    def split(
        self, paths: np.ndarray, histogram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split for each node that has one, along with the node's index in the histogram."""
        num_features = len(self.bins.cuts)
        order = self._random(
            (
                paths[:, None].astype(int) * num_features + np.arange(num_features)
            ).astype(np.uint64)
        ).argsort(axis=1)
        feature_mask = order < math.ceil(self.params.feature_share * num_features)
        best = find_best_splits(
            histogram, self.bins, feature_mask, self.params.min_leaf_rows
        )
        splits = np.zeros(len(best.line), _SPLIT)
        splits["path"], splits["feature"], splits["last_left_bin"] = (
            paths[best.line],
            best.feature,
            best.last_left_bin,
        )
        splits["rows"], splits["units"] = best.child_rows.reshape(
            -1, 2
        ), best.child_sums.reshape(-1, 2)
        return splits, best.line

    def may_split(self, splits: np.ndarray) -> np.ndarray:
        """Return a mask of the ``_children`` that have enough rows to split and are within the depth limit."""
        within_depth = _children(splits) < 1 << self.params.max_depth
        return within_depth & (splits["rows"].ravel() >= 2 * self.params.min_leaf_rows)

    def below(
        self, columns: np.ndarray, weights: np.ndarray, path: int
    ) -> Iterator[np.ndarray]:
        """Yield all splits in a node's subtree. Nodes track their pack indices, so a split reads one byte per pack."""
        # A deep node's packs are scattered in memory; a row-major layout fetches all features of a pack in one read.
        row_major = [np.ascontiguousarray(values.T) for values in (columns, weights)]

        def build_histograms(members: Sequence[np.ndarray]) -> np.ndarray:
            indices = np.concatenate(members)
            group_ids = np.arange(len(members)).repeat([*map(len, members)])
            codes, pack_weights = (
                values.take(indices, axis=0, mode="wrap").T for values in row_major
            )
            return Tally(np.ascontiguousarray(codes), self.bins).sums(
                group_ids, len(members), *pack_weights, counted=False
            )

        all_indices = np.arange(columns.shape[1])
        root_hist = Tally(columns, self.bins).sums(
            np.zeros_like(all_indices), 1, *weights, counted=False
        )
        stack = [(np.array([path]), [all_indices], root_hist)]
        while stack:
            paths, members, histogram = stack.pop()
            splits, node_idx = self.split(paths, histogram)
            yield splits
            if not (
                is_active := self.may_split(splits).reshape(-1, 2).any(axis=1)
            ).any():
                continue
            splits, node_idx = splits[is_active], node_idx[is_active]
            members = [
                *_parted(columns, [members[i] for i in node_idx.tolist()], splits)
            ]
            smaller_hists = build_histograms(
                [members[i] for i in _smaller_child_indices(splits).tolist()]
            )
            paths = _children(splits)
            histogram = _child_histograms(
                splits, histogram.take(node_idx, axis=1), smaller_hists
            )
            splittable_idx = np.flatnonzero(self.may_split(splits))
            for batch in np.array_split(
                splittable_idx, math.ceil(len(splittable_idx) / _NODES_AT_ONCE)
            ):
                stack.append(
                    (
                        paths[batch],
                        [members[i] for i in batch.tolist()],
                        histogram.take(batch, axis=1),
                    )
                )


def _parted(
    columns: np.ndarray, members: Sequence[np.ndarray], splits: np.ndarray
) -> Iterator[np.ndarray]:
    """Partition each parent's pack indices between its children, in ``_children`` order."""
    for indices, feature, last_left_bin in zip(
        members, splits["feature"].tolist(), splits["last_left_bin"]
    ):
        goes_right = columns[feature].take(indices, mode="wrap") > last_left_bin
        yield indices[~goes_right]
        yield indices[goes_right]


def _smaller_child_indices(splits: np.ndarray) -> np.ndarray:
    """Return the index of each split's smaller child in ``_children``."""
    return 2 * np.arange(len(splits)) + splits["rows"].argmin(axis=1)


def _children(splits: np.ndarray) -> np.ndarray:
    return (2 * splits["path"][:, None] + [0, 1]).ravel()


def _child_histograms(
    splits: np.ndarray, parents: np.ndarray, smaller_hists: np.ndarray
) -> np.ndarray:
    """Return histograms for all ``_children``, using histogram subtraction (parent minus sibling) for the larger."""
    larger_hists = parents - smaller_hists
    # Clear floating-point error left in empty cells.
    larger_hists[1] *= larger_hists[0] > 0
    smaller_idx = _smaller_child_indices(splits)
    child_hists = np.empty((2, 2 * len(splits), parents.shape[2]))
    child_hists[:, smaller_idx], child_hists[:, smaller_idx ^ 1] = (
        smaller_hists,
        larger_hists,
    )
    return child_hists


def _build_tree(splits: np.ndarray, mean: float = 0.0) -> tuple[Tree, np.ndarray]:
    """Build a tree from its splits, with ``mean`` as the root value. Return the tree and each node's path."""
    splits = splits[np.argsort(splits["path"])]
    paths = np.append(1, _children(splits))
    values = np.append(mean, splits["units"] / splits["rows"])
    tree = Tree(
        np.full(len(paths), LEAF),
        np.zeros(len(paths)),
        np.zeros(len(paths), int),
        values,
    )
    nodes = np.searchsorted(paths, splits["path"])
    tree.feature[nodes], tree.threshold[nodes] = (
        splits["feature"],
        splits["last_left_bin"],
    )
    tree.left[nodes] = 1 + 2 * np.arange(len(nodes))
    return tree, paths


class _Nodes:
    """Selected leaves of a partially grown tree, with the state that tasks need to route packs to them."""

    def __init__(
        self, grower: _TreeGrower, splits: Sequence[np.ndarray], paths: Sequence[int]
    ) -> None:
        self.grower, self.paths = grower, list(paths)
        self._tree, all_paths = _build_tree(np.concatenate(splits))
        self._numbers = np.searchsorted(all_paths, self.paths)

    def members(self, rows: BinnedRows, draws: np.ndarray) -> np.ndarray:
        """Return a bitmap of the sampled packs that reach each selected leaf."""
        return rows.members(self._tree, self._numbers, self.grower.drawn(draws))


def _fit_group(
    blocks: DataFrame, summary: SubsetSummary, growers: Sequence[_TreeGrower]
) -> list[Tree]:
    """Fit a group of trees: split large nodes in one pass per level, then grow each small subtree in a single task."""
    tree_splits = [[np.zeros(0, _SPLIT)] for _ in growers]
    means = [summary.mean] * len(growers)
    subtree_sizes: list[dict[int, float]] = [{} for _ in growers]
    due = {
        tree_id: _Nodes(grower, tree_splits[tree_id], [1])
        for tree_id, grower in enumerate(growers)
    }
    parents = {}
    while due:
        histograms = _compute_histograms(blocks, due)
        due = {}
        for tree_id, histogram in histograms.items():
            grower, paths = growers[tree_id], np.array([1])
            if tree_id in parents:
                splits, parent_hists, is_large = parents.pop(tree_id)
                paths, histogram = (
                    _children(splits)[is_large],
                    _child_histograms(splits, parent_hists, histogram)[:, is_large],
                )
            elif histogram[0, 0, 0]:
                means[tree_id] = histogram[1, 0, 0] / histogram[0, 0, 0]
            splits, node_idx = grower.split(paths, histogram)
            tree_splits[tree_id].append(splits)
            row_counts = splits["rows"].ravel()
            can_split = grower.may_split(splits)
            is_large = can_split & (row_counts > SUBTREE_ROWS)
            subtree_sizes[tree_id].update(
                zip(
                    _children(splits)[can_split & ~is_large].tolist(),
                    row_counts[can_split & ~is_large],
                )
            )
            if (is_active := is_large.reshape(-1, 2).any(axis=1)).any():
                parents[tree_id] = (
                    splits[is_active],
                    histogram[:, node_idx[is_active]],
                    is_large[is_active.repeat(2)],
                )
                due[tree_id] = _Nodes(
                    grower,
                    tree_splits[tree_id],
                    (2 * splits["path"] + splits["rows"].argmin(axis=1))[is_active],
                )
    due = {
        tree_id: _Nodes(growers[tree_id], tree_splits[tree_id], paths)
        for tree_id, paths in enumerate(subtree_sizes)
        if paths
    }
    for tree_id, splits in _grow_subtrees(blocks, due, subtree_sizes) if due else ():
        tree_splits[tree_id].append(splits)
    return [
        _build_tree(np.concatenate(splits), mean)[0]
        for splits, mean in zip(tree_splits, means)
    ]


def _compute_histograms(
    blocks: DataFrame, due: Mapping[int, _Nodes]
) -> dict[int, np.ndarray]:
    """Aggregate histograms over all blocks for the pending nodes in ``due``, keyed by tree ID."""

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for rows, weights, hashes in _unpack_blocks(batches):
            for tree_id, nodes in due.items():
                sums = nodes.grower.count(
                    rows.columns,
                    weights,
                    *listed(nodes.members(rows, hashes)),
                    len(nodes.paths),
                )
                totals[tree_id] = totals.get(tree_id, 0) + sums
        for tree_id, sums in totals.items():
            yield pa.record_batch({"tree": [tree_id], "sums": [compress_array(sums)]})

    def merge_histograms(partials: pa.Table) -> pa.Table:
        total = sum(
            decompress_array(sums, float) for sums in partials.sort_by("part")["sums"]
        )
        return pa.table({"tree": partials["tree"][:1], "sums": [compress_array(total)]})

    schema = "tree long, sums binary"
    partials_df = blocks.mapInArrow(build_partial_histograms, schema).withColumn(
        "part", spark_partition_id()
    )
    totals = (
        partials_df.groupBy("tree").applyInArrow(merge_histograms, schema).toArrow()
    )
    merged = zip(totals["tree"].to_pylist(), totals["sums"])
    return {
        tree_id: decompress_array(sums, float).reshape(2, len(due[tree_id].paths), -1)
        for tree_id, sums in merged
    }


def _grow_subtrees(
    blocks: DataFrame,
    due: Mapping[int, _Nodes],
    subtree_sizes: Sequence[Mapping[int, float]],
) -> list[tuple[int, np.ndarray]]:
    """Grow the subtree of each node in ``due`` and return (tree ID, splits) pairs. Tasks are balanced by row count."""
    row_counts = {
        (tree_id, path): size
        for tree_id in due
        for path, size in subtree_sizes[tree_id].items()
    }
    offsets = np.cumsum([0, *row_counts.values()])
    num_cores = min(
        blocks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(offsets[-1] / BLOCK_PACKS),
    )
    num_tasks = max(math.ceil(offsets[-1] / (4 * PARTITION_ROWS)), num_cores)
    task_by_node = dict(
        zip(row_counts, (offsets * num_tasks // offsets[-1]).astype(int).tolist())
    )

    def assign_packs_to_tasks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, weights, hashes in _unpack_blocks(batches):
            for tree_id, nodes in due.items():
                chunks = []
                for path, bitmap in zip(nodes.paths, nodes.members(rows, hashes)):
                    if len(indices := np.flatnonzero(np.unpackbits(bitmap).view(bool))):
                        payload = (
                            compress_array(values.take(indices, axis=1))
                            for values in (rows.columns, weights)
                        )
                        chunks.append(
                            (task_by_node[tree_id, path], tree_id, path, *payload)
                        )
                if chunks:
                    yield pa.record_batch(
                        [*map(list, zip(*chunks))],
                        ["task", "tree", "path", "bins", "weights"],
                    )

    def fit_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in zip(*batch.columns))
        for (tree_id, path), node_chunks in groupby(
            chunks, lambda chunk: (chunk[0].as_py(), chunk[1].as_py())
        ):
            grower, (_, _, bins, weights) = due[tree_id].grower, zip(*node_chunks)
            columns = np.hstack(
                [
                    decompress_array(chunk, np.uint8).reshape(len(grower.bins.cuts), -1)
                    for chunk in bins
                ]
            )
            weights = np.hstack(
                [decompress_array(chunk, float).reshape(2, -1) for chunk in weights]
            )
            splits = np.concatenate([*grower.below(columns, weights, path)])
            yield pa.record_batch(
                {"tree": [tree_id], "splits": [compress_array(splits)]}
            )

    chunks_df = blocks.mapInArrow(
        assign_packs_to_tasks,
        "task long, tree long, path long, bins binary, weights binary",
    )
    partitioned_df = chunks_df.withColumn(
        "piece", monotonically_increasing_id()
    ).repartitionById(num_tasks, expr("int(task)"))
    sorted_df = partitioned_df.sortWithinPartitions("tree", "path", "piece").drop(
        "task", "piece"
    )
    subtrees = sorted_df.mapInArrow(fit_subtrees, "tree long, splits binary").toArrow()
    return [
        (tree_id.as_py(), decompress_array(splits, _SPLIT))
        for tree_id, splits in zip(*subtrees.columns)
    ]
