"""Feature binning, per-node histograms and histogram-based split finding.

A histogram has shape (statistic, node, cell). The three statistics are row count, gradient sum and weight sum,
and there is one *cell* per candidate split. Cell 0 holds the node's totals. A feature's lowest bin has no cell
because it can be derived from the totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from shelfcast.models.trees import LEAF, Tree

_MIN_RELATIVE_GAIN = 1e-12
# If less than this fraction of rows is in a nonzero bin, filtering to those rows is faster than summing all rows.
_SPARSE_SHARE = 0.35
# Non-negative integers below this value are binned with a lookup table instead of a binary search.
_LOOKUP_TABLE_SIZE = 4096
# Bundle features only while there are enough rows per bin combination and the joint histogram fits in the CPU cache.
_ROWS_PER_COMBINATION = 2
_MAX_COMBINATIONS = 4096


class Bins:
    """Cut points of each feature. A value's bin is the number of cut points below it."""

    def __init__(self, cuts: Sequence[np.ndarray]) -> None:
        cut_counts = np.array([len(cut_points) for cut_points in cuts])
        self.cuts = list(cuts)
        self.widths = (cut_counts + 1).tolist()
        self.width = max(self.widths)
        self.cell_count = int(cut_counts.sum()) + 1
        self.offsets = np.cumsum(cut_counts) - cut_counts
        self.cell_feature = np.repeat(np.arange(len(cuts)), cut_counts)
        self.cell_end = (self.offsets + cut_counts)[self.cell_feature]
        cell_bin = np.arange(1, self.cell_count) - self.offsets[self.cell_feature]
        self.cell_place = np.append(0, self.cell_feature * self.width + cell_bin)

    def encode(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Map each feature's values to bin indices."""
        return [
            _bin_values(cut_points, values)
            for cut_points, values in zip(self.cuts, columns)
        ]

    def bundles(
        self, features: Sequence[int], max_combinations: int
    ) -> Iterator[list[int]]:
        """Yield feature bundles with at most ``max_combinations`` bin combinations, each in ascending bin count order.

        A feature that exceeds the limit by itself gets its own bundle.
        """
        remaining = sorted(features, key=self.widths.__getitem__, reverse=True)
        while remaining:
            bundle, size = [], 1
            for feature in remaining:
                if not bundle or size * self.widths[feature] <= max_combinations:
                    bundle, size = [feature, *bundle], size * self.widths[feature]
            remaining = [feature for feature in remaining if feature not in bundle]
            yield bundle

    def decode(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to feature values."""
        cut_points = np.concatenate([*self.cuts, [0.0]])
        cut_idx = np.where(
            tree.feature == LEAF,
            -1,
            self.offsets[tree.feature] + tree.threshold.astype(int),
        )
        return replace(tree, threshold=cut_points[cut_idx])


def _bin_values(cut_points: np.ndarray, values: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        lookup_idx = values.astype(np.intp) & (_LOOKUP_TABLE_SIZE - 1)
    codes = (
        np.searchsorted(cut_points, np.arange(lookup_idx.max(initial=0) + 1))
        .astype(np.uint8)
        .take(lookup_idx)
    )
    fallback_idx = np.flatnonzero(lookup_idx != values)
    codes[fallback_idx] = np.searchsorted(cut_points, values.take(fallback_idx))
    return codes


class Tally:
    """Histogram builder for a batch of binned rows, optionally restricted to ``row_indices``."""

    def __init__(
        self, columns: np.ndarray, bins: Bins, row_indices: np.ndarray | None = None
    ) -> None:
        self._columns = columns
        self._bins = bins
        self.chosen = row_indices

    def of(self, values: np.ndarray) -> np.ndarray:
        """Filter an array with one value per batch row to the selected rows."""
        return values if self.chosen is None else values.take(self.chosen, mode="wrap")

    def sums(
        self,
        group_ids: np.ndarray,
        num_groups: int,
        *weights: np.ndarray,
        wanted: np.ndarray | None = None,
        counted: bool = True,
        makeup: np.ndarray | None = None,
        kinds: int = 1,
        jointly: bool = True,
    ) -> np.ndarray:
        """Return row counts (if ``counted``) followed by the sum of each weight, per group and cell.

        Group IDs beyond the last group are ignored. Features outside the ``wanted`` mask are left empty.
        ``kinds`` is the number of row categories per group; they have consecutive IDs and are aggregated separately.
        ``makeup`` is an optional membership matrix: each of its rows gives one output, the sum of the groups it marks.
        With ``jointly``, large groups use a joint histogram per feature bundle, which is then marginalised per feature.
        """
        bins = self._bins
        features = (
            list(range(len(bins.cuts)))
            if wanted is None
            else np.flatnonzero(wanted).tolist()
        )
        num_outputs = num_groups if makeup is None else len(makeup)
        bin_stats = np.zeros(
            (counted + len(weights), num_outputs * kinds, len(bins.cuts), bins.width)
        )
        max_combinations = min(
            len(group_ids) // max(_ROWS_PER_COMBINATION * num_groups * kinds, 1),
            _MAX_COMBINATIONS,
        )
        id_bound = max(num_groups * kinds, int(group_ids.max(initial=0)) + 1)
        group_ids = group_ids.astype(
            np.min_scalar_type(id_bound * max(max_combinations, bins.width))
        )
        # Single precision holds counts below 2^24 exactly.
        sum_dtype = np.float64 if weights or len(group_ids) >> 24 else np.float32
        makeup = None if makeup is None else makeup.astype(sum_dtype)
        # Sum two weights in one pass by storing them as the real and imaginary parts of a complex number.
        weight_pairs = [
            _to_complex(*weights[start : start + 2])
            for start in range(0, len(weights), 2)
        ]
        for bundle in bins.bundles(features, max_combinations if jointly else 0):
            widths = [bins.widths[feature] for feature in bundle]
            codes = self._combined(bundle)
            bundle_pairs = weight_pairs
            width = math.prod(widths)
            flat_idx, size = group_ids * width + codes, num_groups * kinds * width
            if (
                weight_pairs
                and features[0] not in bundle
                and np.count_nonzero(codes) < _SPARSE_SHARE * len(codes)
            ):
                nonzero_idx = np.flatnonzero(codes != 0)
                flat_idx, *bundle_pairs = (
                    values.take(nonzero_idx, mode="wrap")
                    for values in (flat_idx, *weight_pairs)
                )
            flat_idx = flat_idx.astype(np.intp)
            sums = [np.bincount(flat_idx, None, size)[:size]] if counted else []
            for pair in bundle_pairs:
                np.add.at(total := np.zeros(id_bound * width, complex), flat_idx, pair)
                sums += total.real[:size], total.imag[:size]
            for marginals, joint in zip(bin_stats, sums):
                joint = (
                    joint
                    if makeup is None
                    else makeup
                    @ joint.reshape(num_groups, kinds * width).astype(sum_dtype)
                )
                joint = joint.reshape(num_outputs * kinds, *widths)
                for feature in bundle[:-1]:
                    marginals[:, feature, : bins.widths[feature]] = joint.sum(
                        axis=tuple(range(2, joint.ndim))
                    )
                    joint = joint.sum(axis=1)
                marginals[:, bundle[-1], : widths[-1]] = joint
        histogram = bin_stats.reshape(len(bin_stats), num_outputs * kinds, -1).take(
            bins.cell_place, axis=2
        )
        histogram[:, :, 0] = bin_stats[:, :, features[0]].sum(axis=2)
        return histogram

    def _combined(self, bundle: Sequence[int]) -> np.ndarray:
        """Return each selected row's joint bin index for the bundled features."""
        codes = self.of(self._columns[bundle[0]])
        for feature in bundle[1:]:
            codes = codes * np.uint16(self._bins.widths[feature]) + self.of(
                self._columns[feature]
            )
        return codes


def _to_complex(real: np.ndarray, imaginary: np.ndarray | float = 0.0) -> np.ndarray:
    pairs = np.empty(len(real), complex)
    pairs.real, pairs.imag = real, imaginary
    return pairs


def sample_features(
    rng: np.random.Generator, num_features: int, fraction: float
) -> np.ndarray:
    """Return a mask that selects a random ``fraction`` of the features (at least one)."""
    return rng.permutation(num_features) < max(1, round(fraction * num_features))


@dataclass(frozen=True)
class Splits:
    """Positive-gain splits, best first, with their node indices (``line``) and child row counts and gradient sums."""

    line: np.ndarray
    feature: np.ndarray
    last_left_bin: np.ndarray
    child_rows: np.ndarray
    child_sums: np.ndarray


def find_best_splits(
    histogram: np.ndarray,
    bins: Bins,
    feature_mask: np.ndarray,
    min_leaf_rows: int,
    l1_penalty: float = 0.0,
    l2_penalty: float = 0.0,
    max_splits: int | None = None,
) -> Splits:
    """Find the best split for each node that has one, returning at most ``max_splits`` in total.

    ``feature_mask`` selects the candidate features and is either shared by all nodes or has one row per node.
    If the histogram has no weight sums, every row has weight 1.
    """
    total = histogram[:, :, :1]
    weight_idx = 2 if len(histogram) > 2 else 0
    cumulative = histogram.cumsum(axis=2, dtype=float)
    right = cumulative.take(np.append(0, bins.cell_end), axis=2, mode="wrap")
    right[:, :, 1:] -= cumulative[:, :, :-1]
    left = np.subtract(total, right, out=cumulative)

    def compute_score(sums: np.ndarray) -> np.ndarray:
        gradient = (
            np.maximum(np.abs(sums[1]) - l1_penalty, 0) if l1_penalty else sums[1]
        )
        hessian = sums[weight_idx] + l2_penalty
        hessian.clip(1e-12, np.inf, out=hessian)
        return np.multiply(
            gradient, np.divide(gradient, hessian, out=hessian), out=hessian
        )

    gain = compute_score(left)
    gain += compute_score(right)
    gain -= compute_score(total) * (1 + _MIN_RELATIVE_GAIN)
    is_valid = (left[0] >= min_leaf_rows) & (right[0] >= min_leaf_rows)
    is_valid[:, 1:] &= feature_mask.take(bins.cell_feature, axis=-1)
    gain *= is_valid
    best_gain = gain.max(axis=1)
    node_idx = np.argsort(-best_gain, kind="stable")[: np.count_nonzero(best_gain > 0)][
        :max_splits
    ]
    cell = gain.argmax(axis=1)[node_idx]
    feature = bins.cell_feature[cell - 1]
    child_stats = (
        np.column_stack(
            [left[stat, node_idx, cell], right[stat, node_idx, cell]]
        ).ravel()
        for stat in (0, 1)
    )
    return Splits(node_idx, feature, cell - 1 - bins.offsets[feature], *child_stats)
