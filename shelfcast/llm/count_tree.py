"""An R-tree over the count vectors of sets, with a similarity join between two trees.

A set's tokens are hashed into groups, and each group's token count is one coordinate of the set's point. The overlap
of two sets is at most the sum of the element-wise minimum of their count vectors. Applied to the upper corners of two
bounding boxes, the same bound holds for every pair of sets they contain.
See Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search" (2020).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 16


def assign_hash_groups(tokens: np.ndarray, num_groups: np.ndarray | int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_groups`` equal-width ranges."""
    return (tokens >> 32).view(np.int64) * num_groups >> 32


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a count vector per set. The group count is about the mean set size, so collisions hide few differences."""
    sizes = [len(tokens) for tokens in sets]
    num_groups = sum(sizes) // len(sets) + 1
    bins = np.repeat(np.arange(len(sets)) * num_groups, sizes) + assign_hash_groups(
        np.concatenate(sets), num_groups
    )
    counts = np.bincount(bins, minlength=len(sets) * num_groups)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        len(sets), num_groups
    )


class _BoundingBoxes(NamedTuple):
    """Lower and upper corners, and minimum and maximum set sizes, for a sequence of nodes."""

    low: np.ndarray
    high: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self.low), FANOUT)
        reducers = (np.minimum, np.maximum) * 2
        return _BoundingBoxes(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class CountTree:
    """A packed R-tree over the rows of ``points`` selected by ``indices``. Level 0 holds the points themselves."""

    def __init__(self, points: np.ndarray, indices: np.ndarray) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self.order = _order_for_packing(points, sizes, indices)
        self._levels = [
            _BoundingBoxes(
                points[self.order],
                points[self.order],
                sizes[self.order],
                sizes[self.order],
            )
        ]
        while FANOUT ** len(self._levels) < len(points):
            self._levels.append(self._levels[-1].parents())

    def _members(self, level: int, node: int) -> np.ndarray:
        return self.order[node * FANOUT**level : (node + 1) * FANOUT**level]

    def _children(self, level: int, node: int) -> _BoundingBoxes:
        return _BoundingBoxes(
            *(
                values[node * FANOUT : (node + 1) * FANOUT]
                for values in self._levels[level - 1]
            )
        )

    def join(
        self,
        other: CountTree,
        threshold: Fraction,
        should_prune: Callable[[np.ndarray, np.ndarray], bool],
    ) -> Iterator[tuple[int, int]]:
        """Yield every pair of row indices, one from each tree, whose similarity upper bound meets the threshold.

        Both trees must be built over the same points. A self-join yields each pair once. A pair of nodes is skipped
        if ``should_prune`` returns True for their row indices.
        """
        stack = [(len(self._levels), 0, 0)]
        while stack:
            level, left_node, right_node = stack.pop()
            if should_prune(
                self._members(level, left_node), other._members(level, right_node)
            ):
                continue
            boxes = self._children(level, left_node), other._children(level, right_node)
            mask = _may_be_similar(*boxes, threshold, are_points=level == 1)
            left, right = np.nonzero(
                np.triu(mask, level == 1)
                if other is self and left_node == right_node
                else mask
            )
            left, right = left + left_node * FANOUT, right + right_node * FANOUT
            if level == 1:
                yield from zip(self.order[left].tolist(), other.order[right].tolist())
            else:
                stack.extend(
                    (level - 1, *pair) for pair in zip(left.tolist(), right.tolist())
                )


def _order_for_packing(
    points: np.ndarray, sizes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Order rows for compact nodes: bisect at subtree boundaries, by set size or by the highest-variance group."""
    if len(rows) <= FANOUT:
        return rows
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(rows):
        subtree_size *= FANOUT
    variances = points[rows].var(axis=0, dtype=np.float32)
    sort_key = (
        sizes[rows]
        if sizes[rows].var() > variances.sum()
        else points[rows, variances.argmax()]
    )
    halves = np.split(
        rows[np.argsort(sort_key, kind="stable")],
        [max(len(rows) // subtree_size // 2, 1) * subtree_size],
    )
    return np.concatenate([_order_for_packing(points, sizes, half) for half in halves])


def _pairwise_min_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.minimum(left[:, None], right).sum(axis=2, dtype=np.uint32).astype(np.int64)
    )


def _may_be_similar(
    left: _BoundingBoxes, right: _BoundingBoxes, threshold: Fraction, are_points: bool
) -> np.ndarray:
    """Return a mask of the box pairs whose Jaccard upper bound (max overlap / min union) meets the threshold."""
    overlap = np.minimum(
        _pairwise_min_sums(left.high, right.high),
        np.minimum(left.largest[:, None], right.largest),
    )
    symmetric_diff = np.maximum(left.smallest[:, None] - overlap, 0) + np.maximum(
        right.smallest - overlap, 0
    )
    if not are_points:
        # The L1 distance between two boxes is a lower bound on the symmetric difference of their sets.
        low_sums = left.low.sum(axis=1, dtype=np.int64)[:, None] + right.low.sum(
            axis=1, dtype=np.int64
        )
        box_distance = (
            low_sums
            - _pairwise_min_sums(left.low, right.high)
            - _pairwise_min_sums(left.high, right.low)
        )
        symmetric_diff = np.maximum(symmetric_diff, box_distance)
    return (
        overlap * threshold.denominator
        >= (overlap + symmetric_diff) * threshold.numerator
    )
