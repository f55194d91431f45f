"""What boosting measures on a batch of rows, and what it makes of the sums, for each loss.

A loss is built in a task. Its measurements are flat arrays, which the search that asked for them can merge.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from shelfcast.models.examples import SubsetSummary
from shelfcast.models.histograms import Tally
from shelfcast.models.overlay import NodeGrouping
from shelfcast.models.routing import BinnedRows
from shelfcast.models.trees import LEAF, Tree

# A leaf's residuals are listed one by one once no more than this many can be its median.
LISTED_ROWS = 4096

_FIRST_SHIFT = 48
_BITS_PER_PASS = 10


class LeafMedians:
    """The exact median residual of every leaf, by narrowing a range of values pass after pass.

    Each pass counts the residuals in the range by their leading bits, and the cell that holds the middle
    rank is the next range. Two passes settle a leaf of some 100,000 rows, and each further one a thousand
    times as many. A *line* is a leaf, the number of its rows in a cell, and the least and greatest value there.
    """

    def __init__(self, tree: Tree) -> None:
        self.values = np.zeros(len(tree))
        self.low = np.where(tree.feature == LEAF, -np.inf, np.inf)
        self.high = np.full(len(tree), np.inf)
        self.shift = np.full(len(tree), _FIRST_SHIFT)
        self._ranks: np.ndarray | None = None

    @property
    def settled(self) -> bool:
        return bool((self.low == np.inf).all())

    def lines(
        self, ascending: np.ndarray, numbers: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """The merged lines of the residuals within their leaves' ranges. Each range is a slice of the sorted ones."""
        nodes = np.flatnonzero(self.low != np.inf)
        found = []
        starts = ascending.searchsorted(self.low[nodes])
        stops = ascending.searchsorted(self.high[nodes], "right")
        for number, start, stop in zip(
            (leaves == nodes[:, None]).argmax(axis=1).tolist(), starts, stops
        ):
            found.append(ascending[start:stop].compress(numbers[start:stop] == number))
        sizes = [*map(len, found)]
        values = np.concatenate(found)
        node = nodes.repeat(sizes)
        edges = _run_boundaries(
            node, _to_sortable_ints(values) >> self.shift[nodes].repeat(sizes)
        )
        return np.column_stack(
            [
                node[edges[:-1]],
                np.diff(edges),
                values[edges[:-1]],
                values[edges[1:] - 1],
            ]
        )

    def merge(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """One line per leaf and cell, in that order."""
        lines = np.concatenate(parts).reshape(-1, 4)
        lines = lines.take(np.argsort(lines[:, 2]), axis=0)
        by_leaf = np.argsort(
            lines[:, 0].astype(np.min_scalar_type(len(self.values))), kind="stable"
        )
        node, rows, low, high = np.ascontiguousarray(lines.take(by_leaf, axis=0).T)
        cell = _to_sortable_ints(low) >> self.shift.take(node.astype(np.intp))
        firsts = _run_boundaries(node, cell)[:-1]
        merged = (
            np.add.reduceat(rows, firsts),
            low[firsts],
            np.maximum.reduceat(high, firsts),
        )
        return np.column_stack([node[firsts], *merged]).ravel()

    def _middle_ranks(self, node: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The two middle ranks of every leaf, counted from the start of its range."""
        if self._ranks is not None:
            return self._ranks
        sizes = np.bincount(node.astype(np.intp), rows, len(self.values))
        return np.stack([(sizes - 1) // 2, sizes // 2])

    def condensed(self, lines: np.ndarray) -> np.ndarray:
        """The merged lines of all rows, with those before a leaf's middle ranks made one, and those after them."""
        node, rows, low, high = np.ascontiguousarray(lines.reshape(-1, 4).T)
        firsts = np.flatnonzero(np.diff(node, prepend=-1))
        ends = np.cumsum(rows)
        ranks = (
            self._middle_ranks(node, rows)[:, node[firsts].astype(np.intp)]
            + (ends - rows)[firsts]
        )
        middle = np.searchsorted(ends, ranks, "right")
        kept = np.setdiff1d([firsts, *middle, *(middle + 1)], len(node))
        joined = np.add.reduceat(rows, kept), low[kept], np.maximum.reduceat(high, kept)
        return np.column_stack([node[kept], *joined]).ravel()

    def update(self, lines: np.ndarray) -> None:
        """Take in merged lines. Those of the first pass bound a cell's values over all leaves together."""
        node, rows, low, high = np.ascontiguousarray(lines.reshape(-1, 4).T)
        firsts = np.flatnonzero(np.diff(node, prepend=-1))
        nodes = node[firsts].astype(np.intp)
        own_bounds = self._ranks is not None
        self._ranks = self._middle_ranks(node, rows)
        ends = np.cumsum(rows)
        starts = ends - rows
        ranks = self._ranks[:, nodes] + starts[firsts]
        lower, upper = cells = np.searchsorted(ends, ranks, "right")
        within, self._ranks[:, nodes] = ranks - starts[cells], ranks - starts[lower]

        at_a_bound = own_bounds & ((within == 0) | (within == rows[cells] - 1))
        known = (at_a_bound | (low[cells] == high[cells])).all(axis=0)
        self.values[nodes] = np.where(within == 0, low[cells], high[cells]).mean(axis=0)
        self.low[nodes], self.high[nodes] = (
            np.where(known, np.inf, low[lower]),
            high[upper],
        )
        span = (_to_sortable_ints(high[upper]) - _to_sortable_ints(low[lower])).view(
            np.uint64
        )
        too_many = ends[upper] - starts[lower] > LISTED_ROWS
        self.shift[nodes] = np.maximum(np.frexp(span)[1] - _BITS_PER_PASS, 0) * too_many


class AbsoluteLoss:
    """Least absolute deviation (Friedman 2001): split on the signs of residuals, step by their median."""

    log_link = False
    leaf_search = LeafMedians
    keeps_most_gradients = True

    def __init__(self, labels: np.ndarray, scores: np.ndarray) -> None:
        self._residuals = labels - scores + 0.0
        self.gradients = (self._residuals > 0).view(np.int8) - (
            self._residuals < 0
        ).view(np.int8)

    @staticmethod
    def base_score(summary: SubsetSummary) -> float:
        return summary.median

    def histogram(
        self, tally: Tally, patches: NodeGrouping, makeup: np.ndarray
    ) -> np.ndarray:
        """Every row weighs the same, so the row count doubles as the weight."""
        signed = 3 * patches.group + (tally.of(self.gradients) + 1)
        counts = tally.sums(
            signed, patches.groups, wanted=patches.features, makeup=makeup, kinds=3
        )
        by_sign = counts.reshape(len(makeup), 3, -1)
        rows = by_sign.sum(axis=1)
        return np.stack([rows, by_sign[:, 2] - by_sign[:, 0], rows])

    @cached_property
    def _first_cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's cell, among those that have rows, and their bounds. The trees of a round share them."""
        leading = (_to_sortable_ints(self._residuals) >> _FIRST_SHIFT) + (
            1 << 63 - _FIRST_SHIFT
        )
        cells, _, filled = _reindex_cells(leading)
        return cells.astype(np.uint16), *_min_max_per_cell(
            cells, len(filled), self._residuals
        )

    @cached_property
    def _ascending(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows by rising residual, and those residuals. The trees of a round share the sort."""
        order = self._residuals.argsort()
        return order, self._residuals.take(order, mode="wrap")

    def leaf_lines(
        self, rows: BinnedRows, tree: Tree, search: LeafMedians
    ) -> np.ndarray:
        numbers, leaves = rows.ends(tree)
        if (search.low == -np.inf).any():
            cells, low, high = self._first_cells
            size = len(leaves) * len(low)
            by_leaf = leaves.argsort()
            index = numbers * np.min_scalar_type(size).type(len(low)) + cells
            counts = (
                np.bincount(index, minlength=size)
                .reshape(len(leaves), -1)[by_leaf]
                .ravel()
            )
            line, cell = np.divmod(filled := np.flatnonzero(counts != 0), len(low))
            return np.column_stack(
                [leaves[by_leaf][line], counts[filled], low[cell], high[cell]]
            )
        order, residuals = self._ascending
        return search.lines(residuals, numbers.take(order, mode="wrap"), leaves)


class SignChanges:
    """What new signs of residuals add to a histogram whose rows stay the same."""

    def __init__(self, before: AbsoluteLoss, after: AbsoluteLoss) -> None:
        self._steps = after.gradients - before.gradients

    def histogram(
        self, tally: Tally, patches: NodeGrouping, makeup: np.ndarray
    ) -> np.ndarray:
        stepped = 5 * patches.group + (tally.of(self._steps) + 2)
        counts = tally.sums(
            stepped, patches.groups, wanted=patches.features, makeup=makeup, kinds=5
        )
        by_step = counts.reshape(len(makeup), 5, -1)
        found = np.zeros((3, len(makeup), counts.shape[2]))
        found[1] = 2 * (by_step[:, 4] - by_step[:, 0]) + by_step[:, 3] - by_step[:, 1]
        return found


class LeafRates:
    """The log of every leaf's actual over its expected units. One unit added to both keeps it finite."""

    def __init__(self, tree: Tree) -> None:
        self.values = np.zeros(len(tree))
        self.settled = False

    merge = staticmethod(sum)
    condensed = staticmethod(np.asarray)

    def update(self, lines: np.ndarray) -> None:
        actual, expected = lines.reshape(2, -1)
        self.values = np.log1p(actual) - np.log1p(expected)
        self.settled = True


class PoissonLoss:
    """Counts under a log link: split on Newton gain, step by the log of actual over expected units."""

    log_link = True
    leaf_search = LeafRates
    keeps_most_gradients = False

    def __init__(self, labels: np.ndarray, scores: np.ndarray) -> None:
        self._labels = labels
        self._expected = np.exp(scores)
        self.gradients = labels - self._expected

    @staticmethod
    def base_score(summary: SubsetSummary) -> float:
        return math.log(max(summary.mean, 1e-9))

    def histogram(
        self, tally: Tally, patches: NodeGrouping, makeup: np.ndarray
    ) -> np.ndarray:
        weights = map(tally.of, (self.gradients, self._expected))
        # Sums of fractions depend on their order, which would then choose between splits that are equally good.
        options = {"wanted": patches.features, "makeup": makeup, "jointly": False}
        return tally.sums(patches.group, patches.groups, *weights, **options)

    def leaf_lines(self, rows: BinnedRows, tree: Tree, search: LeafRates) -> np.ndarray:
        leaves = rows.leaves(tree)
        return np.stack(
            [
                np.bincount(leaves, units, len(search.values))
                for units in (self._labels, self._expected)
            ]
        )


def _run_boundaries(node: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Where each run of one leaf and cell starts, and where the last one stops."""
    is_edge = np.ones(len(node) + 1, bool)
    is_edge[1:-1] = (node[1:] != node[:-1]) | (cell[1:] != cell[:-1])
    return np.flatnonzero(is_edge)


def _reindex_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's place among the cells that have rows, and the row counts and numbers of those."""
    counts = np.bincount(cells)
    filled = np.flatnonzero(counts != 0)
    places = np.empty(len(counts), np.intp)
    places[filled] = np.arange(len(filled))
    return places.take(cells), counts[filled], filled


def _min_max_per_cell(
    cells: np.ndarray, count: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    low = np.full(count, np.inf)
    high = np.full(count, -np.inf)
    np.minimum.at(low, cells, values)
    np.maximum.at(high, cells, values)
    return low, high


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the given doubles."""
    bits = values.view(np.int64)
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)


LOSSES = {"absolute": AbsoluteLoss, "poisson": PoissonLoss}
