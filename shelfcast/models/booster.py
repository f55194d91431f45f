"""Training state of one boosted model: task-side statistics and the tree updates derived from them.

Growing trees sequentially would cost one pass over the data per level, about 2,000 for the main model, so
tree growth is pipelined. A *round* starts ``trees_per_round`` trees, grows each in-progress tree by two levels, and
computes exact leaf values for fully grown trees. Every decision uses the residuals of all trees finished
in earlier rounds.

Only the smaller child of a split is scanned; its sibling's histogram is derived by subtraction from the parent's.
If residuals have changed since the parent histogram was built, it is corrected using the rows whose gradient
changed. A row that several trees need in the same pass is aggregated only once; see ``overlay``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

from shelfcast.models.examples import SubsetSummary
from shelfcast.models.histograms import Tally, find_best_splits, sample_features
from shelfcast.models.losses import (
    LOSSES,
    AbsoluteLoss,
    LeafMedians,
    LeafRates,
    PoissonLoss,
    SignChanges,
)
from shelfcast.models.overlay import NodeGrouping, batch_groupings
from shelfcast.models.routing import BinnedRows, listed, tree_structure_key
from shelfcast.models.trees import Tree, TreeEnsemble
from shelfcast.settings import Boosting

SUBTRACT_SIBLINGS = True

# Bitmaps of the rows to aggregate, keyed by tree index and role (node rows, or rows to add or subtract).
_Requests = dict[tuple[int, str], np.ndarray]
_HistogramSource = AbsoluteLoss | PoissonLoss | SignChanges


@dataclass(frozen=True)
class _ParentHistograms:
    """A tree's latest splits and their histograms, with the row sampling seed and finished tree count used for them."""

    nodes: np.ndarray
    smaller: np.ndarray
    larger: np.ndarray
    row_draw: int
    finished_trees: int
    histogram: np.ndarray | None


@dataclass
class _TreeBuilder:
    """An in-progress tree with its own row and feature sample. Leaf values are computed once no node is open."""

    tree: Tree
    open_nodes: np.ndarray
    allowed: np.ndarray
    row_draw: int
    depth: int = 0
    parents: _ParentHistograms | None = None
    search: LeafMedians | LeafRates | None = None


class Booster:
    """Training state of one fit. ``measure`` and ``fold_in`` run in tasks; ``merge`` also runs on the driver."""

    def __init__(self, params: Boosting, summary: SubsetSummary, seed: int) -> None:
        self.params = params
        self.bins = summary.bins(params.bins)
        self.loss = LOSSES[params.loss]
        self.base_score = self.loss.base_score(summary)
        self.random = np.random.default_rng(seed)
        # Trees in a round share residuals; capping their combined learning rate at 1 prevents overshooting.
        self.per_round = min(params.trees_per_round, int(1 / params.learning_rate))
        self.unplanted = params.trees
        self.finished_trees = 0
        self.saplings: list[_TreeBuilder] = []
        # Finished trees: already included in the stored scores, ready to be included, and from the last round.
        self.scored: list[Tree] = []
        self.unscored: list[Tree] = []
        self.latest: list[Tree] = []

    @property
    def is_done(self) -> bool:
        return not (self.unplanted or self.saplings)

    def begin_round(self) -> None:
        for builder in [
            builder for builder in self.saplings if not len(builder.open_nodes)
        ][: self.per_round]:
            builder.search = self.loss.leaf_search(builder.tree)
        if self.unplanted:
            self.saplings.append(self._seedling(feature_share=1.0))

    def end_round(self) -> None:
        finished = (builder for builder in self.saplings if builder.search)
        self.unscored = self.unscored + self.latest
        self.latest = [
            builder.tree.with_values(self.params.learning_rate * builder.search.values)
            for builder in finished
        ]
        self.finished_trees += len(self.latest)
        self.saplings = [builder for builder in self.saplings if not builder.search]
        if self.latest and not self.loss.keeps_most_gradients:
            self.saplings = [
                replace(builder, parents=None) for builder in self.saplings
            ]

    def due(self, grow: bool) -> dict[int, _TreeBuilder]:
        """Return the tree builders that need statistics in this pass, keyed by index."""
        return {
            index: builder
            for index, builder in enumerate(self.saplings)
            if (
                not builder.search.settled
                if builder.search
                else grow and len(builder.open_nodes)
            )
        }

    def for_tasks(self) -> Booster:
        """Return a copy to send to tasks, without parent histograms or trees already in the stored scores."""
        task_copy = copy(self)
        task_copy.scored = []
        task_copy.saplings = [
            replace(
                builder,
                parents=builder.parents and replace(builder.parents, histogram=None),
            )
            for builder in self.saplings
        ]
        return task_copy

    def fold_in(self, rows: BinnedRows, stored_scores: np.ndarray) -> np.ndarray:
        """Return the stored scores plus the predictions of the ``unscored`` trees."""
        return rows.with_trees(stored_scores, self.unscored)

    def mark_scored(self) -> None:
        self.scored, self.unscored = self.scored + self.unscored, []

    def measure(
        self,
        rows: BinnedRows,
        labels: np.ndarray,
        draws: np.ndarray,
        stored_scores: np.ndarray,
        grow: bool,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each pending tree's index and flattened sums: leaf statistics or histograms for its open nodes."""
        previous_scores = self.fold_in(rows, stored_scores)
        loss = self.loss(
            labels, self.base_score + rows.with_trees(previous_scores, self.latest)
        )
        tree_groups, leaf_stats = defaultdict(list), {}
        for index, builder in self.due(grow).items():
            if not builder.search:
                tree_groups[self._question(builder)].append(index)
                continue
            # Trees in the same round with identical splits share their leaf statistics.
            if (structure_key := tree_structure_key(builder.tree)) not in leaf_stats:
                leaf_stats[structure_key] = loss.leaf_lines(
                    rows, builder.tree, builder.search
                ).ravel()
            yield index, leaf_stats[structure_key]

        @cache
        def sample_rows(row_seed: int) -> np.ndarray:
            fraction = self.params.row_share
            return (
                rows.everyone
                if fraction == 1
                else np.packbits(
                    draws * np.uint32(row_seed | 1) < int(fraction * 2**32)
                )
            )

        @cache
        def get_gradient_changes() -> tuple[AbsoluteLoss, SignChanges, np.ndarray]:
            """Return the loss before the last round's trees, the gradient changes, and a bitmap of affected rows."""
            previous_loss = self.loss(labels, self.base_score + previous_scores)
            return (
                previous_loss,
                SignChanges(previous_loss, loss),
                np.packbits(loss.gradients != previous_loss.gradients),
            )

        requests: dict[_HistogramSource, _Requests] = defaultdict(dict)
        features = {
            group[0]: np.any([self.saplings[index].allowed for index in group], axis=0)
            for group in tree_groups.values()
        }
        for index in features:
            builder = self.saplings[index]
            tree = builder.tree
            sample = sample_rows(builder.row_draw)
            parents = builder.parents
            requests[loss][index, "nodes"] = rows.members(
                tree, parents.smaller if parents else builder.open_nodes, sample
            )
            is_stale = parents and parents.finished_trees < self.finished_trees
            if (
                parents
                and parents.row_draw != builder.row_draw
                and self.params.row_share < 1
            ):
                previous_loss, _, gradient_changed = (
                    get_gradient_changes() if is_stale else (loss, None, 0)
                )
                parent_sample = sample_rows(parents.row_draw)
                changed = rows.members(
                    tree, parents.nodes, (sample ^ parent_sample) | gradient_changed
                )
                (
                    requests[loss][index, "came"],
                    requests[previous_loss][index, "left"],
                ) = (changed & sample, changed & parent_sample)
            elif is_stale:
                _, sign_changes, gradient_changed = get_gradient_changes()
                requests[sign_changes][index, "came"] = rows.members(
                    tree, parents.nodes, sample & gradient_changed
                )
        histograms = {}
        for source, source_requests in requests.items():
            histograms.update(
                zip(
                    source_requests,
                    self._count(rows, source, source_requests, features),
                )
            )
        for group in tree_groups.values():
            correction = (
                [histograms[group[0], "came"] - histograms.get((group[0], "left"), 0)]
                if (group[0], "came") in histograms
                else []
            )
            sums = np.concatenate(
                [histograms[group[0], "nodes"], *correction], dtype=float
            )
            for index in group:
                yield index, (
                    sums
                    * np.append(
                        True, self.saplings[index].allowed[self.bins.cell_feature]
                    )
                ).ravel()

    def _question(self, builder: _TreeBuilder) -> tuple:
        """Return a grouping key shared by builders that need histograms over exactly the same rows."""
        parents = builder.parents
        row_seeds = (
            (builder.row_draw, parents and parents.row_draw)
            if self.params.row_share < 1
            else ()
        )
        nodes = parents.smaller if parents else builder.open_nodes
        return (
            tree_structure_key(builder.tree),
            nodes.tobytes(),
            parents and parents.finished_trees,
            row_seeds,
        )

    def _count(
        self,
        rows: BinnedRows,
        loss: _HistogramSource,
        requests: _Requests,
        features: Mapping[int, np.ndarray],
    ) -> Iterator[np.ndarray]:
        """Yield one histogram per request, in order, covering at least the ``features`` given for its tree index."""
        groupings = (
            NodeGrouping(*listed(bitmaps), len(bitmaps), features[index])
            for (index, _), bitmaps in requests.items()
        )
        for overlay in batch_groupings(groupings, rows.columns.shape[1]):
            patches, membership = overlay.patches()
            remaining = loss.histogram(
                Tally(rows.columns, self.bins, patches.chosen), patches, membership
            )
            for grouping in overlay.groupings:
                histogram = remaining[:, : grouping.groups]
                remaining = remaining[:, grouping.groups :]
                yield histogram

    def merge(self, index: int, partials: Sequence[np.ndarray]) -> np.ndarray:
        """Merge a tree's partial statistics from several sets of rows."""
        search = self.saplings[index].search
        return search.merge(partials) if search and len(partials) > 1 else sum(partials)

    def condensed(self, index: int, totals: np.ndarray) -> np.ndarray:
        """Reduce fully merged statistics to what ``advance`` needs."""
        search = self.saplings[index].search
        return search.condensed(totals) if search else totals

    def advance(self, merged_stats: Mapping[int, np.ndarray]) -> None:
        """Update the in-progress trees with the merged statistics of one pass."""
        for index, sums in sorted(merged_stats.items()):
            builder = self.saplings[index]
            if builder.search:
                builder.search.update(sums)
                continue
            histogram = self._of_open_nodes(builder, sums)
            targets = [builder]
            if not builder.depth:
                # The root histogram, always from the last builder, is shared by all trees that start now.
                num_new = min(self.per_round, self.unplanted)
                self.unplanted -= num_new
                self.saplings[index:] = targets = [
                    self._seedling(self.params.feature_share) for _ in range(num_new)
                ]
            for target in targets:
                self._deepen(target, histogram, builder.row_draw)

    def _of_open_nodes(self, builder: _TreeBuilder, sums: np.ndarray) -> np.ndarray:
        parents = builder.parents
        if parents is None:
            return sums.reshape(3, len(builder.open_nodes), -1)
        smaller, *correction = sums.reshape(-1, *parents.histogram.shape)
        larger = sum(correction, parents.histogram - smaller)
        # Zero out floating-point residue in empty bins.
        larger *= larger[0] > 0
        node_positions = np.zeros(len(builder.tree), int)
        node_positions[np.append(parents.smaller, parents.larger)] = np.arange(
            2 * len(parents.nodes)
        )
        return np.concatenate([smaller, larger], axis=1).take(
            node_positions[builder.open_nodes], axis=1
        )

    def _seedling(self, feature_share: float) -> _TreeBuilder:
        feature_mask = sample_features(self.random, len(self.bins.cuts), feature_share)
        return _TreeBuilder(
            Tree.leaf(), np.array([0]), feature_mask, int(self.random.integers(2**32))
        )

    def _deepen(
        self, builder: _TreeBuilder, histogram: np.ndarray, row_seed: int
    ) -> None:
        """Split the open nodes with the highest gains, up to the tree's leaf limit."""
        params, tree = self.params, builder.tree
        leaf_budget = params.leaves - (len(tree) + 1) // 2
        penalties = params.l1_penalty, params.l2_penalty
        splits = find_best_splits(
            histogram,
            self.bins,
            builder.allowed,
            params.min_leaf_rows,
            *penalties,
            leaf_budget,
        )
        nodes = builder.open_nodes[splits.line]
        builder.depth += 1
        can_grow = len(nodes) < leaf_budget and builder.depth != params.max_depth
        is_open = can_grow & (splits.child_rows >= 2 * params.min_leaf_rows)
        builder.tree = tree.split(nodes, splits.feature, splits.last_left_bin)
        builder.open_nodes, builder.parents = len(tree) + np.flatnonzero(is_open), None
        if SUBTRACT_SIBLINGS and is_open.any():
            open_splits = np.flatnonzero(is_open.reshape(-1, 2).any(axis=1))
            left = len(tree) + 2 * open_splits
            smaller_side = splits.child_rows.reshape(-1, 2)[open_splits].argmin(axis=1)
            parent_histogram = histogram[:, splits.line[open_splits]] * np.append(
                True, builder.allowed[self.bins.cell_feature]
            )
            builder.parents = _ParentHistograms(
                nodes[open_splits],
                left + smaller_side,
                left + 1 - smaller_side,
                row_seed,
                self.finished_trees,
                parent_histogram,
            )

    def model(self) -> TreeEnsemble:
        trees = [
            self.bins.decode(tree)
            for tree in (*self.scored, *self.unscored, *self.latest)
        ]
        return TreeEnsemble(self.base_score, trees, self.loss.log_link)
