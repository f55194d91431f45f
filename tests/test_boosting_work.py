"""Within a task, boosting decodes each changed-row bitmap once and traverses only the branches it needs."""

import numpy as np
import pytest

from shelfcast.models import booster, losses
from shelfcast.models.examples import SubsetSummary
from shelfcast.models.routing import BinnedRows, listed
from shelfcast.models.trees import LEAF, Tree
from shelfcast.settings import Boosting
from tests.test_models import make_synthetic_data


def make_random_tree(rng, num_leaves):
    tree = Tree.leaf()
    for _ in range(num_leaves - 1):
        node = rng.choice(np.flatnonzero(tree.feature == LEAF), 1)
        tree = tree.split(node, rng.integers(12, size=1), rng.integers(2, 7, size=1))
    return tree


def test_sign_change_bitmaps_are_decoded_once_without_changing_model(monkeypatch):
    (columns, labels), decode_calls = make_synthetic_data(4000, 13), []
    quantiles = (
        np.quantile(columns, np.arange(1, 257) / 256, axis=1)
        .T[:, None]
        .repeat(2, axis=1)
    )
    summary = SubsetSummary(4000, labels.mean(), np.median(labels), quantiles)
    draws = np.random.default_rng(0).integers(2**32, size=4000, dtype=np.uint32)
    monkeypatch.setattr(
        booster,
        "listed",
        lambda bitmaps: decode_calls.append(bitmaps) or listed(bitmaps),
    )

    def train_model():
        trainer = booster.Booster(
            Boosting(trees=12, trees_per_round=1, row_share=0.8), summary, 42
        )
        repeats = 0
        rows = BinnedRows(np.stack(trainer.bins.encode(columns)))
        while not trainer.is_done:
            trainer.begin_round()
            for grow in (True, True, False):
                decode_calls.clear()
                trainer.advance(
                    dict(
                        trainer.for_tasks().measure(
                            rows, labels, draws, np.zeros(4000), grow
                        )
                    )
                )
                nonempty_bitmaps = [
                    bitmaps.tobytes() for bitmaps in decode_calls if bitmaps.any()
                ]
                repeats += len(nonempty_bitmaps) - len(set(nonempty_bitmaps))
            trainer.end_round()
        return trainer.model().to_table(), repeats

    incremental_model, repeats = train_model()
    monkeypatch.setattr(booster, "SUBTRACT_SIBLINGS", False)
    assert incremental_model == train_model()[0] and repeats == 0


@pytest.mark.parametrize("leaves", [1, 2, 3, 32, 33, 256, 300])
def test_leaf_assignments_and_medians_are_exact_for_any_tree_shape(monkeypatch, leaves):
    rng = np.random.default_rng(leaves)
    tree = make_random_tree(rng, leaves)
    bins = rng.integers(10, size=(12, 3001), dtype=np.uint8)
    residuals = rng.normal(size=3001).round(2)
    leaf_ids = np.flatnonzero(tree.feature == LEAF)
    rows = BinnedRows(bins)
    expected = tree.leaves(bins)
    assert np.array_equal(rows.leaves(tree), expected)
    assert np.array_equal(
        leaf_ids[listed(rows.members(tree, leaf_ids, rows.everyone))[1]], expected
    )

    monkeypatch.setattr(losses, "LISTED_ROWS", 4)
    blocks = [
        (losses.AbsoluteLoss(residuals[idx], 0), BinnedRows(bins[:, idx]))
        for idx in (slice(1), slice(1, None))
    ]
    search = losses.LeafMedians(tree)
    # Unlike a trained tree, a random tree can have empty leaves.
    search.low[np.setdiff1d(leaf_ids, expected)] = np.inf
    while not search.settled:
        search.update(
            search.merge(
                [
                    loss.leaf_lines(block_rows, tree, search)
                    for loss, block_rows in blocks
                ]
            )
        )
    assert all(
        search.values[leaf] == np.median(residuals[expected == leaf])
        for leaf in set(expected)
    )
