"""Tests for vectorised traversal of deep trees."""

import numpy as np

from shelfcast.models.trees import LEAF, Tree


def test_rows_stay_in_shallow_leaves_regardless_of_feature_values():
    tree = Tree.leaf()
    for level in range(131):
        tree = tree.split(np.array([len(tree) - 1]), np.array([1]), np.array([level]))
    columns = np.array(
        [[np.inf, np.nan, np.inf, -np.inf, 0], [np.nan, -np.inf, 0.5, 129.5, np.inf]]
    )

    assert tree.leaves(columns).tolist() == [1, 1, 3, 261, 262]
    assert np.array_equal(tree._walk[2] == np.arange(len(tree)), tree.feature == LEAF)
