"""Within a task, each forest node processes only the packed rows assigned to it."""

import numpy as np

from shelfcast.models import forest
from shelfcast.models.histograms import Bins
from shelfcast.models.trees import LEAF
from shelfcast.settings import Forest
from tests.test_models import make_synthetic_data


def test_rows_are_partitioned_only_if_a_child_can_split_and_leaves_store_label_means(
    monkeypatch,
):
    (inputs, labels), bins, read_sizes, partition_rows = (
        make_synthetic_data(5000, 9),
        Bins([np.arange(1, 16) / 16] * 5),
        [],
        forest._parted,
    )
    columns = np.stack(bins.encode(inputs))
    units = labels.round()
    monkeypatch.setattr(
        forest,
        "_parted",
        lambda *args: read_sizes.extend(map(len, args[1])) or partition_rows(*args),
    )
    grower = forest._TreeGrower(
        Forest(max_depth=12, min_leaf_rows=4), bins, np.uint64(1)
    )
    splits = np.concatenate(
        [*grower.below(columns, np.stack([np.ones(5000), units]), 1)]
    )

    tree, _ = forest._build_tree(splits)
    leaves = tree.leaves(columns)
    has_splittable_child = grower.may_split(splits).reshape(-1, 2).any(axis=1)
    assert all(
        tree.value[leaf] == units[leaves == leaf].mean()
        for leaf in np.flatnonzero(tree.feature == LEAF)
    )
    assert (
        len(tree) > 1000
        and sum(read_sizes)
        == splits["rows"][has_splittable_child].sum()
        < splits["rows"].sum()
    )
