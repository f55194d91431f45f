"""Weight arrays are summed in pairs, skipping rows in a sparse feature's lowest bin."""

import numpy as np

from shelfcast.models.histograms import Bins, Tally


def test_sparse_feature_sums_skip_lowest_bin_and_match_dense_results(monkeypatch):
    rng = np.random.default_rng(1)
    input_sizes = []
    original_bincount = np.bincount
    columns = np.minimum(rng.poisson([[2], [0.1], [0.1]], (3, 1000)), 3).astype(
        np.uint8
    )
    weights = rng.normal(size=(2, 1000))
    group_ids = np.arange(1000) % 3
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, *args: input_sizes.append(len(indices))
        or original_bincount(indices, *args),
    )
    actual = Tally(columns, Bins([np.arange(3.0)] * 3)).sums(group_ids, 2, *weights)

    masks = np.array(
        [
            np.ones(1000, bool),
            *(values == bin_id for values in columns for bin_id in (1, 2, 3)),
        ]
    )
    expected = [
        [(masks & (group_ids == group_id)) @ weight for group_id in (0, 1)]
        for weight in (np.ones(1000), *weights)
    ]
    assert np.allclose(actual, expected, rtol=0, atol=1e-10) and sum(input_sizes) < 1300
