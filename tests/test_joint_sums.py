"""Histograms for large nodes aggregate several features in a single pass."""

import numpy as np

from shelfcast.models.histograms import Bins, Tally


def test_joint_histogram_of_five_features_is_exact_with_two_bincount_calls(monkeypatch):
    rng = np.random.default_rng(3)
    bin_counts = (7, 64, 2, 64, 12)
    calls = []
    bincount = np.bincount
    columns = np.stack(
        [rng.integers(num_bins, size=30_000, dtype=np.uint8) for num_bins in bin_counts]
    )
    units = rng.poisson(5, 30_000).astype(float)
    group_ids = np.arange(30_000) % 3
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or bincount(*args)
    )
    actual = Tally(
        columns, Bins([np.arange(num_bins - 1.0) for num_bins in bin_counts])
    ).sums(group_ids, 2, units)

    bin_masks = (
        values == bin_id
        for values, num_bins in zip(columns, bin_counts)
        for bin_id in range(1, num_bins)
    )
    masks = np.array([np.ones(30_000, bool), *bin_masks])
    expected = [
        [(masks & (group_ids == group)) @ weight for group in (0, 1)]
        for weight in (np.ones(30_000), units)
    ]
    assert np.array_equal(actual, expected) and len(calls) == 2
