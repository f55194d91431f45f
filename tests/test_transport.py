"""Arrays of sums are compressed losslessly for transfer."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.models import boosting
from shelfcast.models.transport import compress_array, decompress_array


@pytest.mark.parametrize(
    "values", [[], [0, -3, 2**31 - 1], [1, 2**31], [0.1, 5e-324], [1, np.nan, -np.inf]]
)
def test_doubles_round_trip_through_compression(values):
    values = np.array(values, float)
    assert np.array_equal(
        decompress_array(pa.scalar(compress_array(values)), float),
        values,
        equal_nan=True,
    )


def test_boosting_histogram_compresses_to_under_a_fifth_of_its_size():
    counts = np.random.default_rng(0).poisson(2, 30_000).astype(float)
    batch = boosting._sums_to_batch({(0, 0, 0): counts})
    assert batch.nbytes < counts.nbytes / 5 and np.array_equal(
        decompress_array(batch["sums"][0], float), counts
    )
