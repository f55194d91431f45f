"""Trees with identical splits so far share a single histogram computation per node."""

import numpy as np
import pytest

from shelfcast.models import booster
from shelfcast.models.examples import SubsetSummary
from shelfcast.models.routing import BinnedRows, listed
from shelfcast.settings import Boosting
from tests.test_models import make_synthetic_data


@pytest.mark.parametrize(
    ("loss", "feature_share", "most"), [("poisson", 0.8, 0.7), ("absolute", 1.0, 0.2)]
)
def test_identical_trees_share_bitmap_decoding_without_changing_model(
    monkeypatch, loss, feature_share, most
):
    (columns, labels), decode_calls = make_synthetic_data(4000, 10), []
    quantiles = (
        np.quantile(columns, np.arange(1, 257) / 256, axis=1)
        .T[:, None]
        .repeat(2, axis=1)
    )
    summary = SubsetSummary(4000, labels.mean(), np.median(labels), quantiles)
    monkeypatch.setattr(
        booster, "listed", lambda bitmaps: decode_calls.append(1) or listed(bitmaps)
    )

    def train_model():
        decode_calls.clear()
        trainer = booster.Booster(
            Boosting(loss, trees=32, feature_share=feature_share), summary, 42
        )
        rows = BinnedRows(np.stack(trainer.bins.encode(columns)))
        draws = np.zeros(4000, np.uint32)
        while not trainer.is_done:
            trainer.begin_round()
            for grow in (True, True, False):
                trainer.advance(
                    dict(
                        trainer.for_tasks().measure(
                            rows, labels, draws, np.zeros(4000), grow
                        )
                    )
                )
            trainer.end_round()
        return trainer.model().to_table(), len(decode_calls)

    shared_model, shared_calls = train_model()
    monkeypatch.setattr(
        booster.Booster,
        "_question",
        lambda _, growing_tree: id(growing_tree),
        raising=False,
    )
    unshared_model, unshared_calls = train_model()
    assert shared_model == unshared_model and shared_calls < most * unshared_calls
