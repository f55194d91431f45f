"""Trees grown concurrently aggregate their shared rows only once."""

import numpy as np

from shelfcast.models import booster, overlay
from shelfcast.models.examples import SubsetSummary
from shelfcast.models.histograms import Tally
from shelfcast.models.routing import BinnedRows
from shelfcast.settings import Boosting
from tests.test_models import make_synthetic_data


def test_overlay_aggregates_under_half_the_rows_and_grows_identical_trees(monkeypatch):
    (columns, labels), row_counts = make_synthetic_data(8000, 6), []
    quantiles = (
        np.quantile(columns, np.arange(1, 257) / 256, axis=1)
        .T[:, None]
        .repeat(2, axis=1)
    )
    summary = SubsetSummary(8000, labels.mean(), np.median(labels), quantiles)
    draws = np.random.default_rng(0).integers(2**32, size=8000, dtype=np.uint32)
    monkeypatch.setattr(
        booster, "Tally", lambda *args: row_counts.append(len(args[2])) or Tally(*args)
    )

    def train_booster(rows_per_patch):
        monkeypatch.setattr(overlay, "ROWS_PER_PATCH", rows_per_patch)
        row_counts.clear()
        trainer = booster.Booster(Boosting(trees=40, row_share=0.8), summary, 42)
        rows = BinnedRows(np.stack(trainer.bins.encode(columns)))
        while not trainer.is_done:
            trainer.begin_round()
            for grow in (True, True, False):
                trainer.advance(
                    dict(
                        trainer.for_tasks().measure(
                            rows, labels, draws, np.zeros(8000), grow
                        )
                    )
                )
            trainer.end_round()
        return trainer.model().to_table(), sum(row_counts)

    (overlay_trees, overlay_rows), (baseline_trees, baseline_rows) = train_booster(
        16
    ), train_booster(10_000)
    assert overlay_trees == baseline_trees and overlay_rows < baseline_rows / 2
