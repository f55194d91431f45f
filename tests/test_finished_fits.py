"""Completed fits add no overhead to those still training."""

from shelfcast.models import boosting
from shelfcast.models.examples import summarize
from shelfcast.settings import Boosting
from tests.test_models import make_examples, make_synthetic_data


def test_score_column_of_completed_fit_is_dropped_from_blocks(spark, monkeypatch):
    examples = make_examples(spark, *make_synthetic_data(2000, 8))
    schemas = []
    run_round = boosting._run_round
    fits = [(Boosting(trees=num_trees, leaves=2), "all") for num_trees in (8, 56)]
    monkeypatch.setattr(
        boosting,
        "_run_round",
        lambda *args: schemas.append(args[0].columns) or run_round(*args),
    )
    models = boosting.fit_boosted(examples, summarize(examples), fits, 42)

    assert [len(models[fit].trees) for fit in fits] == [8, 56]
    assert "scores_0" in schemas[0] and "scores_0" not in schemas[-1]
