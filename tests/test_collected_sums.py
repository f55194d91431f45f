"""Large partial aggregates are merged on executors, and only data around each leaf's median is collected."""

from shelfcast.models import boosting
from shelfcast.models.examples import summarize
from shelfcast.settings import Boosting
from tests.test_models import make_examples, make_synthetic_data


def test_executor_merge_cuts_collected_bytes_tenfold_without_changing_model(
    spark, monkeypatch
):
    examples = make_examples(spark, *make_synthetic_data(20_000, 11))
    fit = (Boosting(trees=16, leaves=4), "all")
    sizes = []
    summaries = summarize(examples)
    to_arrow = type(examples.rows).toArrow

    def spy_to_arrow(df):
        sizes.append((table := to_arrow(df)).nbytes)
        return table

    def train_model(pass_bytes):
        sizes.clear()
        monkeypatch.setattr(boosting, "PASS_BYTES", pass_bytes, raising=False)
        return boosting.fit_boosted(examples, summaries, [fit], 42)[
            fit
        ].to_table(), sum(sizes)

    monkeypatch.setattr(boosting, "PARTITION_ROWS", 2500)
    monkeypatch.setattr(type(examples.rows), "toArrow", spy_to_arrow)
    (executor_model, executor_merge_bytes), (driver_model, driver_merge_bytes) = (
        train_model(0),
        train_model(1 << 30),
    )
    assert (
        executor_model == driver_model
        and executor_merge_bytes < driver_merge_bytes / 10
    )
