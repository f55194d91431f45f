"""Boosting shuffles chunks of blocks rather than individual rows."""

from dataclasses import replace

import numpy as np
from pyspark.sql.functions import col, lit, when

from shelfcast.models import boosting
from shelfcast.models.examples import summarize
from shelfcast.models.histograms import Bins
from shelfcast.settings import Boosting
from tests.support import work_of
from tests.test_models import make_examples, make_synthetic_data


def test_blocks_contain_all_rows_of_each_pool_with_few_shuffle_records(spark):
    columns, labels = make_synthetic_data(6000, 7)
    subsets = {"all": lit(True), "early": when(col("id") < 1000, True)}
    examples = replace(make_examples(spark, columns, labels), subsets=subsets)
    bins = Bins([np.array([0.3, 0.6])] * 5)
    with work_of(spark) as metrics:
        blocks = boosting._blocks(
            examples, [("all", bins), ("early", bins)], [3, 2]
        ).collect()

    rows = list(zip(labels, *bins.encode(columns)))
    for pool, size in enumerate((6000, 1000)):
        decoded = (
            (np.frombuffer(b.labels), np.frombuffer(b.bins, np.uint8))
            for b in blocks
            if b.pool == pool
        )
        assert sorted(
            row for y, codes in decoded for row in zip(y, *codes.reshape(5, -1))
        ) == sorted(rows[:size])
    assert metrics.shuffled_rows <= 5 * spark.sparkContext.defaultParallelism


def test_partition_count_rounds_up_to_multiple_of_core_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    build_blocks = boosting._blocks
    examples = make_examples(spark, *make_synthetic_data(1100 * cores, 12))
    monkeypatch.setattr(boosting, "BATCH_ROWS", 512)
    monkeypatch.setattr(boosting, "PARTITION_ROWS", 1000)
    monkeypatch.setattr(
        boosting,
        "_blocks",
        lambda *args: partition_counts.extend(args[2]) or build_blocks(*args),
    )
    boosting.fit_boosted(
        examples, summarize(examples), [(Boosting(trees=1, leaves=2), "all")], 42
    )
    assert partition_counts == [2 * cores]
