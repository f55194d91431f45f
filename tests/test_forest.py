"""Distributed and local node splitting produce the same forest, and depth adds no passes over the data."""

import numpy as np
import pytest

from shelfcast.models import forest
from shelfcast.models.examples import summarize
from shelfcast.settings import Forest
from tests.support import work_of
from tests.test_models import make_examples, make_synthetic_data

FIT_SPEC = Forest(trees=3, max_depth=14, min_leaf_rows=3), "all"


@pytest.fixture(scope="module")
def grow(spark):
    columns, labels = make_synthetic_data(6000, 4)
    examples = make_examples(spark, columns, labels.round())
    summaries = summarize(examples)
    return lambda: forest.fit_forests(examples, summaries, [FIT_SPEC], 42)[FIT_SPEC]


def test_deep_forest_runs_fewer_jobs_than_tree_levels(spark, grow):
    with work_of(spark) as metrics:
        model = grow()
    test_features, test_labels = make_synthetic_data(2000, 5)
    assert metrics.jobs < 10 and min(map(len, model.trees)) > 500
    assert (
        np.mean((model.predict(test_features) - test_labels) ** 2) < test_labels.var()
    )


def test_distributed_splits_match_single_task_splits(grow, monkeypatch):
    expected = grow().to_table()
    for name, size in (
        ("SUBTREE_ROWS", 900),
        ("PARTITION_ROWS", 2000),
        ("_NODES_AT_ONCE", 4),
    ):
        monkeypatch.setattr(forest, name, size)
    assert grow().to_table() == expected
