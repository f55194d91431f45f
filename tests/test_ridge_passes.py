"""Ridge fitting scans its input twice: once for feature scaling and once for cross products."""

import pytest

from shelfcast.errors import DataQualityError
from shelfcast.models.linear import fit_ridge
from tests.support import work_of


def test_ridge_scans_input_twice_even_with_an_empty_partition(spark):
    df = (
        spark.range(0, 1000, numPartitions=4)
        .filter("id < 600")
        .selectExpr("id % 2 AS x", "3 + id % 2 * 8 AS y")
    )
    with work_of(spark) as metrics:
        model = fit_ridge(df, ["x"], "y", alpha=200.0)
    assert (model.intercept, *model.weights) == pytest.approx(
        (7, 3)
    ) and metrics.read_rows == 2000


def test_ridge_rejects_null_feature_values(spark):
    with pytest.raises(DataQualityError):
        fit_ridge(
            spark.range(10).selectExpr("nullif(id, 4) AS x", "id AS y"),
            ["x"],
            "y",
            alpha=1.0,
        )
