"""The cost of a rolling sum is independent of its window size."""

import re

from shelfcast.operators import features
from shelfcast.operators.panel import DAY, SKU, UNITS
from shelfcast.settings import DEFAULTS
from tests.support import day, get_executed_plan, frame


def test_rolling_sums_avoid_sliding_frames_and_stay_exact_when_cumulative_sum_would_overflow(
    spark,
):
    units = [2**58 - 1 - 977 * offset**5 for offset in range(60)]
    rows = [
        ("A", day("2020-01-01", offset), quantity)
        for offset, quantity in enumerate(units)
    ]
    features_df = features.with_features(
        frame(spark, f"{SKU} string, {DAY} date, {UNITS} long", rows), DEFAULTS.features
    )

    actual = [row.sales_rolling_sum_28 for row in sorted(features_df.collect())]
    assert (
        actual == [None] * 27 + [sum(units[start : start + 28]) for start in range(33)]
        and sum(units) > 2**63
    )
    assert not re.search(
        r"RowFrame, -\d+, currentrow",
        get_executed_plan(features_df.select("sales_rolling_sum_28")),
    )
