"""Forecast error metrics and demand segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, sqrt, try_divide, when

from shelfcast.functions.logic import first_match

METRICS = ("mae", "rmse", "wape")

# Demand segments in ascending order, and the inclusive upper bound of the low segment in units.
SEGMENTS = ("zero", "low_1_5", "medium_6_to_p95", "high_above_p95")
LOW_DEMAND_UNITS = 5


def error_metrics(
    actual: str = "actual", prediction: str = "prediction", min_rows: int = 1
) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``wape`` aggregates over rows with both values; null if fewer than ``min_rows``.

    When total demand is zero, WAPE is 0 for a perfect forecast and null otherwise.
    """
    demand = col(actual).cast("double")
    abs_error = F.abs(col(prediction) - demand)
    mae = avg(abs_error)
    # When all errors are equal, floating-point rounding can put RMSE one ULP below MAE.
    rmse = greatest(sqrt(avg(abs_error * abs_error)), mae)
    wape = when(F.sum(abs_error) == 0, 0.0).otherwise(
        try_divide(100 * F.sum(abs_error), F.sum(demand))
    )
    has_min_rows = count(abs_error) >= min_rows
    return [
        when(has_min_rows, metric).alias(name)
        for name, metric in zip(METRICS, (mae, rmse, wape))
    ]


def demand_segment(actual: Column, high_cutoff: Column) -> Column:
    """Assign each row to a segment based on its actual demand."""
    zero, low, medium, high = SEGMENTS
    return first_match(
        {
            zero: actual == 0,
            low: actual <= LOW_DEMAND_UNITS,
            medium: actual <= high_cutoff,
        },
        high,
    )


def improvement_pct(mae: Column, baseline_mae: Column) -> Column:
    """Return the percentage reduction in error relative to the baseline, or null if the baseline is 0."""
    return try_divide(100 * (baseline_mae - mae), baseline_mae)


def round_for_ranking(error: Column | str) -> Column:
    """Round an error metric for ranking so that floating-point summation order never breaks a tie."""
    return F.round(error, 8)
