"""Point-in-time model features that use only data up to the forecast origin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    shiftright,
    when,
)

from shelfcast.functions.instants import calendar_features
from shelfcast.functions.logic import first_match
from shelfcast.operators.panel import (
    DAY,
    ORIGIN,
    SKU,
    TARGET,
    UNITS,
    densify_skus,
    filter_to_keys,
    sku_window,
    with_labels,
)
from shelfcast.settings import FeatureSettings

AGE = "days_since_first_sale"


def with_features(panel: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Add age, lag, rolling sum and calendar features to a dense panel.

    Rolling sums include the current day. Lags and sums that would extend before the first sale are null.
    """
    window = sku_window()
    day_number = row_number().over(window).cast("long")

    def sum_last_days(window_size: int, units: Column) -> Column:
        """Subtract two cumulative sums, which Spark updates incrementally; it recomputes a sliding frame per row."""
        current_total, lagged_total = (
            F.sum(units).over(window.rowsBetween(Window.unboundedPreceding, -offset))
            for offset in (0, window_size)
        )
        return current_total - coalesce(lagged_total, lit(0))

    def compute_rolling_sum(window_size: int) -> Column:
        # Sum the high and low 32 bits separately so the cumulative sums cannot overflow.
        high_sum = sum_last_days(window_size, col("_high"))
        low_sum = sum_last_days(window_size, col("_low"))
        return when(day_number >= window_size, high_sum * 2**32 + low_sum)

    high_low_cols = {
        "_high": shiftright(col(UNITS).cast("long"), 32),
        "_low": col(UNITS).bitwiseAND(2**32 - 1),
    }
    return (
        panel.withColumns(high_low_cols)
        .withColumns(
            {
                AGE: day_number - 1,
                **{
                    f"sales_lag_{lag}": F.lag(UNITS, lag).over(window)
                    for lag in settings.lags
                },
                **{
                    f"sales_rolling_sum_{window_size}": compute_rolling_sum(window_size)
                    for window_size in settings.windows
                },
                **calendar_features(col(DAY)),
            }
        )
        .drop(*high_low_cols)
    )


def training_rows(
    panel: DataFrame, settings: FeatureSettings, horizon_days: int
) -> DataFrame:
    """Return features and target for every fully labelled origin of a dense panel after the warm-up period."""
    labelled = with_labels(with_features(panel, settings), horizon_days)
    return _drop_warmup_rows(labelled, settings)


def training_rows_from_labels(
    labelled: DataFrame,
    settings: FeatureSettings,
    observation: Observation | None = None,
) -> DataFrame:
    """Build the same rows as ``training_rows`` from a stored and validated labelled panel.

    After the result is written, ``observation`` holds the counts of ``labelled_rows`` and ``warmup_rows`` among them.
    """
    features = with_features(labelled.withColumnRenamed(ORIGIN, DAY), settings)
    if observation:
        warmup_count = count_if(col(AGE) < settings.warmup_days).alias("warmup_rows")
        features = features.observe(
            observation, count("*").alias("labelled_rows"), warmup_count
        )
    return _drop_warmup_rows(features.withColumnRenamed(DAY, ORIGIN), settings)


def _drop_warmup_rows(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    return df.filter(col(AGE) >= settings.warmup_days).select(
        SKU, ORIGIN, *settings.names, TARGET
    )


def features_at(
    keys: DataFrame, daily: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Compute features for distinct (SKU, origin) pairs. ``coverage`` gives the reason when they are missing.

    Only the requested SKUs are expanded to a dense panel.
    """
    features = with_features(densify_skus(daily, keys), settings).withColumnRenamed(
        DAY, ORIGIN
    )
    known_skus = daily.select(SKU, lit(True).alias("known")).distinct()
    # Force a sort-merge join: Spark cannot estimate the dense panel's size and might otherwise broadcast it.
    joined = keys.join(known_skus, SKU, "left").join(
        filter_to_keys(features, keys).hint("merge"), [SKU, ORIGIN], "left"
    )
    rules = {
        "unknown_sku": isnull("known"),
        "outside_history": isnull(AGE),
        "short_history": col(AGE) < settings.warmup_days,
    }
    with_coverage = joined.withColumn("coverage", first_match(rules, "ok"))
    feature_cols = [
        when(col("coverage") == "ok", col(name)).alias(name) for name in settings.names
    ]
    return with_coverage.select(SKU, ORIGIN, "coverage", *feature_cols)
