"""Exploratory analysis and profiling of the sales data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, panel, profiling
from shelfcast.operators.panel import TARGET
from shelfcast.plans.preparation import cleaned_lines, dense_panel, pretest_rows
from shelfcast.session import run_in_parallel, materialize
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import output_folder
from shelfcast.sources.tables import read_table

__all__ = [
    "exploratory_report",
    "null_profile",
    "monthly_units",
    "top_skus",
    "non_product_candidates",
    "quantity_outliers",
    "quantity_and_target_quantiles",
    "approx_quantity_quantiles",
    "panel_profile",
    "zero_share_histogram",
    "target_distribution",
]


def _positive_lines(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return cleaning.positive_lines(cleaned_lines(spark, data_dir, settings))


def _labelled_panel(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return panel.with_labels(
        dense_panel(spark, data_dir, settings), settings.horizon_days
    )


def _tail_quantiles(positive_lines: DataFrame, labelled_panel: DataFrame) -> DataFrame:
    measures = {
        "line_quantity": positive_lines.select("quantity"),
        "weekly_target": labelled_panel.select(TARGET),
    }
    return profiling.tail_quantiles(measures)


def exploratory_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish all exploratory report tables as CSV and return the per-sheet profile."""
    lines = read_table(spark, data_dir, "invoice_lines")
    cleaned = cleaning.clean_lines(lines, settings.non_product_codes)
    positive_lines = cleaning.positive_lines(cleaned)
    profile, daily_sales = run_in_parallel(
        spark,
        lambda: materialize(profiling.sheet_profile(lines, cleaned)),
        lambda: materialize(panel.daily_sales(cleaned)),
    )
    labelled_panel = panel.with_labels(
        panel.densify(daily_sales), settings.horizon_days
    )
    coverage = materialize(profiling.sku_coverage(labelled_panel))
    table_builders = {
        "quantiles": lambda: _tail_quantiles(positive_lines, labelled_panel),
        "panel_profile": lambda: profiling.panel_profile(coverage),
        "zero_share_histogram": lambda: profiling.zero_share_histogram(coverage),
        "sheet_profile": lambda: profile,
        "null_profile": lambda: profiling.null_profile(lines.drop(profiling.SHEET)),
        "monthly_units": lambda: profiling.monthly_units(positive_lines).orderBy(
            "sale_month"
        ),
        "top_skus": lambda: profiling.top_skus(positive_lines),
        "letter_only_codes": lambda: profiling.letter_only_codes(positive_lines),
        "largest_lines": lambda: profiling.largest_lines(positive_lines),
    }
    with output_folder(spark, output_dir).publish() as version_dir:

        def write(name: str, build: Callable[[], DataFrame]) -> None:
            version_dir.write_csv(name, build())

        run_in_parallel(
            spark,
            *(partial(write, name, build) for name, build in table_builders.items()),
        )
    return profile


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every source column of the raw invoice lines."""
    return profiling.null_profile(
        read_table(spark, data_dir, "invoice_lines").drop(profiling.SHEET)
    )


def monthly_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the units sold per calendar month, including non-product codes."""
    return profiling.monthly_units(_positive_lines(spark, data_dir, settings))


def top_skus(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the ten SKUs with the most units sold."""
    return profiling.top_skus(_positive_lines(spark, data_dir, settings))


def non_product_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the most frequent stock codes without digits, which may be fees rather than products."""
    return profiling.letter_only_codes(_positive_lines(spark, data_dir, settings))


def quantity_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five invoice lines by quantity, which may be wholesale orders or data entry errors."""
    return profiling.largest_lines(_positive_lines(spark, data_dir, settings))


def quantity_and_target_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact median, tail quantiles and maximum of line quantities and of the weekly target."""
    return _tail_quantiles(
        _positive_lines(spark, data_dir, settings),
        _labelled_panel(spark, data_dir, settings),
    )


def approx_quantity_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly quantity quantiles and distinct SKU counts in a single pass using bounded-error sketches."""
    return profiling.monthly_sketches(_positive_lines(spark, data_dir, settings))


def panel_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the labelled panel's size, zero counts, intermittency and series lengths."""
    return profiling.panel_profile(
        profiling.sku_coverage(_labelled_panel(spark, data_dir, settings))
    )


def zero_share_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count SKUs by their share of days without sales, in ten bins."""
    return profiling.zero_share_histogram(
        profiling.sku_coverage(_labelled_panel(spark, data_dir, settings))
    )


def target_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the target's zero inflation and overdispersion in the train and validation splits."""
    return profiling.target_distribution(pretest_rows(spark, data_dir, settings))
