"""Training examples and the summary statistics that tree learners need before fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_and,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    posexplode,
    when,
)

from shelfcast.errors import DataQualityError
from shelfcast.functions.numbers import is_finite_non_negative, is_finite
from shelfcast.models.histograms import Bins
from shelfcast.operators.ranking import exact_quantiles, with_rows_before
from shelfcast.session import run_in_parallel

QUANTILES = 256


@dataclass(frozen=True)
class Examples:
    """A training dataset. ``keys`` identify a row, and each named subset is defined by a filter condition."""

    rows: DataFrame
    features: Sequence[str]
    label: str
    keys: Sequence[str]
    subsets: Mapping[str, Column]


@dataclass(frozen=True)
class SubsetSummary:
    """Statistics needed before a fit's first pass, computed only from the rows in the subset.

    ``quantiles`` has two rows per feature: exact quantiles over all values and over distinct values.
    """

    row_count: int
    mean: float
    median: float
    quantiles: np.ndarray

    def bins(self, max_bins: int) -> Bins:
        """Build at most ``max_bins`` bins per feature, with one per distinct value where possible.

        Otherwise half the cut points are row quantiles and half are distinct-value quantiles, so the few
        very high-volume sellers still get their own bins.
        """
        levels = np.arange(1, max_bins // 2 + 1) * QUANTILES // (max_bins // 2) - 1
        distinct = (np.unique(value_quantiles) for _, value_quantiles in self.quantiles)
        upper_bounds = (
            values if len(values) <= max_bins else np.unique(quantiles[:, levels])
            for values, quantiles in zip(distinct, self.quantiles)
        )
        return Bins([values[:-1] for values in upper_bounds])


def summarize(examples: Examples) -> dict[str, SubsetSummary]:
    """Compute each subset's size, label mean and median, and feature quantiles. Raise on empty or invalid subsets."""
    label = col(examples.label).cast("double")
    label_counts_df = _count_values_by_subset(examples, label.alias("value"))
    by_subset = examples.rows.select(
        "*", explode(_subset_indices(examples)).alias("_subset")
    ).groupBy("_subset")
    totals, medians, quantiles = run_in_parallel(
        examples.rows.sparkSession,
        lambda: {
            row[0]: row[1:]
            for row in by_subset.agg(
                count("*"), _all_rows_valid(examples), avg(label)
            ).collect()
        },
        lambda: exact_quantiles(
            label_counts_df, ["subset"], "value", {"median": 0.5}, "count"
        ).collect(),
        lambda: _feature_quantiles(examples),
    )
    for index, name in enumerate(examples.subsets):
        _validate_subset(name, *totals.get(index, (0, True))[:2])
    median_by_subset = {row.subset: row.median for row in medians}
    return {
        name: SubsetSummary(
            totals[index][0],
            totals[index][2],
            median_by_subset[index],
            quantiles[index],
        )
        for index, name in enumerate(examples.subsets)
    }


def _all_rows_valid(examples: Examples) -> Column:
    finite_checks = (is_finite(col(name).cast("double")) for name in examples.features)
    return bool_and(
        least(
            is_finite_non_negative(col(examples.label).cast("double")), *finite_checks
        )
    )


def _validate_subset(subset: str, row_count: int, is_valid: bool) -> None:
    if not row_count:
        raise DataQualityError(f"there are no training rows for {subset}")
    if not is_valid:
        raise DataQualityError(
            f"the training rows for {subset} hold missing, infinite or negative-label values"
        )


def _subset_indices(examples: Examples) -> Column:
    return array_compact(
        array(
            *(
                when(subset, index)
                for index, subset in enumerate(examples.subsets.values())
            )
        )
    )


def _count_values_by_subset(examples: Examples, values: Column) -> DataFrame:
    """Count occurrences of each distinct value per ``subset``, aggregating rows before exploding them by subset."""
    flags = [f"in_{index}" for index in range(len(examples.subsets))]
    df = examples.rows.select(
        *(subset.alias(flag) for flag, subset in zip(flags, examples.subsets.values())),
        values,
    )
    subsets = array_compact(
        array(*(when(col(flag), index) for index, flag in enumerate(flags)))
    )
    exploded_df = df.groupBy(*df.columns).count().withColumn("subset", explode(subsets))
    return exploded_df.groupBy("subset", *df.columns[len(flags) :]).agg(
        F.sum("count").alias("count")
    )


def _feature_quantiles(examples: Examples) -> np.ndarray:
    """Compute quantiles indexed by (subset, feature, weighting, level) from exact ranks, not a sketch or sample."""
    inputs = posexplode(
        array(*(col(name).cast("double") for name in examples.features))
    )
    weights = posexplode(array("count", lit(1))).alias("weighting", "weight")
    group_cols = ["subset", "feature", "weighting"]
    weighted_df = _count_values_by_subset(
        examples, inputs.alias("feature", "value")
    ).select("*", weights)
    ranked_df = with_rows_before(weighted_df, group_cols, ["value"], "weight")
    levels = expr(
        f"(rows_before + weight) * {QUANTILES} div group_rows - rows_before * {QUANTILES} div group_rows"
    )
    quantile_table = (
        ranked_df.select(*group_cols, "value", levels.alias("levels"))
        .filter("levels > 0")
        .toArrow()
    )
    quantile_table = quantile_table.sort_by(
        [(name, "ascending") for name in (*group_cols, "value")]
    )
    quantiles = np.repeat(
        quantile_table["value"].to_numpy(), quantile_table["levels"].to_numpy()
    )
    return quantiles.reshape(-1, len(examples.features), 2, QUANTILES)
