"""Validate logged features and reported labels against values recomputed from recorded sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    unix_date,
    unix_micros,
    when,
)

from shelfcast.functions import json_values
from shelfcast.functions.instants import MICROS_PER_DAY
from shelfcast.functions.logic import (
    all_matches,
    first_match,
    holds,
    with_computed_columns,
)
from shelfcast.operators.bundles import VERSION
from shelfcast.operators.observations import OBSERVATION_KEY
from shelfcast.operators.panel import ORIGIN, SKU, TARGET
from shelfcast.settings import Settings


def findings(comparison_df: DataFrame, settings: Settings) -> DataFrame:
    """Return ``skewed_features`` and ``label_finding`` for observations joined to recomputed features and targets.

    Features missing from the log are not flagged as skewed. A label cannot be known until its horizon has ended.
    """
    skewed_features = all_matches(
        {name: _is_skewed(name) for name in sorted(settings.features.names)}
    )
    horizon_end_micros = (
        unix_date(ORIGIN).cast("long") + settings.horizon_days + 1
    ) * MICROS_PER_DAY
    label_rules = {
        "unlabelled": isnull("actual"),
        "week_not_over": unix_micros("observed_time") < horizon_end_micros,
        "unverifiable": isnull(TARGET),
        "wrong_actual": col("actual") != col(TARGET),
    }
    return with_computed_columns(
        comparison_df, record=json_values.parse_token_map(col("features"))
    ).select(
        *OBSERVATION_KEY,
        VERSION,
        SKU,
        ORIGIN,
        "coverage",
        when(col("coverage") == "ok", skewed_features).alias("skewed_features"),
        "actual",
        col(TARGET).alias("expected_actual"),
        first_match(label_rules, "confirmed").alias("label_finding"),
    )


def _is_skewed(name: str) -> Column:
    token = col("record")[name]
    integer_matches = token.try_cast("long") == col(name)
    double_matches = json_values.number(token) == col(name)
    value_matches = when(json_values.is_integer(token), integer_matches).otherwise(
        double_matches
    )
    return array_contains(map_keys("record"), name) & ~holds(value_matches)


def report(key_status_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Count rows by model version, ``check`` and ``finding``."""
    checks = {name: array(name) for name in ("coverage", "label_finding")} | {
        "skewed_feature": "skewed_features"
    }
    entries = explode(
        map_from_arrays(lit(list(checks)), array(*checks.values()))
    ).alias("check", "findings")
    exploded_df = findings_df.select(VERSION, entries).select(
        VERSION, "check", explode("findings").alias("finding")
    )
    all_findings_df = exploded_df.union(
        key_status_df.select(VERSION, lit("key_status"), "key_status")
    )
    return all_findings_df.groupBy(*all_findings_df.columns).agg(
        count("*").alias("row_count")
    )
