"""Build clean, labelled observations from the raw prediction log and its late-arriving labels.

A key may have any number of duplicates. To handle skew, deduplication uses partial aggregation before the
shuffle, line statuses are joined back on key and line number, and the only join on the key alone is salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    isnull,
    lit,
    min_by,
    when,
)

from shelfcast.functions import json_values
from shelfcast.functions.instants import MICROS_PER_DAY, micros_between, parse_instant
from shelfcast.functions.logic import first_match, with_computed_columns
from shelfcast.functions.numbers import is_finite_non_negative, is_close, is_finite
from shelfcast.operators import fingerprint
from shelfcast.operators.bundles import (
    IDENTITY_COLUMNS_BASE,
    VERSION,
    select_contracts,
    model_inputs,
    with_predictions,
)
from shelfcast.operators.evaluation import TOLERANCES
from shelfcast.operators.lookup import Lookup, key_sketch, salted_join
from shelfcast.sources.folders import summary

OBSERVATION_KEY = ["request_id", "row_index"]
DETAIL_COLUMNS = (
    "log_name",
    "event_time",
    *IDENTITY_COLUMNS_BASE,
    "features",
    "prediction",
)
OBSERVATION_COLUMNS = (*OBSERVATION_KEY, "line_no", *DETAIL_COLUMNS)
IDENTITY_COLUMNS = (*IDENTITY_COLUMNS_BASE, "feature_names")
LABEL_COLUMNS = (*OBSERVATION_KEY, "actual", "observed_time")


def is_live() -> Column:
    """Return whether an observation belongs to the live traffic being monitored."""
    return col("log_name") == "live"


def is_reference() -> Column:
    """Return whether an observation belongs to the reference period that live traffic is compared with."""
    return col("log_name") == "reference"


def validate_log(log: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``fault``, the line's first row-level validation error, if any. Supports streaming."""
    parsed = with_computed_columns(log, event_time=parse_instant(col("logged_at")))
    rules = {
        "bad_time": isnull("event_time"),
        "bad_features": ~json_values.is_non_empty_object(col("features")),
        "bad_prediction": ~is_finite(col("prediction")),
        "bad_key": isnull("request_id")
        | isnull("row_index")
        | isnull(VERSION)
        | isnull("line_no"),
    }
    return with_computed_columns(parsed, fault=first_match(rules))


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Keep the lines that passed validation."""
    return validated.filter(isnull("fault"))


def _first_line_aggregates() -> list[Column]:
    return [
        F.min("line_no").alias("line_no"),
        *(min_by(name, "line_no").alias(name) for name in DETAIL_COLUMNS),
    ]


def deduplicate_observations(validated: DataFrame) -> DataFrame:
    """Keep the first valid line per request and row index. These are the observations used for monitoring."""
    return (
        filter_valid_lines(validated)
        .groupBy(*OBSERVATION_KEY)
        .agg(*_first_line_aggregates())
    )


def deduplicate_with_digest_terms(log: DataFrame) -> DataFrame:
    """Like ``deduplicate_observations``, but also sum digest terms per key. Invalid lines share one null-key row."""
    validated = validate_log(log).withColumns(fingerprint.row_digest_terms(log.columns))
    key_cols = (
        when(isnull("fault"), col(name)).alias(name) for name in OBSERVATION_KEY
    )
    return validated.groupBy(*key_cols).agg(
        *_first_line_aggregates(),
        *(F.sum(term).alias(term) for term in fingerprint.DIGEST_TERMS),
    )


def with_verdict(validated: DataFrame) -> DataFrame:
    """Add ``verdict``: the line's ``fault`` if set, ``accepted`` for a key's first valid line, else ``duplicate``."""
    first_lines = (
        filter_valid_lines(validated)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.min("line_no").alias("line_no"))
    )
    flagged = validated.join(
        first_lines.withColumn("first", lit("accepted")),
        ["line_no", *OBSERVATION_KEY],
        "left",
    )
    return flagged.withColumn(
        "verdict", coalesce("fault", "first", lit("duplicate"))
    ).drop("fault", "first")


def validate_labels(labels: DataFrame) -> DataFrame:
    """Add ``observed_time`` and ``fault``, the label's first row-level validation error, if any. Supports streaming."""
    parsed = with_computed_columns(
        labels, observed_time=parse_instant(col("observed_at"))
    )
    rules = {
        "bad_key": isnull("request_id") | isnull("row_index") | isnull("line_no"),
        "bad_actual": ~is_finite_non_negative(col("actual")),
        "bad_time": isnull("observed_time"),
    }
    return parsed.withColumn("fault", first_match(rules))


def is_mature(horizon_days: int) -> Column:
    """Return whether a label was observed at least a full horizon after its prediction."""
    return (
        micros_between("event_time", "observed_time") >= horizon_days * MICROS_PER_DAY
    )


def match_labels(
    labels: DataFrame, observations: DataFrame, horizon_days: int
) -> DataFrame:
    """Join labels to observations, apply ``validate_labels`` and also flag ``orphan`` and ``premature`` labels."""
    validated = validate_labels(
        salted_join(
            labels,
            observations.select(*OBSERVATION_KEY, "event_time"),
            OBSERVATION_KEY,
            "left",
        )
    )
    match_error = first_match(
        {"orphan": isnull("event_time"), "premature": ~is_mature(horizon_days)}
    )
    return validated.withColumn("fault", coalesce("fault", match_error)).drop(
        "event_time"
    )


def valid_labels(labels: DataFrame) -> DataFrame:
    """Return the labels that pass row-level validation, with parsed timestamps."""
    return filter_valid_lines(validate_labels(labels)).select("line_no", *LABEL_COLUMNS)


def with_labels(
    observations: DataFrame, labels: DataFrame, horizon_days: int
) -> DataFrame:
    """Add ``actual`` and ``observed_time`` from each observation's first mature label, if any."""
    return with_valid_labels(
        observations,
        valid_labels(labels),
        horizon_days,
        labels.agg(key_sketch(OBSERVATION_KEY)).first()[0],
    )


def with_valid_labels(
    observations: DataFrame, labels: DataFrame, horizon_days: int, sketch: str | None
) -> DataFrame:
    """Like ``with_labels``, for the output of ``valid_labels``. The join and label deduplication share one shuffle."""
    detail_cols = [name for name in observations.columns if name not in OBSERVATION_KEY]
    candidate_labels = labels.select(*LABEL_COLUMNS, col("line_no").alias("label_no"))
    grouped = salted_join(
        candidate_labels, observations, OBSERVATION_KEY, "right", sketch
    ).groupBy(*OBSERVATION_KEY)
    mature_label_no = when(is_mature(horizon_days), col("label_no"))
    label_aggregates = (
        min_by(name, mature_label_no).alias(name)
        for name in ("actual", "observed_time")
    )
    return grouped.agg(
        *(first(name).alias(name) for name in detail_cols), *label_aggregates
    )


def identities(observations: DataFrame, real_data_kinds: Sequence[str]) -> DataFrame:
    """Summarize each logged combination of version, model name, data kind and ordered feature names.

    ``anchor`` is the combination's earliest live event time.
    """
    feature_names = array_join(json_values.key_names(col("features")), ",").alias(
        "feature_names"
    )
    row_counts = count_if(is_reference()).alias("reference_rows"), count_if(
        is_live()
    ).alias("live_rows")
    first_live_time = F.min(when(is_live(), col("event_time"))).alias("anchor")
    identity_stats = summary(
        observations.groupBy(*IDENTITY_COLUMNS_BASE, feature_names).agg(
            *row_counts, first_live_time
        )
    )
    version_consistency = identity_stats.groupBy(VERSION).agg(
        (count("*") == 1).alias("consistent")
    )
    joined = identity_stats.join(version_consistency, VERSION, "left")
    return joined.withColumn("real_data", col("data_kind").isin(*real_data_kinds))


def replay(observations: DataFrame, bundles: DataFrame) -> DataFrame:
    """Rescore logged features, without validation, for versions with a bundle. Adds ``replayed`` and ``mismatch``."""
    matched = Lookup(
        select_contracts(bundles).select(VERSION, "feature_order"), [VERSION]
    ).join(observations)
    parsed = with_computed_columns(
        matched, record=json_values.parse_token_map(col("features"))
    )
    with_inputs = parsed.withColumn(
        "inputs", array(model_inputs(col("record"), col("feature_order")))
    )
    scored = with_predictions(
        with_inputs.drop("record", "feature_order", "features"), bundles
    )
    replayed = scored.withColumn("replayed", col("predictions")[0]).drop("predictions")
    return replayed.withColumn(
        "mismatch", ~is_close(col("replayed"), col("prediction"), *TOLERANCES["replay"])
    )


def replay_summary(replayed: DataFrame) -> DataFrame:
    """Summarize whether each version's bundle reproduces the logged predictions."""
    return replayed.groupBy(VERSION).agg(
        count("*").alias("row_count"),
        count_if("mismatch").alias("mismatch_rows"),
        F.max(F.abs(col("replayed") - col("prediction"))).alias("max_difference"),
        avg("replayed").alias("mean_replayed"),
        (count_if("mismatch") == 0).alias("reproduced"),
    )
