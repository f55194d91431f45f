"""Build training data for a challenger model from labelled live traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.functions import json_values
from shelfcast.functions.instants import MICROS_PER_DAY, micros_between, utc_midnight
from shelfcast.functions.logic import first_match, holds, with_computed_columns
from shelfcast.functions.metrics import error_metrics
from shelfcast.operators.bundles import VERSION, select_contracts
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.observations import OBSERVATION_KEY, is_live, replay
from shelfcast.settings import MonitoringPolicy

ROLE = "split_role"


def embargo_split(
    labelled_df: DataFrame, policy: MonitoringPolicy, horizon_days: int
) -> DataFrame:
    """Return labelled live observations with their model version's ``cut_time`` and their ``split_role``.

    The latest dates form the holdout set. A row is used for training only if its label horizon ends before the
    cutoff; rows in between are embargoed. Versions with too few distinct dates are excluded.
    """
    live_df = labelled_df.filter(is_live() & isnotnull("actual"))
    dates_df = live_df.select(
        VERSION, utc_midnight("event_time").alias("midnight")
    ).distinct()
    version_dates_df = dates_df.groupBy(VERSION).agg(
        sort_array(collect_list("midnight")).alias("dates")
    )
    cutoff_index = greatest(
        floor(size("dates") * policy.holdout_start_share), lit(1)
    ).cast("int")
    eligible_df = version_dates_df.filter(size("dates") >= policy.min_retraining_dates)
    cutoff_lookup = Lookup(
        eligible_df.select(VERSION, get("dates", cutoff_index).alias("cut_time")),
        [VERSION],
    )
    lead_time = micros_between("event_time", "cut_time")
    role = first_match(
        {"holdout": lead_time <= 0, "train": lead_time > horizon_days * MICROS_PER_DAY},
        "embargo",
    )
    return cutoff_lookup.join(live_df).withColumn(ROLE, role)


def triggered_rows(
    status_df: DataFrame, split_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Return split rows for versions flagged for retraining, with ``features`` parsed into ``names`` and ``values``."""
    retrain_lookup = Lookup(
        status_df.filter("retrain_trigger").select(VERSION), [VERSION]
    )
    triggered_df = retrain_lookup.join(split_df).join(
        retrain_lookup.join(observations_df).select(*OBSERVATION_KEY, "features"),
        OBSERVATION_KEY,
    )
    parsed_df = with_computed_columns(
        triggered_df, record=json_values.parse_token_map(col("features"))
    )
    feature_values = transform(map_values("record"), json_values.finite_number)
    return parsed_df.withColumns(
        {"names": map_keys("record"), "values": feature_values}
    ).drop("record")


def retraining_eligibility(
    status_df: DataFrame,
    split_df: DataFrame,
    triggered_df: DataFrame,
    bundles_df: DataFrame,
    policy: MonitoringPolicy,
) -> DataFrame:
    """Return each monitored version's ``outcome``: ``trained`` if a challenger may be fitted, else the skip reason.

    The champion must first reproduce its own logged holdout predictions. Its holdout error metrics are
    returned in the ``champion`` column.
    """
    is_holdout = col(ROLE) == "holdout"
    counts_df = split_df.groupBy(VERSION).agg(
        count("*").alias("labelled_rows"),
        count_if(col(ROLE) == "train").alias("train_rows"),
        count_if(is_holdout).alias("holdout_rows"),
    )
    feature_checks_df = triggered_df.groupBy(VERSION).agg(
        bool_and(forall("values", isnotnull)).alias("numeric"),
        when(F.min("names") == F.max("names"), F.min("names")).alias("logged_order"),
    )
    replayed_df = replay(triggered_df.filter(is_holdout), bundles_df)
    champion_metrics_df = replayed_df.groupBy(VERSION).agg(
        (~bool_or("mismatch")).alias("reproduced"),
        struct(*error_metrics(prediction="replayed")).alias("champion"),
    )
    has_enough_rows = (
        (col("labelled_rows") >= policy.min_retraining_rows)
        & (col("train_rows") >= policy.min_train_rows)
        & (col("holdout_rows") >= policy.min_holdout_rows)
    )
    skip_rules = {
        "not_triggered": ~col("retrain_trigger"),
        "too_few_rows": ~has_enough_rows,
        "non_numeric_features": ~col("numeric"),
        "replay_mismatch": ~holds(
            (col("logged_order") == col("feature_order")) & col("reproduced")
        ),
    }
    versions_df = status_df.join(counts_df, VERSION, "left").fillna(
        0, counts_df.columns[1:]
    )
    for details_df in (
        select_contracts(bundles_df),
        feature_checks_df,
        champion_metrics_df,
    ):
        versions_df = versions_df.join(details_df, VERSION, "left")
    outcome = first_match(skip_rules, "trained").alias("outcome")
    return versions_df.select(
        VERSION, outcome, "train_rows", "holdout_rows", "feature_order", "champion"
    )
