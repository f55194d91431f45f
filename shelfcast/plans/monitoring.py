"""Monitor live predictions for feature drift and accuracy degradation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnotnull, isnull

from shelfcast.operators import (
    alerts,
    drift,
    evaluation,
    fingerprint,
    observations,
    receipts,
)
from shelfcast.operators.bundles import VERSION
from shelfcast.operators.drift import ReferenceDistributions
from shelfcast.operators.lookup import Lookup, key_sketch
from shelfcast.operators.measured import store_with_metrics
from shelfcast.operators.observations import (
    IDENTITY_COLUMNS,
    OBSERVATION_KEY,
    is_live,
    is_reference,
)
from shelfcast.operators.panel import SKU
from shelfcast.operators.ranking import exact_quantiles
from shelfcast.plans.logs import read_labels, read_observations, read_outcomes
from shelfcast.session import run_in_parallel, materialize
from shelfcast.settings import DEFAULTS, Settings, to_document
from shelfcast.sources.folders import Folder, output_folder, stored, summary
from shelfcast.sources.tables import read_table

__all__ = [
    "observation_windows",
    "numeric_reference_bins",
    "categorical_reference_shares",
    "approx_drift_edges",
    "psi_drift",
    "tvd_drift",
    "degradation_streaks",
    "live_segment_errors",
    "worst_live_skus",
    "build_drift_reference",
    "drift_check",
]


@dataclass(frozen=True)
class ValidatedTraffic:
    """The validated prediction log, computed once per job. ``labelled`` includes labels and omits features."""

    observations: DataFrame
    labelled: DataFrame
    identities: DataFrame
    digests: dict[str, str]

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, settings: Settings
    ) -> ValidatedTraffic:
        """Validate the prediction log and labels in ``data_dir`` and compute their digests."""
        (observations_df, log_metrics), (labels_df, label_metrics) = run_in_parallel(
            spark,
            lambda: _store_observations(read_table(spark, data_dir, "prediction_log")),
            lambda: _store_labels(read_labels(spark, data_dir)),
        )
        predictions_df = observations_df.drop("features")
        horizon_days = settings.horizon_days
        labelled_df, identities_df = run_in_parallel(
            spark,
            lambda: stored(
                observations.with_valid_labels(
                    predictions_df, labels_df, horizon_days, label_metrics["keys"]
                )
            ),
            lambda: observations.identities(
                observations_df, settings.monitoring.real_data_kinds
            ),
        )
        digests = {
            "prediction_log": log_metrics["digest"],
            "delayed_labels": label_metrics["digest"],
        }
        return cls(observations_df, labelled_df, identities_df, digests)

    def evidence(self, settings: Settings) -> dict:
        """Return provenance metadata for a stored result: the monitoring policy and input digests."""
        policy = {
            **to_document(settings.monitoring),
            "horizon_days": settings.horizon_days,
        }
        return {"policy": policy, "digests": self.digests}


def _store_observations(log_df: DataFrame) -> tuple[DataFrame, dict]:
    def store(deduplicated_df: DataFrame) -> DataFrame:
        return stored(
            deduplicated_df.dropna(subset=OBSERVATION_KEY).drop(
                *fingerprint.DIGEST_TERMS
            ),
            ["log_name"],
        )

    digest = fingerprint.aggregate_digest(fingerprint.DIGEST_TERMS)
    return store_with_metrics(
        observations.deduplicate_with_digest_terms(log_df), store, digest=digest
    )


def _store_labels(labels: DataFrame) -> tuple[DataFrame, dict]:
    metrics = {
        "digest": fingerprint.aggregate_digest(
            fingerprint.row_digest_terms(labels.columns).values()
        ),
        "keys": key_sketch(OBSERVATION_KEY),
    }
    return store_with_metrics(
        labels, lambda df: stored(observations.valid_labels(df)), **metrics
    )


@dataclass(frozen=True)
class DriftReference:
    """Each model version's accuracy, identities and feature distributions during its reference period."""

    accuracy: DataFrame
    identities: DataFrame
    distributions: ReferenceDistributions

    @classmethod
    def publish(
        cls, output: Folder, traffic: ValidatedTraffic, settings: Settings
    ) -> DriftReference:
        """Compute and publish the reference. ``problems`` lists versions with too few labels or inconsistent identity."""
        identities_df = traffic.identities.filter(col("reference_rows") > 0).select(
            *IDENTITY_COLUMNS
        )

        def write_accuracy(snapshot: Folder) -> DataFrame:
            reference_accuracy_df = snapshot.write_summary(
                "accuracy",
                alerts.reference_accuracy(traffic.labelled, settings.monitoring),
            )
            snapshot.write_tables(
                identities=identities_df,
                problems=alerts.reference_problems(
                    reference_accuracy_df, identities_df
                ),
            )
            return reference_accuracy_df

        with output.publish() as snapshot:
            snapshot.write_document("evidence", traffic.evidence(settings))
            accuracy_df, distributions = run_in_parallel(
                output.spark,
                lambda: write_accuracy(snapshot),
                lambda: write_distributions(
                    snapshot, traffic.observations.filter(is_reference())
                ),
            )
        return cls(accuracy_df, identities_df, distributions)

    @classmethod
    def load(cls, output: Folder) -> DriftReference:
        """Load the latest drift reference published in ``output``."""
        read = output.require_latest().read_table
        return cls(
            read("accuracy"),
            read("identities"),
            ReferenceDistributions(read("features"), read("counts")),
        )


def write_distributions(
    snapshot: Folder, reference_df: DataFrame
) -> ReferenceDistributions:
    """Compute the reference distributions and write their ``features`` and ``counts`` tables."""
    distributions = ReferenceDistributions.of(
        reference_df, partial(snapshot.write_table, "features")
    )
    return distributions.with_counts(
        snapshot.write_summary("counts", distributions.counts)
    )


def _assign_live_windows(observations_df: DataFrame, settings: Settings) -> DataFrame:
    return alerts.live_windows(
        observations_df, alerts.window_anchors(observations_df), settings.monitoring
    )


def _reference_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_observations(spark, data_dir)
        .filter(is_reference())
        .select(VERSION, "features")
    )


def observation_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report traffic, label coverage and accuracy for each week since a version's first live prediction."""
    return alerts.window_accuracy(
        _assign_live_windows(read_outcomes(spark, data_dir, settings), settings),
        settings.monitoring,
    )


def numeric_reference_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decile bins and their row shares for every numeric feature in each version's reference period."""
    return ReferenceDistributions.of(
        materialize(_reference_observations(spark, data_dir))
    ).bins()


def categorical_reference_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row share of each value of every categorical feature in each version's reference period."""
    return ReferenceDistributions.of(
        materialize(_reference_observations(spark, data_dir))
    ).categories()


def approx_drift_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the decile edges of numeric features in one pass, avoiding the sort that exact edges require."""
    return drift.approximate_edges(_reference_observations(spark, data_dir))


def _window_counts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[ReferenceDistributions, DataFrame]:
    projected_df = read_observations(spark, data_dir).select(
        VERSION, "log_name", "event_time", "features"
    )
    observations_df = stored(projected_df, ["log_name"])
    distributions, live_df = run_in_parallel(
        spark,
        lambda: ReferenceDistributions.of(observations_df.filter(is_reference())),
        lambda: _assign_live_windows(observations_df, settings),
    )
    return distributions, summary(distributions.window_counts(live_df))


def psi_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the population stability index (PSI) of each numeric feature for each week of live traffic."""
    distributions, counts_df = _window_counts(spark, data_dir, settings)
    return (
        distributions.psi(counts_df, settings.monitoring)
        .drop("metric_name")
        .withColumnRenamed("score", "psi")
    )


def tvd_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the total variation distance (TVD) of each categorical feature for each week of live traffic."""
    distributions, counts_df = _window_counts(spark, data_dir, settings)
    return (
        distributions.tvd(counts_df, settings.monitoring)
        .drop("metric_name")
        .withColumnRenamed("score", "tvd")
    )


def degradation_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find streaks of consecutive weeks with degraded accuracy and flag those that currently require retraining."""
    policy = settings.monitoring
    outcomes_df = materialize(read_outcomes(spark, data_dir, settings))
    windows_df = alerts.window_accuracy(
        _assign_live_windows(outcomes_df, settings), policy
    )
    streaks_df = alerts.with_streaks(
        windows_df, alerts.reference_accuracy(outcomes_df, policy), policy
    )
    return alerts.degraded_runs(streaks_df, policy)


def live_segment_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute error metrics and bias by model version, week and demand segment.

    High demand begins above the 95th percentile of the actuals in the version's reference period.
    """
    outcomes_df = materialize(read_outcomes(spark, data_dir, settings))
    reference_p95_df = exact_quantiles(
        outcomes_df.filter(is_reference()), [VERSION], "actual", {"p95": 0.95}
    )
    cutoff_lookup = Lookup(
        reference_p95_df.select(VERSION, floor("p95").alias("high_cutoff")), [VERSION]
    )
    labelled_df = cutoff_lookup.join(
        _assign_live_windows(outcomes_df, settings).dropna(subset="actual")
    )
    return evaluation.errors_by_segment(labelled_df, [*drift.WINDOW_KEY, "high_cutoff"])


def worst_live_skus(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each version's top ten SKUs by total absolute error, over live predictions that receipts map to a SKU."""
    labelled_df = read_outcomes(spark, data_dir, settings).filter(
        is_live() & isnotnull("actual")
    )
    keyed_df = receipts.with_row_keys(
        labelled_df, read_table(spark, data_dir, "client_receipts")
    ).dropna(subset=SKU)
    errors_df = keyed_df.withColumn(
        "absolute_error", F.abs(col("prediction") - col("actual"))
    )
    return evaluation.worst_skus(errors_df, [VERSION])


def build_drift_reference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each version's reference-period accuracy and feature distributions for later drift checks."""
    traffic = ValidatedTraffic.read(spark, data_dir, settings)
    reference = DriftReference.publish(
        output_folder(spark, output_dir), traffic, settings
    )
    feature_counts_df = reference.distributions.features.groupBy(VERSION).agg(
        count("edges").cast("int").alias("numeric_features"),
        count_if(isnull("edges")).cast("int").alias("categorical_features"),
    )
    return reference.accuracy.join(feature_counts_df, VERSION)


def get_or_create_reference(
    output: Folder,
    traffic: ValidatedTraffic,
    settings: Settings,
    reference_dir: str | None,
) -> DriftReference:
    """Load the drift reference from ``reference_dir`` if given; otherwise publish one from the log's reference rows."""
    if reference_dir:
        return DriftReference.load(output_folder(output.spark, reference_dir))
    return DriftReference.publish(output / "reference", traffic, settings)


def write_window_report(
    snapshot: Folder,
    traffic: ValidatedTraffic,
    reference: DriftReference,
    settings: Settings,
) -> DataFrame:
    """Write and return the alerts per window. Also writes the underlying metrics and any identity changes."""
    policy = settings.monitoring
    anchor_lookup = Lookup(
        traffic.identities.groupBy(VERSION).agg(F.min("anchor").alias("anchor")),
        [VERSION],
    )

    def write_scores() -> DataFrame:
        counts_df = reference.distributions.window_counts(
            alerts.live_windows(traffic.observations, anchor_lookup, policy)
        )
        return snapshot.write_summary(
            "scores", reference.distributions.scores(summary(counts_df), policy)
        )

    def write_accuracy() -> DataFrame:
        windows_df = alerts.window_accuracy(
            alerts.live_windows(traffic.labelled, anchor_lookup, policy), policy
        )
        return snapshot.write_summary(
            "accuracy",
            alerts.with_streaks(summary(windows_df), reference.accuracy, policy),
        )

    identity_changes_df = alerts.unfamiliar_identities(
        traffic.identities, reference.identities
    )
    scores_df, streaks_df, _ = run_in_parallel(
        snapshot.spark,
        write_scores,
        write_accuracy,
        lambda: snapshot.write_table("identity_changes", identity_changes_df),
    )
    snapshot.write_document("evidence", traffic.evidence(settings))
    return snapshot.write_table(
        "windows", alerts.window_report(streaks_df, scores_df, policy)
    )


def drift_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    reference_dir: str | None = None,
) -> DataFrame:
    """Compare each week of live predictions with its drift reference, and raise drift and degradation alerts."""
    output = output_folder(spark, output_dir)
    traffic = ValidatedTraffic.read(spark, data_dir, settings)
    reference = get_or_create_reference(output, traffic, settings, reference_dir)
    with (output / "report").publish() as snapshot:
        return write_window_report(snapshot, traffic, reference, settings)
