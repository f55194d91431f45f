"""Ingest the prediction log and delayed labels, and reconcile them with client receipts and actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from shelfcast.errors import DataQualityError
from shelfcast.operators import features, observations, panel, receipts, traffic_audit
from shelfcast.operators.bundles import VERSION
from shelfcast.operators.checks import count_by, require_empty
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.observations import (
    OBSERVATION_KEY,
    LABEL_COLUMNS,
    OBSERVATION_COLUMNS,
)
from shelfcast.operators.panel import ORIGIN, SKU, TARGET
from shelfcast.plans.preparation import stored_daily_sales
from shelfcast.session import run_in_parallel, materialize, scaled_partitions
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder, output_folder, stored
from shelfcast.sources.tables import read_table

__all__ = [
    "ingest_prediction_log",
    "ingest_delayed_labels",
    "join_delayed_labels",
    "observation_identity",
    "replay_logged_predictions",
    "reconcile_receipts",
    "attach_row_keys",
    "features_for_requested_keys",
    "backfill_mature_labels",
    "audit_traffic_against_sales",
]


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the prediction log, keeping the first valid line per request ID and row index."""
    return observations.deduplicate_observations(
        observations.validate_log(read_table(spark, data_dir, "prediction_log"))
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labels, or return an empty DataFrame if none have arrived yet."""
    return read_table(spark, data_dir, "delayed_labels", optional=True)


def read_outcomes(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the observations without their features and left join their accepted labels."""
    observations_df = materialize(
        read_observations(spark, data_dir).drop("features", "model_name", "data_kind")
    )
    return observations.with_labels(
        observations_df, read_labels(spark, data_dir), settings.horizon_days
    )


def _filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("verdict") == "accepted")


def _filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("verdict") != "accepted")


def _with_line_key(df: DataFrame) -> DataFrame:
    """Add a composite join key, since rows of one scored request share a line number. The struct makes it null-safe."""
    return df.withColumn("line", struct("line_no", *OBSERVATION_KEY))


def _filter_new_rows(df: DataFrame, output: Folder, table_name: str) -> DataFrame:
    """Drop rows whose observation key was already appended to the table by a previous run."""
    existing_df = output.read_appended(table_name)
    return (
        df
        if existing_df is None
        else df.join(existing_df, OBSERVATION_KEY, "left_anti")
    )


def ingest_prediction_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the prediction log, deduplicate it by observation key, and return a verdict for each line.

    Appends new observations to ``observations`` and publishes rejected lines to ``quarantine``.
    """
    output = output_folder(spark, output_dir)
    log_df = read_table(spark, data_dir, "prediction_log")
    validated_df = stored(
        observations.validate_log(log_df).select(
            "line_no", *OBSERVATION_KEY, "event_time", "fault"
        )
    )
    verdicts_df = stored(observations.with_verdict(validated_df))
    # Intermediate tables hold only the verdict columns, so features are written once, to their final table.
    joined_df = (
        _with_line_key(verdicts_df)
        .join(_with_line_key(log_df).drop("line_no", *OBSERVATION_KEY), "line")
        .drop("line")
    )
    if settings.strict:
        require_empty(
            _filter_rejected(verdicts_df), "the prediction log has unusable lines"
        )
        if verdicts_df.isEmpty():
            raise DataQualityError("the prediction log is empty")
    new_rows_df = _filter_new_rows(
        _filter_accepted(joined_df).select(*OBSERVATION_COLUMNS), output, "observations"
    )
    with output.publish() as snapshot:
        snapshot.write_tables(
            observations=new_rows_df, quarantine=_filter_rejected(joined_df)
        )
    return verdicts_df


def ingest_delayed_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the labels, keep the first mature label per observation, and return a verdict for each line.

    Appends new labels to ``labels`` and publishes rejected lines to ``quarantine``. Existing
    labels are never overwritten, even by a correction.
    """
    output = output_folder(spark, output_dir)
    observations_df = read_observations(spark, data_dir)
    matched_df = stored(
        observations.match_labels(
            read_labels(spark, data_dir), observations_df, settings.horizon_days
        )
    )
    validated_df = observations.with_verdict(matched_df)
    if settings.strict:
        require_empty(_filter_rejected(validated_df), "some labels are unusable")
    new_rows_df = _filter_new_rows(
        _filter_accepted(validated_df).select(*LABEL_COLUMNS), output, "labels"
    )
    with output.publish() as snapshot:
        snapshot.write_tables(
            labels=new_rows_df, quarantine=_filter_rejected(validated_df)
        )
    return validated_df.select("line_no", *OBSERVATION_KEY, "observed_time", "verdict")


def join_delayed_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join mature actuals to logged predictions, keeping predictions that have no label yet."""
    outcomes_df = read_outcomes(spark, data_dir, settings)
    absolute_error = F.abs(col("prediction") - col("actual")).alias("absolute_error")
    return outcomes_df.select(
        *OBSERVATION_KEY,
        VERSION,
        "event_time",
        "prediction",
        "actual",
        "observed_time",
        absolute_error,
    )


def observation_identity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag model versions whose observations have inconsistent model names, data kinds or feature orders."""
    observations_df = read_observations(spark, data_dir)
    return observations.identities(
        observations_df, settings.monitoring.real_data_kinds
    ).drop("anchor")


def replay_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all logged features and check that each version's model bundle reproduces the logged predictions."""
    replayed_df = observations.replay(
        read_observations(spark, data_dir), read_table(spark, data_dir, "model_bundles")
    )
    return observations.replay_summary(replayed_df)


def reconcile_receipts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that every prediction a client received was logged exactly once, with the same content."""
    expected_df = receipts.receipt_rows(read_table(spark, data_dir, "client_receipts"))
    reconciled_df = receipts.reconcile(
        expected_df, read_table(spark, data_dir, "prediction_log")
    )
    with output_folder(spark, output_dir).publish() as snapshot:
        outcomes_df = snapshot.write_table("outcomes", reconciled_df)
        counts = count_by(outcomes_df, "outcome")
        snapshot.write_document(
            "counts", {"expected": sum(counts.values()), "matched": 0, **counts}
        )
    if settings.strict:
        require_empty(
            outcomes_df.filter(col("outcome") != "matched"),
            "some receipts do not match the log",
        )
    return outcomes_df


def attach_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged prediction to its SKU and forecast origin, which clients record outside the model input."""
    observations_df = read_observations(spark, data_dir).select(
        *OBSERVATION_KEY, VERSION, "prediction"
    )
    return receipts.with_row_keys(
        observations_df, read_table(spark, data_dir, "client_receipts")
    )


def features_for_requested_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute features from actual sales for the requested SKUs and origins that the sales history covers."""
    keys_df = (
        receipts.row_keys(read_table(spark, data_dir, "client_receipts"))
        .select(SKU, ORIGIN)
        .distinct()
    )
    return features.features_at(
        keys_df, stored_daily_sales(spark, data_dir, settings), settings.features
    )


def _mature_unlabelled_rows(
    outcomes_df: DataFrame, client_receipts: DataFrame, settings: Settings
) -> DataFrame:
    unlabelled_df = outcomes_df.filter(isnull("actual")).withColumn(
        "observed_time", lit(settings.run_time)
    )
    mature_df = receipts.with_row_keys(
        unlabelled_df.filter(observations.is_mature(settings.horizon_days)),
        client_receipts,
    )
    return mature_df.filter(col("key_status") == "mapped").select(
        *OBSERVATION_KEY, SKU, ORIGIN, "observed_time"
    )


def backfill_mature_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill labels from actual sales for unlabelled observations whose forecast horizon has elapsed.

    Returns the derived labels. Appends both derived and reported labels to ``labels``, skipping keys that
    already exist. The output folder can be shared with ``ingest_delayed_labels``.
    """
    output = output_folder(spark, output_dir)
    outcomes_df, daily_sales = run_in_parallel(
        spark,
        lambda: materialize(read_outcomes(spark, data_dir, settings)),
        lambda: stored_daily_sales(spark, data_dir, settings),
    )
    mature_df = materialize(
        _mature_unlabelled_rows(
            outcomes_df, read_table(spark, data_dir, "client_receipts"), settings
        )
    )
    target_lookup = Lookup(
        panel.labels_at(
            mature_df.select(SKU, ORIGIN).distinct(), daily_sales, settings.horizon_days
        ),
        [SKU, ORIGIN],
    )
    derived_df = target_lookup.join(mature_df).select(
        *OBSERVATION_KEY, SKU, ORIGIN, col(TARGET).alias("actual"), "observed_time"
    )
    reported_df = outcomes_df.dropna(subset="actual").select(*LABEL_COLUMNS)
    new_rows_df = _filter_new_rows(
        reported_df.unionByName(derived_df.select(*LABEL_COLUMNS)), output, "labels"
    )
    with output.publish() as snapshot:
        snapshot.write_table("labels", new_rows_df)
    return derived_df


def audit_traffic_against_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate client-supplied features and labels against recorded sales.

    Returns a finding for every observation that receipts map to a SKU and origin, and publishes the findings
    with a ``report`` of counts per model version. Observations and labels are not modified.
    """
    with scaled_partitions(
        spark, read_table(spark, data_dir, "prediction_log").count()
    ):
        return _publish_audit(spark, data_dir, output_dir, settings)


def _publish_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> DataFrame:
    client_receipts = read_table(spark, data_dir, "client_receipts")
    observations_df = read_observations(spark, data_dir).select(
        *OBSERVATION_KEY, VERSION, "event_time", "features"
    )
    labelled_df = observations.with_labels(
        observations_df, read_labels(spark, data_dir), settings.horizon_days
    )

    def build_expected_lookup() -> Lookup:
        keys_df = materialize(
            receipts.row_keys(client_receipts).select(SKU, ORIGIN).distinct()
        )
        daily_sales = stored_daily_sales(spark, data_dir, settings)
        labels_df = panel.labels_at(keys_df, daily_sales, settings.horizon_days).hint(
            "merge"
        )
        expected_df = features.features_at(
            keys_df, daily_sales, settings.features
        ).join(labels_df, [SKU, ORIGIN], "left")
        return Lookup(expected_df, [SKU, ORIGIN])

    keyed_df, expected_lookup = run_in_parallel(
        spark,
        lambda: stored(receipts.with_row_keys(labelled_df, client_receipts)),
        build_expected_lookup,
    )
    comparison_df = expected_lookup.join(keyed_df.filter(col("key_status") == "mapped"))
    with output_folder(spark, output_dir).publish() as snapshot:
        findings_df = snapshot.write_table(
            "findings", traffic_audit.findings(comparison_df, settings)
        )
        snapshot.write_report("report", traffic_audit.report(keyed_df, findings_df))
    return findings_df
