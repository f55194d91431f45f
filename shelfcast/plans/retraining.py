"""Daily monitoring job and challenger model training. This module never registers or promotes a model."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get

from shelfcast.errors import StaleInputError
from shelfcast.functions.metrics import METRICS, error_metrics
from shelfcast.models.examples import Examples
from shelfcast.models.training import fit_trials
from shelfcast.operators import alerts, retraining, service
from shelfcast.operators.bundles import VERSION
from shelfcast.operators.observations import OBSERVATION_KEY
from shelfcast.operators.retraining import ROLE
from shelfcast.plans.logs import read_outcomes
from shelfcast.plans.monitoring import (
    DriftReference,
    ValidatedTraffic,
    get_or_create_reference,
    write_window_report,
)
from shelfcast.session import run_in_parallel, materialize
from shelfcast.settings import DEFAULTS, Settings, to_document
from shelfcast.sources.folders import Folder, output_folder
from shelfcast.sources.tables import find_table, read_table, small_table

__all__ = [
    "mature_retrain_trigger",
    "embargo_split",
    "retrain_challenger",
    "daily_monitoring_run",
]

RUN_STATUS = f"""{VERSION} string, live_rows bigint, run_status string, window_count int, alert_windows int,
    last_streak int, retrain_trigger boolean"""
_COMPARISON = f"{VERSION} string, fit_mae double, champion_mae double, challenger_mae double, challenger_wins boolean"


def mature_retrain_trigger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each version's retraining trigger on its latest week with enough labels; later weeks do not reset it."""
    policy = settings.monitoring
    traffic = ValidatedTraffic.read(spark, data_dir, settings)
    reference_df = materialize(alerts.reference_accuracy(traffic.labelled, policy))
    live_df = alerts.live_windows(
        traffic.labelled, alerts.window_anchors(traffic.labelled), policy
    )
    streaks_df = alerts.with_streaks(
        alerts.window_accuracy(live_df, policy), reference_df, policy
    )
    return alerts.mature_triggers(traffic.identities, reference_df, streaks_df, policy)


def embargo_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split labelled live observations into training and holdout sets, with an embargo of one forecast horizon."""
    outcomes_df = materialize(read_outcomes(spark, data_dir, settings))
    split_df = retraining.embargo_split(
        outcomes_df, settings.monitoring, settings.horizon_days
    )
    return split_df.select(*OBSERVATION_KEY, VERSION, "event_time", "cut_time", ROLE)


def _write_version_status(
    snapshot: Folder,
    traffic: ValidatedTraffic,
    reference: DriftReference,
    settings: Settings,
) -> tuple[DataFrame, DataFrame]:
    """Write and return the window report and the status of each model version."""
    windows_df = write_window_report(snapshot, traffic, reference, settings)
    status = alerts.run_status(
        traffic.identities, reference.accuracy, windows_df, settings.monitoring
    )
    return windows_df, snapshot.write_table("status", status)


def retrain_challenger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    monitoring_dir: str | None = None,
) -> DataFrame:
    """Fit a challenger on logged traffic for each triggered version and compare it with the champion on a holdout.

    If ``monitoring_dir`` is given, triggers are read from its latest ``daily_monitoring_run`` report,
    whose inputs must be unchanged. Otherwise they are computed in this run.
    """
    output = output_folder(spark, output_dir)
    traffic = ValidatedTraffic.read(spark, data_dir, settings)
    if monitoring_dir:
        report = (output_folder(spark, monitoring_dir) / "report").require_latest()
        if report.read_document("evidence")["digests"] != traffic.digests:
            raise StaleInputError(
                "the log or its labels changed after the monitoring report; run the check again"
            )
        status = report.read_table("status", RUN_STATUS)
    else:
        with (output / "report").publish() as report:
            _, status = _write_version_status(
                report,
                traffic,
                get_or_create_reference(output, traffic, settings, None),
                settings,
            )
    with (output / "challengers").publish() as snapshot:
        return _train_challengers(
            snapshot,
            traffic,
            status,
            read_table(spark, data_dir, "model_bundles"),
            settings,
        )


def _train_challengers(
    snapshot: Folder,
    traffic: ValidatedTraffic,
    status: DataFrame,
    bundles_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    split_df = retraining.embargo_split(
        traffic.labelled, settings.monitoring, settings.horizon_days
    )
    triggered_df = materialize(
        retraining.triggered_rows(status, split_df, traffic.observations)
    )
    eligibility_df = materialize(
        retraining.retraining_eligibility(
            status, split_df, triggered_df, bundles_df, settings.monitoring
        )
    )
    # Only versions with a bundle are eligible, so the collect is bounded by the size of the model registry.
    versions_by_feature_count = defaultdict(list)
    results = []
    for version in eligibility_df.filter(col("outcome") == "trained").collect():
        versions_by_feature_count[len(version.feature_order)].append(version)
    for version_group in versions_by_feature_count.values():
        results += _fit_challenger_group(
            snapshot, triggered_df, version_group, traffic.digests, settings
        )
    comparison_df = eligibility_df.join(
        small_table(snapshot.spark, results, _COMPARISON), VERSION, "left"
    )
    return snapshot.write_table(
        "outcomes", comparison_df.drop("feature_order", "champion")
    )


def _fit_challenger_group(
    snapshot: Folder,
    triggered_df: DataFrame,
    versions: Sequence[Row],
    digests: dict[str, str],
    settings: Settings,
) -> list[dict]:
    """Fit challengers for versions with the same feature count in shared passes, then evaluate and save each."""
    trial = settings.training.main_model
    feature_cols = {
        f"input_{index}": get("values", index)
        for index in range(len(versions[0].feature_order))
    }
    features_df = triggered_df.filter(col(ROLE) != "embargo").withColumns(feature_cols)
    version_filters = {
        version[VERSION]: col(VERSION) == version[VERSION] for version in versions
    }
    examples = Examples(
        features_df.filter(col(ROLE) == "train"),
        list(feature_cols),
        "actual",
        OBSERVATION_KEY,
        version_filters,
    )
    models = fit_trials(examples, [trial], settings)

    def evaluate_and_save(version: Row) -> dict:
        version_id = version[VERSION]
        model = models[version_id][trial.trial_id]
        metrics_df = (
            model.transform(features_df.filter(version_filters[version_id]))
            .groupBy(ROLE)
            .agg(*error_metrics())
        )
        metrics_by_split = {
            row[ROLE]: {metric: row[metric] for metric in METRICS}
            for row in metrics_df.collect()
        }
        result = {
            VERSION: version_id,
            "fit_mae": metrics_by_split["train"]["mae"],
            "champion_mae": version.champion.mae,
            "challenger_mae": metrics_by_split["holdout"]["mae"],
            "challenger_wins": metrics_by_split["holdout"]["mae"]
            < version.champion.mae,
        }
        folder = (
            snapshot
            / f"challenger-{hashlib.sha256(version_id.encode()).hexdigest()[:12]}"
        )
        replace(model, features=version.feature_order).save(
            folder, trial=to_document(trial), challenges=version_id
        )
        row_counts = {key: version[key] for key in ("train_rows", "holdout_rows")}
        metrics = {
            "champion": version.champion.asDict(),
            "challenger": metrics_by_split["holdout"],
        }
        folder.write_document(
            "review",
            {**result, **row_counts, **metrics, "digests": digests, "promoted": False},
        )
        return result

    return run_in_parallel(
        snapshot.spark, *(partial(evaluate_and_save, version) for version in versions)
    )


def daily_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    reference_dir: str | None = None,
) -> DataFrame:
    """Reload the log and late-arriving labels, check drift and service health, raise alerts, and retrain if triggered.

    Publishes a ``report`` (with ``alerts.jsonl`` only if alerts were raised) and ``challengers`` for the triggered
    versions. If the prediction log or requested drift reference is missing, it only lists them in ``pending``.
    If the service log or the model registry needed for retraining is missing, the report status is ``pending``.
    """
    output = output_folder(spark, output_dir)
    missing_inputs = (
        [] if find_table(spark, data_dir, "prediction_log") else ["prediction_log"]
    )
    if reference_dir and output_folder(spark, reference_dir).latest() is None:
        missing_inputs.append("drift_reference")
    if missing_inputs:
        (output / "pending").publish_document(
            "summary", {"status": "pending", "awaited": missing_inputs}
        )
        return small_table(spark, [], RUN_STATUS)

    previous_report = (output / "report").latest()
    traffic = ValidatedTraffic.read(spark, data_dir, settings)
    service_log_df = read_table(spark, data_dir, "service_log", optional=True)
    with (output / "report").publish() as snapshot:
        reference, health_df, label_counts = run_in_parallel(
            spark,
            lambda: get_or_create_reference(output, traffic, settings, reference_dir),
            lambda: snapshot.write_table(
                "service_health",
                service.instance_health(service_log_df, settings.service),
            ),
            lambda: _label_counts(traffic, previous_report),
        )
        windows_df, status = _write_version_status(
            snapshot, traffic, reference, settings
        )
        alerts_df = materialize(alerts.raised_alerts(windows_df, status, health_df))
        triggered_df = status.filter("retrain_trigger")
        alert_count, triggered_count = run_in_parallel(
            spark, alerts_df.count, triggered_df.count
        )
        if alert_count:
            snapshot.write_json_lines("alerts", alerts_df)
        required_tables = (
            ["service_log", "model_bundles"] if triggered_count else ["service_log"]
        )
        missing_inputs = [
            name for name in required_tables if not find_table(spark, data_dir, name)
        ]
        if triggered_count and "model_bundles" not in missing_inputs:
            with (output / "challengers").publish() as challengers_snapshot:
                _train_challengers(
                    challengers_snapshot,
                    traffic,
                    triggered_df,
                    read_table(spark, data_dir, "model_bundles"),
                    settings,
                )
        summary = {
            "status": "pending" if missing_inputs else "checked",
            "awaited": missing_inputs,
            **label_counts,
            "alerts": alert_count,
            "triggered_versions": triggered_count,
        }
        snapshot.write_document("summary", summary)
    return status


def _label_counts(
    traffic: ValidatedTraffic, previous_report: Folder | None
) -> dict[str, int]:
    """Return the total number of accepted labels and the increase since the previous report."""
    label_count = traffic.labelled.dropna(subset="actual").count()
    previous_count = (
        previous_report.read_document("summary")["labels"]
        if previous_report and (previous_report / "summary.json").exists()
        else 0
    )
    return {"labels": label_count, "new_labels": max(label_count - previous_count, 0)}
