"""Streaming monitoring of prediction logs and delayed labels.

Each job consumes a ledger of signed deltas, so the cost of a micro-batch depends only on its own records, and
the result always matches the output of the batch jobs for the files received so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.functions.instants import MICROS_PER_DAY, micros_between
from shelfcast.operators import alerts
from shelfcast.operators.bundles import VERSION
from shelfcast.operators.observations import DETAIL_COLUMNS, OBSERVATION_KEY
from shelfcast.plans.logs import read_observations, read_outcomes
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder, output_folder
from shelfcast.streaming.drift_counts import DriftCounts
from shelfcast.streaming.ledger import FORECAST, Ledger
from shelfcast.streaming.runtime import read_stream
from shelfcast.streaming.window_totals import WindowTotals

__all__ = [
    "stream_unique_observations",
    "stream_label_join",
    "stream_feature_drift",
    "stream_retrain_trigger",
]


def _get_pinned_history(
    output: Folder, read_history: Callable[[], DataFrame] | None
) -> DataFrame | None:
    """Return the history pinned by the first run, if any. History supplied to later runs is ignored."""
    if read_history and not (output / "ledger").latest():
        (output / "history").resume(
            {}, lambda edition: edition.write_table("known", read_history())
        )
    pinned_edition = (output / "history").latest()
    return pinned_edition and pinned_edition.read_table("known")


def _read_log_and_label_streams(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    log_df = read_stream(spark, data_dir, "prediction_log", settings.streams)
    return log_df, read_stream(
        spark, data_dir, "delayed_labels", settings.streams, optional=True
    )


def stream_unique_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate the log into ``observations``, keeping the first valid record per request and row index.

    Invalid records are written to ``quarantine``.
    """
    log_df = read_stream(spark, data_dir, "prediction_log", settings.streams)
    ledger = Ledger(
        output_folder(spark, output_dir), log_df, None, DETAIL_COLUMNS, settings
    )
    ledger.catch_up()
    return ledger.observations().select(
        *OBSERVATION_KEY, "line_no", VERSION, "event_time", "prediction"
    )


def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join predictions to labels observed within the allowed delay, regardless of arrival order."""
    ledger = Ledger(
        output_folder(spark, output_dir),
        *_read_log_and_label_streams(spark, data_dir, settings),
        FORECAST,
        settings,
    )
    ledger.catch_up()
    is_on_time = (
        micros_between("event_time", "observed_time")
        <= settings.streams.max_label_delay_days * MICROS_PER_DAY
    )
    label_columns = (
        when(is_on_time, col(name)).alias(name) for name in ("actual", "observed_time")
    )
    return ledger.outcomes().select(
        *OBSERVATION_KEY, VERSION, "event_time", "prediction", *label_columns
    )


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    history_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each feature's weekly drift ``scores`` without waiting for labels.

    Each model version's reference distribution and first window are derived from the records received
    so far, unless the first run pins them using the log in ``history_dir``.
    """
    output = output_folder(spark, output_dir)
    log_df = read_stream(spark, data_dir, "prediction_log", settings.streams)
    history_df = _get_pinned_history(
        output, history_dir and (lambda: read_observations(spark, history_dir))
    )
    ledger = Ledger(output, log_df, None, (*FORECAST, "features"), settings)
    counts = DriftCounts(settings.monitoring, history_df)
    ledger.catch_up(counts)
    return counts.scores(ledger)


def stream_retrain_trigger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    history_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each model version's streak of degraded weeks and its retraining trigger.

    A late label updates the week it belongs to. Each version's reference accuracy and first window are derived
    from the records received so far, unless the first run pins them using the tables in ``history_dir``.
    """
    output = output_folder(spark, output_dir)
    policy = settings.monitoring
    history_df = _get_pinned_history(
        output, history_dir and (lambda: read_outcomes(spark, history_dir, settings))
    )
    ledger = Ledger(
        output,
        *_read_log_and_label_streams(spark, data_dir, settings),
        FORECAST,
        settings,
    )
    totals = WindowTotals(policy, history_df)
    ledger.catch_up(totals)
    streaks_df, unreferenced_df = totals.catch_up(ledger)
    with (output / "triggers").publish() as edition:
        triggers_df = alerts.current_streaks(streaks_df, policy)
        return edition.write_tables(
            windows=streaks_df, unreferenced=unreferenced_df, triggers=triggers_df
        )["triggers"]
