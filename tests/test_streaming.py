"""Streaming jobs converge to the batch result regardless of micro-batch boundaries, interruptions and restarts."""

import json
import os
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from shelfcast.operators import bundles
from shelfcast.settings import Settings, StreamSettings
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import read_table
from shelfcast.streaming import monitoring, monitoring_sql, runtime, totals, totals_sql
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_by_key,
    frame,
    latest,
    run_sql,
    write_tables,
)
from tests.traffic import START_TIME, TrafficBuilder

ONE_FILE_PER_BATCH_SETTINGS = Settings(streams=StreamSettings(max_files_per_batch=1))


def deliver(source_dir, data_dir, table_name, *chunk_ids):
    """Sort a table by its first column and copy the given thirds to `data_dir`. Rows are reversed within each file."""
    table = pq.read_table(Path(source_dir) / f"{table_name}.parquet")
    table, chunk_size = table.sort_by(table.column_names[0]), len(table) // 3 + 1
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    for chunk_id in chunk_ids:
        pq.write_table(
            table.slice(chunk_id * chunk_size, chunk_size)[::-1],
            table_dir / f"{chunk_id}.parquet",
        )
        os.utime(table_dir / f"{chunk_id}.parquet", (1e9 + chunk_id, 1e9 + chunk_id))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (totals.stream_daily_sales, "invoice_lines", totals_sql.STREAM_DAILY_SALES),
        (
            totals.stream_serving_counters,
            "service_log",
            totals_sql.STREAM_SERVING_COUNTERS,
        ),
    ],
    ids=["sales", "counters"],
)
def test_totals_recover_from_failure_between_write_and_commit(
    spark, tiny, data, out, monkeypatch, job, table, sql
):
    original_upsert = runtime.UpsertTable.upsert

    def upsert_then_fail(self, changes_df):
        original_upsert(self, changes_df)
        raise RuntimeError("stopped")

    deliver(tiny, data, table, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runtime.UpsertTable, "upsert", upsert_then_fail)
        job(spark, data, out, ONE_FILE_PER_BATCH_SETTINGS)
    deliver(tiny, data, table, 0, 1)

    assert_same_rows(
        job(spark, data, out, ONE_FILE_PER_BATCH_SETTINGS), run_sql(tiny, sql)
    )


def make_request(arrival_no, request_id, lags, hours=0, version="1"):
    body = json.dumps({"records": [{"lag": lag} for lag in lags]})
    return arrival_no, request_id, START_TIME + timedelta(hours=hours), version, body


@pytest.fixture
def unruly(tmp_path):
    """Write traffic with duplicates within and across files, a late-arriving event, and labels at both delay bounds."""
    traffic = TrafficBuilder()
    traffic.line("a", features="{}")
    for index, request_id in enumerate("aabcdeab"):
        traffic.line(request_id, prediction=float(index))
    traffic.line("old", hours=-9_000)
    for request_id, hours in [
        ("a", 167),
        ("a", 168),
        ("a", 170),
        ("b", 720),
        ("c", 721),
        ("c", 200),
        ("b", 200),
    ]:
        traffic.label(request_id, hours, actual=float(hours))
    traffic.label("old", -8_800)
    return write_tables(tmp_path, **traffic.tables())


@pytest.mark.parametrize(
    "runs", [([0], [1, 2]), ([2], [1, 0])], ids=["in order", "out of order"]
)
def test_deduplication_keeps_lowest_line_number_across_restarts_in_any_file_order(
    spark, unruly, data, out, runs
):
    for chunk_ids in runs:
        deliver(unruly, data, "prediction_log", *chunk_ids)
        result_df = monitoring.stream_unique_observations(
            spark, data, out, ONE_FILE_PER_BATCH_SETTINGS
        )

    assert_same_rows(
        result_df, run_sql(unruly, monitoring_sql.STREAM_UNIQUE_OBSERVATIONS)
    )
    assert collect_by_key(
        spark.read.parquet(f"{out}/quarantine"), "line_no", "fault"
    ) == {0: "bad_features"}


@pytest.mark.parametrize("early", ["prediction_log", "delayed_labels"])
def test_label_join_matches_regardless_of_which_side_arrives_first(
    spark, unruly, data, out, early
):
    (late,) = {"prediction_log", "delayed_labels"} - {early}
    deliver(unruly, data, early, 0, 1, 2)
    for chunk_ids in ([], [2], [1, 0]):
        deliver(unruly, data, late, *chunk_ids)
        result_df = monitoring.stream_label_join(spark, data, out)

    assert collect_by_key(result_df, "request_id", "actual") == {
        "a": 168,
        "b": 720,
        "c": None,
        "d": None,
        "e": None,
        "old": 1,
    }
    assert_same_rows(result_df, run_sql(unruly, monitoring_sql.STREAM_LABEL_JOIN))
    stored_df = (
        Folder(spark, f"{out}/ledger")
        .read_appended("outcomes")
        .groupBy(*result_df.columns)
        .sum("sign")
    )
    is_on_time = "request_id != 'c'"
    assert_same_rows(
        stored_df.filter(f"`sum(sign)` != 0 AND {is_on_time}").select(
            *result_df.columns
        ),
        result_df.filter(is_on_time),
    )


def test_drift_scores_update_as_windows_receive_more_rows(spark, tiny, data, out):
    for chunk_ids in ([0, 1], [2]):
        deliver(tiny, data, "prediction_log", *chunk_ids)
        result_df = monitoring.stream_feature_drift(spark, data, out, history_dir=tiny)
    assert_same_rows(result_df, run_sql(tiny, monitoring_sql.STREAM_FEATURE_DRIFT))


def test_monitors_model_version_that_goes_live_after_first_run(spark, data, out):
    traffic = TrafficBuilder()
    traffic.week("1", 0)
    for week_no in (1, 2):
        traffic.week("1", week_no, 8, shift=100)
    for row_slice in (slice(0, 140), slice(140, None)):
        for name, rows in traffic.tables().items():
            (data / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows[row_slice]),
                data / f"{name}.parquet/{row_slice.start}.parquet",
            )
        scores_df = monitoring.stream_feature_drift(spark, data, out / "drift")
        triggers_df = monitoring.stream_retrain_trigger(spark, data, out / "trigger")
    assert collect_by_key(scores_df, "window_no", "score") == {
        0: 12.433856,
        1: 12.433856,
    }
    assert triggers_df.collect() == [("1", 1, 8.0, 2, 2, True)]


def test_late_labels_trigger_retraining(spark, tmp_path, data, out):
    traffic = TrafficBuilder()
    traffic.weeks("1", [0, 8, 8])
    history_dir = write_tables(tmp_path, **traffic.tables())
    deliver(history_dir, data, "prediction_log", 0, 1, 2)

    deliver(history_dir, data, "delayed_labels", 0, 1)
    assert monitoring.stream_retrain_trigger(spark, data, out).collect() == [
        ("1", 1, None, 1, 0, False)
    ]
    deliver(history_dir, data, "delayed_labels", 2)
    assert monitoring.stream_retrain_trigger(spark, data, out).collect() == [
        ("1", 1, 8.0, 2, 2, True)
    ]


def test_upsert_table_reads_only_latest_snapshot_and_later_changes(
    spark, out, monkeypatch
):
    monkeypatch.setattr(runtime, "CHANGES_PER_SNAPSHOT", 2)
    table = runtime.UpsertTable(
        Folder(spark, str(out)), ["key"], "key string, total int"
    )
    for changes in (
        [("a", 1), (None, 1)],
        [("a", 2), ("b", 2)],
        [(None, 3)],
        [("b", None)],
    ):
        table.upsert(frame(spark, "key string, total int", changes))

    assert collect_by_key(table.read(), "key", "total") == {"a": 2, "b": None, None: 3}
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
