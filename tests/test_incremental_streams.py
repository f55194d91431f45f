"""Micro-batch cost scales with batch size, and retractions fully reverse earlier updates."""

import pyarrow.parquet as pq
import pytest

from shelfcast.errors import StaleInputError
from shelfcast.settings import Settings, StreamSettings
from shelfcast.streaming import monitoring, monitoring_sql
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_by_key,
    latest,
    run_sql,
    work_of,
)
from tests.traffic import TrafficBuilder


class IncrementalTrafficWriter(TrafficBuilder):
    """Traffic builder that writes each batch of new rows to a separate Parquet file per table."""

    def __init__(self, data):
        super().__init__()
        self.data, self.delivered = data, dict.fromkeys(self.tables(), 0)

    def deliver(self):
        for name, rows in self.tables().items():
            table_dir = self.data / f"{name}.parquet"
            offset = self.delivered[name]
            if rows[offset:]:
                table_dir.mkdir(parents=True, exist_ok=True)
                pq.write_table(
                    make_arrow_table(name, rows[offset:]),
                    table_dir / f"{offset}.parquet",
                )
            self.delivered[name] = len(rows)


def test_duplicate_with_lower_line_number_retracts_previous_counts(spark, data, out):
    traffic = IncrementalTrafficWriter(data)
    traffic.weeks("1", [0, None, None])
    traffic.line("lone", hours=900, features={"lag": 500})
    traffic.deliver()
    assert set(
        collect_by_key(
            monitoring.stream_feature_drift(spark, data, out), "window_no", "score"
        )
    ) == {0, 1, 4}

    traffic.line("lone", hours=200, features={"lag": 0}, line_no=-1)
    traffic.line("1-2-5", hours=400, features={"lag": 500})
    traffic.deliver()
    scores_df = monitoring.stream_feature_drift(spark, data, out)
    assert_same_rows(scores_df, run_sql(data, monitoring_sql.STREAM_FEATURE_DRIFT))
    deltas_df = (
        latest(spark, out / "ledger")
        .read_table("drift/deltas")
        .filter("feature_name IS NULL")
    )
    assert collect_by_key(deltas_df, "window_no", "count") == {0: 1, 4: -1}

    traffic.line("earliest", hours=100)
    traffic.line("1-0-3", features={"lag": "three"}, log_name="reference", line_no=-2)
    traffic.deliver()
    scores_df = monitoring.stream_feature_drift(spark, data, out)
    assert_same_rows(scores_df, run_sql(data, monitoring_sql.STREAM_FEATURE_DRIFT))
    with pytest.raises(StaleInputError):
        monitoring.stream_feature_drift(spark, data, out, Settings(horizon_days=14))


def test_extreme_error_is_retracted_exactly_and_earlier_event_shifts_windows(
    spark, data, out
):
    traffic = IncrementalTrafficWriter(data)
    traffic.weeks("1", [0.1, 8.3, 8.3])
    traffic.line("vast", hours=400, prediction=1e300)
    traffic.label("vast", 900)
    traffic.deliver()
    assert monitoring.stream_retrain_trigger(spark, data, out).first().last_mae > 1e290

    traffic.line("vast", hours=800, model_version="unreferenced", line_no=-1)
    traffic.deliver()
    assert monitoring.stream_retrain_trigger(spark, data, out).collect() == [
        ("1", 1, 8.3, 2, 2, True)
    ]
    assert latest(spark, out / "triggers").read_table("unreferenced").collect() == [
        ("unreferenced", 1)
    ]

    traffic.line("earliest", hours=90)
    traffic.deliver()
    triggers_df = monitoring.stream_retrain_trigger(spark, data, out)
    assert_same_rows(triggers_df, run_sql(data, monitoring_sql.STREAM_RETRAIN_TRIGGER))


def test_late_label_has_constant_shuffle_and_limited_scan_as_history_grows(
    spark, tmp_path
):
    def measure_late_label_update(per_day):
        traffic = IncrementalTrafficWriter(tmp_path / f"data {per_day}")
        out = tmp_path / f"out-{per_day}"
        traffic.weeks("1", [0, 8, 8], per_day=per_day)
        traffic.line("late", hours=400)
        traffic.deliver()
        monitoring.stream_retrain_trigger(
            spark, traffic.data, out, Settings(streams=StreamSettings(buckets=32))
        )
        traffic.label("late", 900, actual=7 * per_day + 9.0)
        traffic.deliver()
        with work_of(spark) as metrics:
            assert (
                monitoring.stream_retrain_trigger(spark, traffic.data, out)
                .first()
                .last_mae
                == 9
            )
        return metrics

    small_run = measure_late_label_update(200)
    large_run = measure_late_label_update(2000)
    assert (
        large_run.shuffled_rows <= small_run.shuffled_rows + 10 < 100
        and large_run.read_rows < 42_000 / 4
    )
