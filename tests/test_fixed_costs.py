"""Metrics observed during a write need no extra Spark job, and filters are applied before shuffles."""

from shelfcast.operators import fingerprint, lookup, measured
from shelfcast.plans import monitoring, monitoring_sql
from shelfcast.sources.tables import read_table
from tests.support import assert_same_rows, latest, run_sql, work_of


def test_drift_check_runs_at_most_30_jobs_and_records_input_digests(spark, small, out):
    with work_of(spark) as metrics:
        monitoring.drift_check(spark, small, out)
    assert metrics.jobs <= 30
    inputs = {
        name: read_table(spark, small, name)
        for name in ("prediction_log", "delayed_labels")
    }
    assert latest(spark, out / "report").read_document("evidence")[
        "digests"
    ] == fingerprint.digests(inputs)


def test_drift_check_matches_reference_sql_when_aggregates_exceed_single_task_limit(
    spark, tiny, monkeypatch
):
    monkeypatch.setattr(measured, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        monitoring.drift_check(spark, tiny), run_sql(tiny, monitoring_sql.DRIFT_CHECK)
    )


def test_lookup_is_materialised_and_sized_in_one_job(spark):
    with work_of(spark) as metrics:
        nonempty, empty = (
            lookup.Lookup(spark.range(10).filter(f"id < {row_count}"), ["id"])
            for row_count in (10, 0)
        )
    assert (
        metrics.jobs,
        nonempty.measured.size_bytes,
        nonempty.is_empty,
        empty.is_empty,
    ) == (2, 80, False, True)
