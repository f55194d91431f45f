"""The traffic audit handles larger logs by adding tasks rather than increasing task size."""

from shelfcast import session
from shelfcast.plans import logs
from shelfcast.sources.tables import read_table
from tests.support import assert_same_rows


def test_audit_scales_partitions_with_log_size_without_changing_results(
    spark, tiny, monkeypatch
):
    expected_df = logs.audit_traffic_against_sales(spark, tiny)
    materialized_dfs = []
    materialize = logs.stored
    monkeypatch.setattr(
        session,
        "SMALL_TASK_ROWS",
        read_table(spark, tiny, "prediction_log").count() // 20,
    )
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 4096)
    monkeypatch.setattr(
        logs,
        "stored",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    with session.default_options(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        actual_df = logs.audit_traffic_against_sales(spark, tiny)

    assert_same_rows(actual_df, expected_df)
    assert len(materialized_dfs[0].inputFiles()) > 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
