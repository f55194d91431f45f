"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from shelfcast.jobs import JOBS
from shelfcast.plans import monitoring
from shelfcast.settings import DEFAULTS
from shelfcast.sources import workbooks
from shelfcast.sources.tables import read_table
from tests.support import get_executed_plan


def test_backtest_scans_four_columns_once_and_avoids_shuffling_dense_rows(spark, tiny):
    plan = get_executed_plan(JOBS["baseline_backtest"](spark, tiny))
    post_densify_plan = plan[
        plan.index("Window") : plan.index("Generate explode(sequence")
    ]

    assert re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan)) == [
        "invoice_id,sku_id,quantity,invoice_datetime"
    ]
    assert (
        "Exchange" not in post_densify_plan and post_densify_plan.count("Window [") == 1
    )
    assert "Join" not in plan and "Python" not in plan


def test_log_lines_are_parsed_once_and_partially_aggregated_before_shuffle(spark, tiny):
    plan = get_executed_plan(JOBS["attach_row_keys"](spark, tiny))
    assert plan.count("from_json") == 1 and "partial_min_by" in plan


def test_monitoring_reads_use_column_and_partition_pruning(spark, tiny):
    observations_df = monitoring.ValidatedTraffic.read(
        spark, tiny, DEFAULTS
    ).observations
    plan = get_executed_plan(
        observations_df.filter("log_name = 'reference'").select("model_version")
    )
    assert (
        "PartitionFilters: [isnotnull(log_name" in plan
        and "ReadSchema: struct<model_version:string>" in plan
    )


def test_workbook_audit_emits_one_row_per_archive(spark, tiny):
    archives_df = read_table(spark, tiny, "workbook_archives")
    assert (
        workbooks.unpack_archives(
            archives_df, DEFAULTS.workbook_name, with_lines=False
        ).count()
        == archives_df.count()
    )


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("worst_predictions", r"WindowGroupLimit.*Partial"),
        ("quantity_outliers", "TakeOrderedAndProject"),
        ("latency_histogram", r"PushedFilters: \[\w"),
    ],
)
def test_filters_and_limits_are_pushed_down(spark, tiny, name, operator):
    assert re.search(operator, get_executed_plan(JOBS[name](spark, tiny)))
