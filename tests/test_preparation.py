import gzip
import math
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfcast.errors import DataQualityError, StaleInputError
from shelfcast.operators import cleaning, features, panel, profiling
from shelfcast.plans import exploration, exploration_sql, preparation, preparation_sql
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Folder
from shelfcast.sources.split_store import SplitStore
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    frame,
    latest,
    run_sql,
    write_tables,
)

TWO_DAY_HORIZON_SETTINGS = Settings(horizon_days=2)


def line(invoice, sku, quantity, january_day):
    timestamp = january_day and datetime(2020, 1, january_day, 23, 30)
    return {
        "invoice_id": invoice,
        "sku_id": sku,
        "quantity": quantity,
        "invoice_datetime": timestamp,
        "source_sheet": "s",
    }


LINES = [
    ("sale", line("1", "10.0", 2.0, 1)),
    ("sale", line("1", "10.0", 2.0, 1)),
    ("cancelled", line(" c2", "10", 9.0, 2)),
    ("not_positive", line("3", "10", -1.0, 2)),
    ("sale", line("", " 10", 5.0, 3)),
    ("sale", line("5", "x1", 7.0, 5)),
    ("non_product", line("6", "post", 1.0, 9)),
    ("invalid", line("C7", "10", 1.5, 20)),
    ("invalid", line("8", " ", 1.0, 20)),
    ("invalid", line(None, "10", math.nan, None)),
]


@pytest.fixture
def shop(data):
    return write_tables(data, invoice_lines=[record for _, record in LINES])


def test_classifies_every_line_and_quarantines_invalid_lines(spark, shop, out):
    cleaned_df = preparation.clean_invoice_lines(spark, shop, out)

    assert [row.fate for row in cleaned_df.collect()] == [status for status, _ in LINES]
    assert_same_rows(
        cleaning.clean_lines(cleaned_df.drop("fate")).select(*cleaned_df.columns),
        cleaned_df,
    )
    expected_counts = {
        "invoice_id": 1,
        "sku_id": 1,
        "quantity": 2,
        "invoice_datetime": 1,
    }
    assert latest(spark, out).read_document("invalid_values") == expected_counts
    assert latest(spark, out).read_table("quarantine").count() == 3
    with pytest.raises(DataQualityError):
        preparation.clean_invoice_lines(spark, shop, out, Settings(strict=True))


def test_panel_is_densified_labelled_and_exported(spark, shop, out):
    labelled_df = preparation.prepare_demand_panel(
        spark, shop, out, TWO_DAY_HORIZON_SETTINGS, export_csv=True
    )
    output_folder = latest(spark, out)

    assert [tuple(row)[2:] for row in labelled_df.collect()] == [(4, 5), (0, 5), (5, 0)]
    parts = sorted(Path(output_folder.path, "daily_panel.csv.gz").glob("part-*"))
    exported = [
        text
        for part in parts
        for text in gzip.decompress(part.read_bytes()).decode().splitlines()[1:]
    ]
    assert exported == [
        *(f"10,2020-01-0{n},{units}" for n, units in enumerate([4, 0, 5, 0, 0], 1)),
        "x1,2020-01-05,7",
    ]
    summary = output_folder.read_document("preparation_summary")
    assert (
        summary["daily_rows"],
        summary["labelled_rows"],
        summary["labelled_skus"],
    ) == (6, 3, 1)


def test_rejects_insufficient_data(spark, shop, data):
    with pytest.raises(DataQualityError, match="horizon"):
        preparation.prepare_demand_panel(spark, shop)
    with pytest.raises(DataQualityError, match="no rows fall in the splits"):
        preparation.get_or_create_splits(spark, shop, TWO_DAY_HORIZON_SETTINGS, None)
    with pytest.raises(DataQualityError, match="fold_1"):
        preparation.fold_manifest(spark, shop)
    write_tables(
        data, invoice_lines=[record for status, record in LINES if status != "sale"]
    )
    with pytest.raises(DataQualityError, match="no sale"):
        preparation.prepare_demand_panel(spark, shop)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (preparation.preparation_summary, preparation_sql.PREPARATION_SUMMARY),
        (
            exploration.quantity_and_target_quantiles,
            exploration_sql.QUANTITY_AND_TARGET_QUANTILES,
        ),
        (exploration.panel_profile, exploration_sql.PANEL_PROFILE),
        (exploration.zero_share_histogram, exploration_sql.ZERO_SHARE_HISTOGRAM),
    ],
    ids=["summary", "quantiles", "profile", "histogram"],
)
def test_reports_match_sql_on_empty_input(spark, data, job, sql):
    write_tables(data, invoice_lines=[])
    assert_same_rows(job(spark, data), run_sql(data, sql))


def test_features_do_not_leak_future_sales(spark):
    def build_features_until_cutoff(future_units):
        sales = [
            ("A", day("2020-01-01", n), n + 1 if n <= 40 else future_units)
            for n in range(0, 60, 2)
        ]
        daily_df = frame(spark, preparation.DAILY_PANEL, sales)
        training_df = features.training_rows(
            panel.densify(daily_df), DEFAULTS.features, 7
        )
        return training_df.filter(
            col("forecast_origin_date") <= day("2020-01-01", 40)
        ).drop("demand_next_7d_units")

    assert build_features_until_cutoff(1).count() == 13
    assert_same_rows(
        build_features_until_cutoff(1), build_features_until_cutoff(999_999)
    )


def test_zero_shares_on_a_bin_edge_fall_in_the_lower_bin(spark):
    coverage_df = frame(
        spark,
        "coverage bigint, zero_days bigint",
        [(10, 0), (10, 1), (10, 3), (100, 31), (10, 10)],
    )
    counts = collect_by_key(
        profiling.zero_share_histogram(coverage_df), "bin_no", "sku_count"
    )
    assert counts == dict.fromkeys(range(10), 0) | {0: 2, 2: 1, 3: 1, 9: 1}


def test_monthly_sketches_stay_within_error_bounds(spark, small):
    sql = f"""SELECT strftime(invoice_datetime, '%Y-%m') AS month, list(quantity) AS quantities,
        count(DISTINCT sku_id) AS skus FROM ({exploration_sql.POSITIVE_LINES}) GROUP BY ALL"""
    exact = {row["month"]: row for row in run_sql(small, sql).to_pylist()}
    estimates = exploration.approx_quantity_quantiles(spark, small).collect()

    assert {row.sale_month for row in estimates} == set(exact)
    for row in estimates:
        values = np.array(exact[row.sale_month]["quantities"])
        assert (row.line_count, row.max_quantity) == (len(values), values.max())
        assert row.sku_count == pytest.approx(
            exact[row.sale_month]["skus"], rel=0.05, abs=2
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                np.mean(values < estimate) - 0.001
                <= quantile
                <= np.mean(values <= estimate) + 0.001
            )


def test_capped_samples_are_distinct_training_rows(spark, tiny):
    sql = f"""SELECT fold, sku_id, forecast_origin_date, demand_next_7d_units
        FROM ({preparation_sql.FOLD_ROWS}) WHERE NOT validates"""
    training_rows = {tuple(row.values()) for row in run_sql(tiny, sql).to_pylist()}
    sample = preparation.capped_training_sample(spark, tiny).collect()

    assert len(set(sample)) == len(sample)
    assert {
        (row.fold, *row[2:]) for row in sample if row.row_cap == 150_000
    } == training_rows
    capped_rows = [(row.fold, *row[2:]) for row in sample if row.row_cap == 1_000]
    assert len(capped_rows) == 4_000 and set(capped_rows) < training_rows


@pytest.fixture(scope="module")
def prepared(spark, tiny, tmp_path_factory):
    """Return the output directory of a preparation run that was interrupted while writing splits, then rerun."""
    output_dir = tmp_path_factory.mktemp("prepared")

    def write_partial_then_interrupt(output_folder, df, *_):
        output_folder.write_table("splits", df.limit(5), partition_by=["split_name"])
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SplitStore, "write", write_partial_then_interrupt)
        preparation.data_preparation_run(spark, tiny, output_dir)
    preparation.data_preparation_run(spark, tiny, output_dir)
    return output_dir


def test_interrupted_preparation_resumes_without_rerunning_completed_stages(
    spark, tiny, prepared
):
    result_df = preparation.data_preparation_run(spark, tiny, prepared)

    assert_same_rows(result_df, run_sql(tiny, preparation_sql.DATA_PREPARATION_RUN))
    attempts = {
        stage: len(list((prepared / stage).iterdir()))
        for stage in ("panels", "validation", "splits")
    }
    assert attempts == {"panels": 1, "validation": 1, "splits": 2}


def test_stored_panels_are_sorted_by_sku_and_date(spark, prepared):
    parts = sorted(
        Path(latest(spark, prepared / "panels").path, "labelled_panel").glob("part-*")
    )
    keys = [
        (row["sku_id"], row["forecast_origin_date"])
        for part in parts
        for row in pq.read_table(part).to_pylist()
    ]
    assert keys == sorted(keys)


def test_rejects_labels_or_settings_changed_after_validation(
    spark, tiny, prepared, out
):
    labelled_df = latest(spark, prepared / "panels").read_table("labelled_panel")
    validation_folder = latest(spark, prepared / "validation")
    output_folder = Folder(spark, str(out))
    changed_settings = replace(
        DEFAULTS, features=replace(DEFAULTS.features, warmup_days=30)
    )

    with pytest.raises(StaleInputError, match="history_targets"):
        preparation.write_validated_splits(
            output_folder, labelled_df.offset(1), validation_folder, DEFAULTS, {}
        )
    with pytest.raises(StaleInputError, match="settings"):
        preparation.write_validated_splits(
            output_folder, labelled_df, validation_folder, changed_settings, {}
        )
    with pytest.raises(StaleInputError, match="settings"):
        preparation.get_or_create_splits(spark, tiny, changed_settings, prepared)


def test_split_load_prunes_partitions_and_validates_against_manifest(
    spark, tiny, prepared
):
    store = preparation.get_or_create_splits(spark, tiny, DEFAULTS, prepared)
    assert all("split_name=train" in path for path in store.load("train").inputFiles())
    store.manifest["splits"]["train"]["row_count"] += 1
    with pytest.raises(DataQualityError, match="manifest"):
        store.load("train")
