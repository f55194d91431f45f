"""Tests against hand-computed results on small tables, covering ties, nulls, NaN and boundary dates."""

import csv
import math
from datetime import datetime
from pathlib import Path

import pytest

from shelfcast.errors import DataQualityError
from shelfcast.operators import evaluation, profiling, service, splits
from shelfcast.plans import evaluation as reports
from shelfcast.plans import exploration, forecasts, monitoring
from shelfcast.settings import DEFAULTS, FOLDS, Settings
from tests.support import collect_by_key, day, frame, latest, write_tables
from tests.traffic import TrafficBuilder

ORIGINS_SCHEMA = "sku_id string, forecast_origin_date date"


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def january_date(day_of_year):
    return day("2020-01-01", day_of_year - 1)


def test_purges_origins_whose_label_window_crosses_split_boundary(spark):
    origins = ["06-23", "06-24", "06-30", "07-01", "09-23", "09-24", "09-30", "10-01"]
    df = frame(
        spark,
        ORIGINS_SCHEMA,
        [("A", day(f"2011-{origin}")) for origin in origins]
        + [("B", day("2011-06-01"))],
    )
    sizes = splits.split_sizes(splits.with_split(df, DEFAULTS.splits, 7))
    assert rows_of(sizes) == [
        ("test", 1, 1, day("2011-10-01"), day("2011-10-01")),
        ("train", 2, 2, day("2011-06-01"), day("2011-06-23")),
        ("validation", 2, 1, day("2011-07-01"), day("2011-09-23")),
    ]


def test_folds_use_expanding_window_with_horizon_gap(spark):
    origins = [
        "2010-09-23",
        "2010-09-24",
        "2010-10-01",
        "2010-12-23",
        "2010-12-24",
        "2010-12-25",
        "2011-01-01",
    ]
    (
        train_start,
        _,
        fold1_val_start,
        fold1_val_end,
        fold2_train_end,
        _,
        fold2_val_start,
    ) = map(day, origins)
    manifest = splits.fold_manifest(
        frame(spark, ORIGINS_SCHEMA, [("A", day(origin)) for origin in origins]),
        FOLDS[:2],
        7,
    )
    assert rows_of(manifest) == [
        ("fold_1", 1, train_start, train_start, 2, fold1_val_start, fold1_val_end),
        (
            "fold_2",
            5,
            train_start,
            fold2_train_end,
            1,
            fold2_val_start,
            fold2_val_start,
        ),
    ]


def test_exploratory_report_returns_profile_and_writes_csv_files(spark, data, out):
    def make_invoice_line(
        invoice,
        sku,
        quantity,
        month,
        day_of_month,
        description="mug",
        price=1.0,
        sheet="one",
    ):
        return (
            invoice,
            sku,
            description,
            quantity,
            datetime(2020, month, day_of_month),
            price,
            "c",
            "UK",
            sheet,
        )

    invoice_lines = [
        *[make_invoice_line("1", "10", 3.0, 1, 25)] * 2,
        make_invoice_line("1", "10", 3.0, 1, 25, sheet="two"),
        make_invoice_line("2", "20", 9.0, 1, 26, price=0.0),
        make_invoice_line("C3", "10", -2.0, 1, 27),
        make_invoice_line("4", "10", 0.0, 1, 27, price=math.nan),
        make_invoice_line("5", "POST", 1.0, 1, 28, description=None),
        make_invoice_line("6", "POST", 1.0, 2, 9, description="postage"),
        make_invoice_line("7", "M", 4.0, 2, 3, description="manual", sheet="two"),
    ]
    profile = exploration.exploratory_report(
        spark, write_tables(data, invoice_lines=invoice_lines), out
    )
    assert rows_of(profile) == [
        ("*", 9, 2, 1, 1, 1, 7, 2, 4, january_date(25), january_date(40)),
        ("one", 7, 1, 1, 1, 1, 5, 2, 3, january_date(25), january_date(40)),
        ("two", 2, 0, 0, 0, 0, 2, 0, 2, january_date(25), january_date(34)),
    ]

    def read_report(name):
        part_files = sorted(Path(latest(spark, out).path, f"{name}.csv").glob("part-*"))
        return [
            ",".join(row)
            for part_file in part_files
            for row in list(csv.reader(part_file.open()))[1:]
        ]

    assert read_report("monthly_units") == ["2020-01,19", "2020-02,5"]
    assert read_report("top_skus") == ["1,10,9", "2,20,9", "3,M,4", "4,POST,2"]
    assert read_report("letter_only_codes") == ["1,POST,2,2,postage", "2,M,1,4,manual"]
    assert [row.split(",")[1] for row in read_report("largest_lines")] == [
        "2",
        "7",
        "1",
        "1",
        "1",
    ]
    columns_with_nulls = [
        row for row in read_report("null_profile") if ",0," not in row
    ]
    assert columns_with_nulls == [f"description,1,{1 / 9}", f"unit_price,1,{1 / 9}"]
    assert read_report("panel_profile") == [
        f"5,2,2020-01-25,2020-01-27,3,5,{1 / 2 + (2 / 3 - 1 / 2) / 2},0,2,2,3"
    ]


def test_target_distribution_by_split(spark):
    targets = [*(("train", units) for units in (0, 0, 1, 5, 14)), ("validation", 0)]
    result = profiling.target_distribution(
        frame(spark, "split_name string, demand_next_7d_units long", targets)
    )
    train, validation = rows_of(result)
    assert train[1:] == pytest.approx((5, 4, 28.4, 7.1, 0.4, 0.6, 0.8, 12))
    assert validation[1:] == (1, 0, 0, None, 1, 1, 1, 0)


def test_segment_errors_in_strict_mode_reject_cutoff_with_no_medium_segment(
    spark, data
):
    sales = [
        ("1", "A", None, 1.0, datetime(year, month, 1))
        for year in (2010, 2011)
        for month in range(1, 13)
    ]
    with pytest.raises(DataQualityError, match="no medium segment"):
        forecasts.baseline_segment_errors(
            spark, write_tables(data, invoice_lines=sales), Settings(strict=True)
        )


def test_segment_metrics_and_error_rankings_use_clipped_valid_predictions_from_last_fold(
    spark,
):
    valid = [
        ("A", 1, 0.0, -4.0),
        ("A", 2, 5.0, 8.0),
        ("B", 1, 6.0, 3.0),
        ("B", 2, 10.0, 11.0),
        ("C", 1, 11.0, 7.0),
    ]
    invalid = [("D", 1, -1.0, 1.0), ("D", 2, 1.0, math.nan), ("D", 3, None, 1.0)]
    rows = [
        (1, "fold_2", sku, january_date(n), actual, predicted)
        for sku, n, actual, predicted in valid + invalid
    ]
    scores = frame(
        spark,
        "backtest_scores",
        [*rows, (1, "fold_1", "A", january_date(1), 0.0, 99.0)],
    )
    segments = evaluation.segment_metrics(
        scores, frame(spark, "trial_no long, high_cutoff int", [(1, 10)])
    )
    assert collect_by_key(
        segments.filter("fold = 'fold_2'"),
        "segment",
        "row_count",
        "mae",
        "wape",
        "bias",
    ) == {
        "zero": (1, 0, 0, 0),
        "low_1_5": (1, 3, 60, 3),
        "medium_6_to_p95": (2, 2, 25, -1),
        "high_above_p95": (1, 4, 400 / 11, -4),
    }
    errors = evaluation.last_fold_errors(scores)
    ranked_rows = rows_of(
        evaluation.worst_predictions(errors, 3), "rank_no", "sku_id", "absolute_error"
    )
    assert ranked_rows == [(1, "C", 4), (2, "A", 3), (3, "B", 3)]
    ranked_rows = rows_of(
        evaluation.worst_skus(errors),
        "rank_no",
        "sku_id",
        "row_count",
        "total_absolute_error",
    )
    assert ranked_rows == [(1, "B", 2, 4), (2, "C", 1, 4), (3, "A", 2, 3)]


def test_prediction_parity_compares_reruns_at_each_tolerance(spark):
    original = {
        "same": 1.0,
        "serving": 1.0,
        "export": 100.0,
        "replay": 1.0,
        "nan": math.nan,
        "lost": 1.0,
    }
    rerun = {
        "same": 1.0000005,
        "serving": 1.000005,
        "export": 100.0005,
        "replay": 1.5,
        "nan": math.nan,
        "new": 1.0,
    }
    runs = enumerate((original, rerun))
    rows = [
        (n, "f", sku, january_date(1), 0.0, prediction)
        for n, run in runs
        for sku, prediction in run.items()
    ]
    trials = frame(spark, "trial_no long, rerun_of long", [(0, None), (1, 0)])
    assert rows_of(
        evaluation.prediction_parity(frame(spark, "backtest_scores", rows * 2), trials)
    ) == [(1, "f", 5, 1, 1, 4, 3, 2, 0.5)]


def test_selects_best_trial_per_family_and_final_candidate(spark, data):
    errors = {1: [10], 2: [4], 3: [4], 4: [10, 20], 5: [6, 12], 6: [9, 12]}
    families = ["baseline", "forest", "forest", "baseline", "boosted", "boosted"]
    trials = [
        (n, 1 + n // 4, f"t{9 - n}", family, "{}", 4 if n > 3 else 1)
        for n, family in enumerate(families, 1)
    ]
    scores = [
        (n, f"fold_{k}", "A", january_date(1), 50.0, 50.0 + err)
        for n in errors
        for k, err in enumerate(errors[n])
    ]
    write_tables(data, backtest_trials=trials, backtest_scores=scores)
    assert collect_by_key(
        reports.best_per_family(spark, data), "trial_no", "trial_count"
    ) == {1: 1, 2: 2, 4: 1, 5: 2}
    columns = ("mae", "mae_std", "improvement_vs_baseline_pct", "decision")
    assert collect_by_key(
        reports.experiment_comparison(spark, data), "trial_no", *columns
    ) == {
        1: (10, None, 0, "historical_record"),
        2: (4, None, 60, "historical_record"),
        4: (15, 5, 0, "reference_or_rejected"),
        5: (9, 3, 40, "final_candidate"),
        6: (10.5, 1.5, 30, "reference_or_rejected"),
    }
    write_tables(
        data, backtest_trials=[*trials, (7, 3, "not scored yet", "boosted", "{}", 4)]
    )
    decisions = collect_by_key(
        reports.experiment_comparison(spark, data), "trial_no", "decision"
    )
    assert set(decisions.values()) == {"historical_record"}


def test_service_counters_and_latency_buckets(spark):
    base_event = {
        "event_name": "http_request",
        "http_method": "POST",
        "route": "/predict",
        "status_code": 200,
    }
    events = [
        base_event | {"latency_ms": 5.0, "model_version": "1", "record_count": 2}
    ] * 19 + [
        base_event
        | {
            "status_code": 500,
            "latency_ms": 5000.1,
            "model_version": "1",
            "record_count": 7,
        },
        base_event | {"latency_ms": math.nan, "model_version": "2"},
        base_event | {"status_code": None, "latency_ms": 1.0},
        base_event | {"route": "/metrics", "latency_ms": 1.0},
        {"event_name": "prediction_failed"},
    ]
    log = frame(spark, "service_log", events)
    assert rows_of(
        service.request_counters(log),
        "counter_name",
        "status_code",
        "model_version",
        "total",
    ) == [
        ("observation_write_failures", None, None, 0),
        ("predicted_rows", None, "1", 38),
        ("predicted_rows", None, "2", 0),
        ("prediction_failures", None, None, 1),
        ("requests", 200, None, 20),
        ("requests", 500, None, 1),
    ]
    buckets = collect_by_key(
        service.latency_histogram(log), "upper_ms", "cumulative_count", "is_p95_bucket"
    )
    assert [buckets[bound] for bound in (1, 5, 5000, None)] == [
        (0, False),
        (19, True),
        (19, False),
        (20, False),
    ]


def test_live_errors_by_segment_and_sku(spark, data):
    traffic, receipts = TrafficBuilder(), []
    for request_id, actual in (("r1", 0.0), ("r2", 21.0)):
        traffic.line(request_id, log_name="reference")
        traffic.label(request_id, 500, actual)
    live_requests = (
        ("a", 0, 19.0, "X"),
        ("b", 167, 20.0, "Y"),
        ("c", 168, 9.0, "X"),
        ("d", 1, 0.0, None),
    )
    for request_id, hours, actual, sku in live_requests:
        traffic.line(request_id, hours, prediction=10.0)
        traffic.label(request_id, 500, actual)
        receipts.append(
            {"request_id": request_id, "row_keys": [(sku, january_date(1))]}
        )
    write_tables(data, **traffic.tables(), client_receipts=receipts)
    assert rows_of(
        monitoring.live_segment_errors(spark, data),
        "window_no",
        "high_cutoff",
        "segment",
        "bias",
    ) == [
        (0, 19, "high_above_p95", -10),
        (0, 19, "medium_6_to_p95", -9),
        (0, 19, "zero", 10),
        (1, 19, "medium_6_to_p95", 1),
    ]
    assert rows_of(monitoring.worst_live_skus(spark, data)) == [
        ("1", 1, "X", 2, 10),
        ("1", 2, "Y", 1, 10),
    ]


def test_numeric_categories_preserve_json_formatting(spark, data):
    traffic = TrafficBuilder()
    literals = [
        "12345678.5",
        "0.0001",
        "-10000000.0",
        "1e-05",
        "1.5e+16",
        "2.5",
        "7",
        '"1E5"',
    ]
    for index, literal in enumerate(literals):
        traffic.line(
            str(index), features=f'{{"code": {literal}}}', log_name="reference"
        )
    shares = monitoring.categorical_reference_shares(
        spark, write_tables(data, prediction_log=traffic.log)
    )
    assert collect_by_key(shares, "category_json", "row_share") == dict.fromkeys(
        literals, 1 / 8
    )
