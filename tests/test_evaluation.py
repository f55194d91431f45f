import math
from datetime import timedelta

import numpy as np
import pytest

from shelfcast.errors import DataQualityError, ModelError
from shelfcast.plans import evaluation, evaluation_sql, service, service_sql
from shelfcast.settings import DEFAULTS, Settings
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    frame,
    latest,
    run_sql,
    write_tables,
)

# Fold errors by trial number; trial 1 is the baseline.
FOLD_ERRORS = {
    1: [20, 21, 22, 23],
    2: [15, 16, 17, 24],
    3: [15, 16, 22, 24],
    4: [1, 1, 1],
    5: [1, 1, 1, math.nan],
    6: [18, 18, 18, 18],
    7: [19, 19, 19, 19],
    8: [],
}


def make_request_log_row(line_no, **overrides):
    defaults = {
        "event_name": "http_request",
        "route": "/predict",
        "status_code": 200,
        "latency_ms": 10.0,
    }
    return {
        "line_no": line_no,
        "logged_at": DEFAULTS.run_time,
        "instance_id": "a",
        **defaults,
        **overrides,
    }


def benchmark(test_id, version, hours_ago=0, **overrides):
    workload = {
        "test_kind": "benchmark",
        "is_warmup": False,
        "record_count": 32,
        "concurrency": 4,
    }
    finished_at = DEFAULTS.run_time - timedelta(hours=hours_ago)
    run = {"load_test_id": test_id, "model_version": version, "logged_at": finished_at}
    return [
        make_request_log_row(100 * test_id + n, **workload | run | overrides)
        for n in range(30)
    ]


@pytest.fixture
def backtests(data):
    shared = {
        "experiment": 1,
        "model_family": "boosted",
        "params_json": "{}",
        "baseline_no": 1,
        "high_cutoff": 50,
    }
    valid = {"feature_order": ["a", "b"], "test_set_used": False}
    trials = [
        {
            "trial_no": n,
            "trial_id": f"t{n}",
            "rerun_of": 4 if n > 4 else None,
            **shared,
            **valid,
        }
        for n in FOLD_ERRORS
    ]
    scores = [
        (trial, f"fold_{fold}", "A", day("2020-01-01", fold), 100.0, 100.0 + error)
        for trial, errors in FOLD_ERRORS.items()
        for fold, error in enumerate(errors, 1)
    ]
    return write_tables(data, backtest_trials=trials, backtest_scores=scores)


def test_quality_gate_requires_three_strict_wins_on_complete_valid_folds(
    spark, backtests, out
):
    gate_df = evaluation.candidate_quality_gate(spark, backtests, out, trial_no=2)
    assert collect_by_key(
        gate_df, "trial_no", "folds_won", "scores_valid", "complete_folds", "passed"
    ) == {
        2: (3, True, True, True),
        3: (2, True, True, False),
        4: (3, True, False, False),
        5: (3, False, False, False),
        6: (4, True, True, True),
        7: (4, True, True, True),
        8: (0, True, False, False),
    }
    digests = latest(spark, out).read_document("evidence")["digests"]
    assert set(digests) == {"backtest_scores", "backtest_trials", "policy"}
    with pytest.raises(ModelError):
        evaluation.candidate_quality_gate(spark, backtests, out, trial_no=3)
    with pytest.raises(DataQualityError):
        evaluation.fold_metrics(spark, backtests, Settings(strict=True))


def test_promotion_requires_both_gates_and_no_regression_against_ready_champion(
    spark, backtests
):
    cases = {
        "champion": (2, None, "already_production"),
        "tie": (6, "champion", "eligible"),
        "first": (7, None, "eligible"),
        "worse": (7, "champion", "worse_than_champion"),
        "unsteady": (3, "champion", "quality_gate_failed"),
        "slowed down": (6, "champion", "serving_gate_failed"),
        "stale": (6, "champion", "serving_gate_failed"),
        "no fallback": (6, "stale", "fallback_not_ready"),
    }
    registry = [
        {
            "model_version": name,
            "trial_no": trial,
            "champion_version": champion,
            "stage": "production" * (trial == 2),
        }
        for name, (trial, champion, _) in cases.items()
    ]
    log = [
        line
        for n, name in enumerate(cases)
        for line in benchmark(n, name, 25 if name == "stale" else 24)
    ]
    write_tables(
        backtests,
        model_bundles=registry,
        service_log=log + benchmark(99, "slowed down", latency_ms=600.0),
    )

    decisions = collect_by_key(
        evaluation.promotion_review(spark, backtests), "model_version", "decision"
    )
    assert decisions == {name: decision for name, (*_, decision) in cases.items()}


@pytest.mark.parametrize(
    "name",
    ["trial_leaderboard", "fold_wins", "prediction_parity", "backtest_reproducibility"],
)
def test_matches_reference_sql_with_ties_and_missing_folds(spark, backtests, name):
    expected = run_sql(backtests, getattr(evaluation_sql, name.upper()))
    assert_same_rows(getattr(evaluation, name)(spark, backtests), expected)


def test_health_alerts_count_only_events_since_last_startup(spark, data):
    events_by_instance = {
        "restarted": [
            {"status_code": 500},
            {"event_name": "model_loaded"},
            {"latency_ms": 5.7},
            {"latency_ms": 1.1},
        ],
        "on the bound": [
            {"event_name": "model_loaded"},
            *[{"latency_ms": 250.0}] * 19,
            {"latency_ms": 9e9},
        ],
        "sick": [
            {"status_code": 503, "latency_ms": 5001.0},
            {"event_name": "observation_write_failed"},
        ],
        "idle": [
            {"event_name": "model_loaded"},
            {"event_name": "deployment_load_failed"},
            {"route": "/metrics"},
        ],
    }
    log = [
        event | {"instance_id": instance}
        for instance, events in events_by_instance.items()
        for event in events
    ]
    write_tables(
        data,
        service_log=[
            make_request_log_row(line_no, **event) for line_no, event in enumerate(log)
        ],
    )
    all_alerts = [
        "model_not_ready",
        "http_5xx_rate",
        "observation_write_failed",
        "http_p95_latency",
    ]

    health_df = service.service_health_alerts(spark, data)
    assert collect_by_key(
        health_df, "instance_id", "error_rate", "p95_bound_ms", "alerts"
    ) == {
        "restarted": (0, "10", []),
        "on the bound": (0, "250", []),
        "sick": (1, "above_last_finite_bucket", all_alerts),
        "idle": (0, None, ["model_not_ready"]),
    }


def test_load_test_without_successes_or_duration_fails_slo_checks(spark, data, out):
    fields = {
        "test_kind": "slo",
        "is_warmup": False,
        "load_test_id": 1,
        "latency_ms": 0.0,
    }
    write_tables(
        data,
        service_log=[
            make_request_log_row(1, status_code=None, **fields),
            make_request_log_row(2, status_code=500, **fields),
        ],
    )
    result = service.load_test_slo(spark, data, out)

    assert result.first().failed_checks == [
        "p50",
        "p95",
        "throughput",
        "errors",
        "single_record_workload",
    ]
    assert_same_rows(result, run_sql(data, service_sql.LOAD_TEST_SLO))
    assert latest(spark, out).read_table("load_tests").first().statuses == {
        "500": 1,
        "none": 1,
    }


def test_approx_latency_quantiles_are_within_rank_error_bound(spark, small):
    sql = f"""SELECT model_version, list(latency_ms) AS latencies FROM ({service_sql.REQUESTS})
        WHERE route = '/predict' AND status_code = 200 AND model_version IS NOT NULL AND isfinite(latency_ms)
          AND is_warmup IS NOT TRUE GROUP BY ALL"""
    latencies_by_version = {
        row["model_version"]: np.array(row["latencies"])
        for row in run_sql(small, sql).to_pylist()
    }
    estimates = service.approx_latency_quantiles(spark, small).collect()

    assert {row.model_version for row in estimates} == set(latencies_by_version)
    for row in estimates:
        values = latencies_by_version[row.model_version]
        assert (row.request_count, row.max_ms) == (len(values), values.max())
        for level, estimate in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            assert (
                np.mean(values < estimate) - 0.001
                <= level
                <= np.mean(values <= estimate) + 0.001
            )


def test_load_test_metrics_match_hand_computed_values(spark, data):
    load_test_fields = {
        "load_test_id": 1,
        "test_kind": "slo",
        "is_warmup": False,
        "record_count": 1,
    }
    timings = [
        (10, 10, 200),
        (30, 20, 200),
        (60, 30, 200),
        (160, 100, 200),
        (500, 300, 500),
    ]
    log = [
        make_request_log_row(
            end,
            logged_at=DEFAULTS.run_time + timedelta(milliseconds=end),
            latency_ms=latency,
            status_code=status,
        )
        | load_test_fields
        for end, latency, status in timings
    ]
    warmup_row = (
        make_request_log_row(0, latency_ms=9000.0)
        | load_test_fields
        | {"is_warmup": True}
    )
    (result,) = service.load_test_slo(
        spark, write_tables(data, service_log=[warmup_row, *log])
    ).collect()

    metrics = [
        result[name]
        for name in (
            "p50_ms",
            "p95_ms",
            "mean_ms",
            "all_p95_ms",
            "throughput_rps",
            "error_pct",
        )
    ]
    assert metrics == pytest.approx(
        [25, 89.5, 40, 260, 8, 20]
    ) and result.failed_checks == ["throughput", "errors"]


def test_reproducibility_flags_each_mismatch_type_separately(spark, data):
    original = [("A", 0, 3.0), ("A", 2, 3.0)]
    runs = {
        1: original,
        2: [(sku, origin, prediction + 1e-10) for sku, origin, prediction in original],
        3: original,
        4: [*original, ("B", 1, 3.0)],
        5: [("A", 0, 3.0), ("A", 3, 3.0)],
        6: [("A", 0, 3.0), ("A", 2, 3.001)],
    }
    trials = [
        {"trial_no": n, "rerun_of": 1 if n > 1 else None, "params_json": str(n == 3)}
        for n in runs
    ]
    scores = [
        (n, "fold_1", sku, day("2020-01-01", offset), 100.0, pred)
        for n in runs
        for sku, offset, pred in runs[n]
    ]
    write_tables(data, backtest_trials=trials, backtest_scores=scores)
    flags = ("same_params", "same_rows", "same_bounds", "same_metrics", "reproduced")
    assert collect_by_key(
        evaluation.backtest_reproducibility(spark, data), "trial_no", *flags
    ) == {
        2: (True, True, True, True, True),
        3: (False, True, True, True, False),
        4: (True, False, True, True, False),
        5: (True, True, False, True, False),
        6: (True, True, True, False, False),
    }
