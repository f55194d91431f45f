"""Counters, latency and health metrics for the scoring service, derived from its structured log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from shelfcast.functions.instants import micros_between
from shelfcast.functions.logic import all_matches, holds
from shelfcast.functions.numbers import is_finite_non_negative, is_finite
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranking import approximate_quantiles, exact_quantiles
from shelfcast.settings import LATENCY_BUCKETS_MS, GatePolicy, ServiceObjectives

LOAD_TEST_ID = "load_test_id"
INSTANCE = "instance_id"
LATENCY_LEVELS = {"p50_ms": 0.5, "p95_ms": 0.95}

# Maps each failure counter to the log event it counts.
FAILURE_COUNTERS = {
    "prediction_failures": "prediction_failed",
    "observation_write_failures": "observation_write_failed",
}


def _is_event(*names: str) -> Column:
    return col("event_name").isin(*names)


def _is_request() -> Column:
    """Match HTTP requests that received a response, excluding ``/metrics`` scrapes."""
    return (
        _is_event("http_request")
        & isnotnull("status_code")
        & (col("route") != "/metrics")
    )


def _succeeded() -> Column:
    return col("status_code").eqNullSafe(200)


def _is_prediction() -> Column:
    return _is_request() & (col("route") == "/predict")


def _finite_latency() -> Column:
    return when(is_finite(col("latency_ms")), col("latency_ms"))


def _cumulative_buckets(latency_col: str) -> Column:
    """Aggregate latencies into an array of cumulative bucket counts followed by the total count."""
    return array(
        *(count_if(col(latency_col) <= bound) for bound in LATENCY_BUCKETS_MS),
        F.count(latency_col),
    )


def _p95_bucket(cumulative_counts: Column) -> Column:
    """Return the zero-based index of the bucket containing the p95 latency, or null for an empty histogram."""
    total = element_at(cumulative_counts, -1)
    return when(
        total > 0,
        size(F.filter(cumulative_counts, lambda count: 20 * count < 19 * total)),
    )


def request_counters(log_df: DataFrame) -> DataFrame:
    """Count responses by method, route and status, predicted rows by model version, and failures by type."""
    labels = ["http_method", "route", "status_code"]
    responses_df = (
        log_df.filter(_is_request()).groupBy(*labels).agg(F.count("*").alias("total"))
    )
    total_records = F.sum(coalesce("record_count", lit(0))).alias("total")
    predicted_df = (
        log_df.filter(_is_prediction() & _succeeded())
        .groupBy("model_version")
        .agg(total_records)
    )
    failures_df = log_df.agg(
        *(
            count_if(_is_event(event)).alias(name)
            for name, event in FAILURE_COUNTERS.items()
        )
    )
    return (
        responses_df.withColumn("counter_name", lit("requests"))
        .unionByName(
            predicted_df.withColumn("counter_name", lit("predicted_rows")),
            allowMissingColumns=True,
        )
        .unionByName(
            failures_df.unpivot([], list(FAILURE_COUNTERS), "counter_name", "total"),
            allowMissingColumns=True,
        )
        .select("counter_name", *labels, "model_version", "total")
    )


def route_totals(log_df: DataFrame, objectives: ServiceObjectives) -> DataFrame:
    """Compute running totals per instance and route across restarts. Also supports streaming DataFrames."""
    requests_by_route = log_df.filter(_is_request()).groupBy(INSTANCE, "route")
    server_errors = count_if(col("status_code") >= 500)
    return requests_by_route.agg(
        F.count("*").alias("request_count"),
        server_errors.alias("server_errors"),
        (server_errors / F.count("*")).alias("error_rate"),
        count_if(_finite_latency() > objectives.max_p95_ms).alias("slow_requests"),
        coalesce(F.sum(_finite_latency()), lit(0.0)).alias("total_latency_ms"),
        F.max("logged_at").alias("last_seen"),
    )


def latency_histogram(log_df: DataFrame) -> DataFrame:
    """Build a cumulative latency histogram per route and flag the bucket containing the 95th percentile."""
    requests_df = log_df.filter(_is_request() & is_finite(col("latency_ms")))
    histograms_df = requests_df.groupBy("route").agg(
        _cumulative_buckets("latency_ms").alias("buckets")
    )
    bucket_index = col("position")
    return histograms_df.select(
        "*", posexplode("buckets").alias("position", "cumulative_count")
    ).select(
        "route",
        (bucket_index + 1).alias("bucket_no"),
        get(lit(list(LATENCY_BUCKETS_MS)), bucket_index).alias("upper_ms"),
        "cumulative_count",
        (bucket_index == _p95_bucket(col("buckets"))).alias("is_p95_bucket"),
    )


def instance_health(log_df: DataFrame, objectives: ServiceObjectives) -> DataFrame:
    """Return each instance's error rate, write failures, p95 latency bound and ``alerts`` since its last startup."""
    log_position = struct("logged_at", "line_no")
    startups_df = log_df.filter(_is_event("model_loaded", "model_load_failed"))
    last_start_lookup = Lookup(
        startups_df.groupBy(INSTANCE).agg(F.max(log_position).alias("start")),
        [INSTANCE],
    )
    since_start_df = last_start_lookup.join(log_df, "left").filter(
        isnull("start") | (log_position >= col("start"))
    )
    latency_df = since_start_df.withColumn(
        "predict_ms", when(_is_prediction(), _finite_latency())
    )
    request_count = count_if(_is_request())
    server_errors = count_if(_is_request() & (col("status_code") >= 500))
    health_df = latency_df.groupBy(INSTANCE).agg(
        request_count.alias("request_count"),
        coalesce(try_divide(server_errors, request_count), lit(0.0)).alias(
            "error_rate"
        ),
        count_if(_is_event("observation_write_failed")).alias("write_failures"),
        _cumulative_buckets("predict_ms").alias("buckets"),
        (
            bool_or(_is_event("model_loaded"))
            & ~bool_or(_is_event("deployment_load_failed"))
        ).alias("ready"),
    )
    p95_index = _p95_bucket(col("buckets"))
    p95_bound = get(
        lit([*map(str, LATENCY_BUCKETS_MS), "above_last_finite_bucket"]), p95_index
    )
    alerts = {
        "model_not_ready": ~col("ready"),
        "http_5xx_rate": col("error_rate") > objectives.max_error_pct / 100,
        "observation_write_failed": col("write_failures") > 0,
        "http_p95_latency": p95_index
        >= sum(bound <= objectives.max_p95_ms for bound in LATENCY_BUCKETS_MS),
    }
    return health_df.withColumns(
        {"p95_bound_ms": p95_bound, "alerts": all_matches(alerts)}
    ).drop("buckets", "ready")


def latency_sketches(log_df: DataFrame) -> DataFrame:
    """Return latency count, maximum and approximate quantiles per version for successful, non-warm-up predictions."""
    is_served = _is_prediction() & _succeeded() & isnotnull("model_version")
    requests_df = log_df.filter(
        is_served & is_finite(col("latency_ms")) & ~holds(col("is_warmup"))
    )
    quantiles = approximate_quantiles("latency_ms", list(LATENCY_LEVELS.values()))
    return requests_df.groupBy("model_version").agg(
        F.count("*").alias("request_count"),
        F.max("latency_ms").alias("max_ms"),
        *(quantiles[i].alias(name) for i, name in enumerate(LATENCY_LEVELS)),
    )


def _load_test_requests(log_df: DataFrame, test_kind: str) -> DataFrame:
    """Return load test requests of the given kind that have a valid latency, excluding warm-up requests."""
    is_test_request = (
        _is_event("http_request")
        & (col("test_kind") == test_kind)
        & isnotnull(LOAD_TEST_ID)
    )
    return log_df.filter(
        is_test_request & ~col("is_warmup") & is_finite_non_negative(col("latency_ms"))
    )


def _wall_seconds() -> Column:
    """Return an aggregate for the wall-clock seconds from the earliest request start to the latest request end."""
    earliest = min_by(
        struct("logged_at", "latency_ms"),
        unix_micros("logged_at") - 1000 * col("latency_ms"),
    )
    return (
        micros_between(earliest["logged_at"], F.max("logged_at")) / 1e6
        + earliest["latency_ms"] / 1e3
    )


def _all_equal(col_name: str, value: int) -> Column:
    return bool_and(col(col_name).eqNullSafe(value))


def _check_objectives(
    df: DataFrame, output_cols: Sequence[str], objectives: Mapping[str, Column]
) -> DataFrame:
    """Select ``output_cols`` and add ``failed_checks`` and ``passed``. An objective that evaluates to null fails."""
    failed = all_matches(
        {name: ~holds(objective) for name, objective in objectives.items()}
    )
    return df.select(*output_cols, failed.alias("failed_checks")).withColumn(
        "passed", size("failed_checks") == 0
    )


def load_test_results(log_df: DataFrame, objectives: ServiceObjectives) -> DataFrame:
    """Check the latency, throughput and error rate of each single-record load test against the SLOs."""
    requests_df = _load_test_requests(log_df, "slo")
    scoped_df = requests_df.withColumn(
        "scope", explode(all_matches({"all": lit(True), "successes": _succeeded()}))
    )
    is_success_scope = col("scope") == "successes"
    quantiles_df = exact_quantiles(
        scoped_df, [LOAD_TEST_ID, "scope"], "latency_ms", LATENCY_LEVELS
    )
    latency_df = quantiles_df.groupBy(LOAD_TEST_ID).agg(
        *(
            F.max(when(is_success_scope, col(name))).alias(name)
            for name in LATENCY_LEVELS
        ),
        F.max(when(~is_success_scope, col("p95_ms"))).alias("all_p95_ms"),
    )
    totals_df = requests_df.groupBy(LOAD_TEST_ID).agg(
        F.count("*").alias("request_count"),
        count_if(_succeeded()).alias("success_count"),
        avg(when(_succeeded(), col("latency_ms"))).alias("mean_ms"),
        try_divide(count_if(_succeeded()), _wall_seconds()).alias("throughput_rps"),
        (100 * count_if(~_succeeded()) / F.count("*")).alias("error_pct"),
        _all_equal("record_count", objectives.records_per_request).alias(
            "right_workload"
        ),
    )
    latency_cols = (*LATENCY_LEVELS, "mean_ms", "all_p95_ms")
    return _check_objectives(
        totals_df.join(latency_df, LOAD_TEST_ID),
        (
            LOAD_TEST_ID,
            "request_count",
            "success_count",
            *latency_cols,
            "throughput_rps",
            "error_pct",
        ),
        {
            "p50": col("p50_ms") <= objectives.max_p50_ms,
            "p95": col("p95_ms") <= objectives.max_p95_ms,
            "throughput": col("throughput_rps") >= objectives.min_requests_per_second,
            "errors": col("error_pct") <= objectives.max_error_pct,
            "single_record_workload": col("right_workload"),
        },
    )


def status_counts(log_df: DataFrame) -> DataFrame:
    """Return a map of status code ("none" if null) to request count for each single-record load test."""
    status = coalesce(col("status_code").cast("string"), lit("none")).alias("status")
    counts_df = _load_test_requests(log_df, "slo").groupBy(LOAD_TEST_ID, status).count()
    entries = sort_array(collect_list(struct("status", "count")))
    return counts_df.groupBy(LOAD_TEST_ID).agg(
        map_from_entries(entries).alias("statuses")
    )


def benchmark_results(
    log_df: DataFrame, policy: GatePolicy, run_time: datetime
) -> DataFrame:
    """Check each version's batch benchmarks against the error, latency, throughput, workload and freshness rules."""
    key_cols = [LOAD_TEST_ID, "model_version"]
    requests_df = _load_test_requests(log_df, "benchmark").dropna(
        subset="model_version"
    )
    totals_df = requests_df.groupBy(*key_cols).agg(
        F.count("*").alias("request_count"),
        F.max("logged_at").alias("finished_at"),
        try_divide(F.sum(coalesce("record_count", lit(0))), _wall_seconds()).alias(
            "predictions_per_second"
        ),
        bool_and(_succeeded()).alias("all_succeeded"),
        _all_equal("record_count", policy.batch_size).alias("right_batches"),
        _all_equal("concurrency", policy.concurrency).alias("right_concurrency"),
    )
    return _check_objectives(
        totals_df.join(
            exact_quantiles(requests_df, key_cols, "latency_ms", LATENCY_LEVELS),
            key_cols,
        ),
        (
            *key_cols,
            "request_count",
            "finished_at",
            *LATENCY_LEVELS,
            "predictions_per_second",
        ),
        {
            "errors": col("all_succeeded"),
            "latency_p50": col("p50_ms") <= policy.max_p50_ms,
            "latency_p95": col("p95_ms") <= policy.max_p95_ms,
            "throughput": col("predictions_per_second")
            >= policy.min_predictions_per_second,
            "request_count": col("request_count") >= policy.min_requests,
            "batch_size": col("right_batches"),
            "concurrency": col("right_concurrency"),
            "stale": col("finished_at").between(
                run_time - timedelta(hours=policy.max_age_hours), run_time
            ),
        },
    )
