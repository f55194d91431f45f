"""Log-based monitoring of the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import service
from shelfcast.settings import DEFAULTS, Settings, to_document
from shelfcast.sources.folders import output_folder
from shelfcast.sources.tables import read_table

__all__ = [
    "service_health_alerts",
    "request_counters",
    "latency_histogram",
    "approx_latency_quantiles",
    "load_test_slo",
    "serving_gate",
]


def service_health_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return readiness, error-rate, log-write and latency alerts for each instance since its last start."""
    return service.instance_health(
        read_table(spark, data_dir, "service_log"), settings.service
    )


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the response, predicted-row and failure counters from the service log."""
    return service.request_counters(read_table(spark, data_dir, "service_log"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram per route and flag the bucket containing the p95."""
    return service.latency_histogram(read_table(spark, data_dir, "service_log"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50 and p95 latency of successful predictions per model version in a single pass."""
    return service.latency_sketches(read_table(spark, data_dir, "service_log"))


def load_test_slo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate each recorded load test against the SLOs and publish the results with counts by status code."""
    service_log_df = read_table(spark, data_dir, "service_log")
    results_df = service.load_test_results(service_log_df, settings.service).join(
        service.status_counts(service_log_df), service.LOAD_TEST_ID
    )
    with output_folder(spark, output_dir).publish() as snapshot:
        snapshot.write_document("objectives", to_document(settings.service))
        return snapshot.write_table("load_tests", results_df).drop("statuses")


def serving_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each version's benchmarks against the performance, workload and freshness requirements for promotion."""
    return service.benchmark_results(
        read_table(spark, data_dir, "service_log"), settings.gates, settings.run_time
    )
