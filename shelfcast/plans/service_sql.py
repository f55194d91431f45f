"""DuckDB SQL equivalents of the ``plans.service`` results under default settings."""

REQUESTS = """
SELECT * FROM service_log WHERE event_name = 'http_request' AND status_code IS NOT NULL AND route <> '/metrics'"""

BUCKETS = """
SELECT unnest(range(1, 13))::INT AS bucket_no,
       unnest([1, 5, 10, 25, 50, 100, 250, 500, 1000, 2000, 5000, NULL]) AS upper_ms"""

REQUEST_COUNTERS = f"""
WITH requests AS ({REQUESTS})
SELECT 'requests' AS counter_name, http_method, route, status_code, NULL::VARCHAR AS model_version, count(*) AS total
FROM requests GROUP BY http_method, route, status_code
UNION ALL SELECT 'predicted_rows', NULL, NULL, NULL, model_version, coalesce(sum(record_count), 0)::BIGINT
FROM requests WHERE route = '/predict' AND status_code = 200 GROUP BY model_version
UNION ALL SELECT 'prediction_failures', NULL, NULL, NULL, NULL, count(*)
FROM service_log WHERE event_name = 'prediction_failed'
UNION ALL SELECT 'observation_write_failures', NULL, NULL, NULL, NULL, count(*)
FROM service_log WHERE event_name = 'observation_write_failed'"""

LATENCY_HISTOGRAM = f"""
WITH routes AS (SELECT route, list(latency_ms) AS latencies FROM ({REQUESTS}) WHERE isfinite(latency_ms) GROUP BY ALL),
counted AS (SELECT route, bucket_no, upper_ms, len(latencies) AS total,
                   len([ms FOR ms IN latencies IF upper_ms IS NULL OR ms <= upper_ms]) AS cumulative_count
            FROM routes, LATERAL ({BUCKETS}))
SELECT route, bucket_no, upper_ms, cumulative_count,
       bucket_no = min(bucket_no) FILTER (cumulative_count >= 0.95 * total) OVER (PARTITION BY route) AS is_p95_bucket
FROM counted"""

SERVICE_HEALTH_ALERTS = f"""
WITH since_start AS (
    SELECT *, event_name = 'http_request' AND status_code IS NOT NULL AND route <> '/metrics' AS is_request
    FROM service_log
    QUALIFY count(*) FILTER (event_name IN ('model_loaded', 'model_load_failed')) OVER (
        PARTITION BY instance_id ORDER BY logged_at, line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0
),
instances AS (
    SELECT instance_id, count(*) FILTER (is_request) AS request_count,
           coalesce(avg((status_code >= 500)::INT) FILTER (is_request), 0) AS error_rate,
           count(*) FILTER (event_name = 'observation_write_failed') AS write_failures,
           quantile_disc(latency_ms, 0.95) FILTER (is_request AND route = '/predict' AND isfinite(latency_ms)) AS p95,
           list(DISTINCT event_name) AS events
    FROM since_start GROUP BY instance_id
)
SELECT instance_id, request_count, error_rate, write_failures,
       CASE WHEN p95 > 5000 THEN 'above_last_finite_bucket'
            ELSE (SELECT min(upper_ms)::VARCHAR FROM ({BUCKETS}) WHERE upper_ms >= p95) END AS p95_bound_ms,
       list_where(['model_not_ready', 'http_5xx_rate', 'observation_write_failed', 'http_p95_latency'],
                  [NOT list_contains(events, 'model_loaded') OR list_contains(events, 'deployment_load_failed'),
                   error_rate > 0.01, write_failures > 0, coalesce(p95 > 250, false)]) AS alerts
FROM instances"""

LOAD_TEST_REQUESTS = """
SELECT *, status_code IS NOT DISTINCT FROM 200 AS succeeded FROM service_log
WHERE event_name = 'http_request' AND load_test_id IS NOT NULL AND NOT is_warmup
  AND isfinite(latency_ms) AND latency_ms >= 0"""

LOAD_TEST_SLO = f"""
WITH measured AS (
    SELECT *, (max(epoch_us(logged_at)) OVER (PARTITION BY load_test_id) - epoch_us(logged_at)) / 1e6
              + latency_ms / 1e3 AS before_end
    FROM ({LOAD_TEST_REQUESTS}) WHERE test_kind = 'slo'
),
tests AS (
    SELECT load_test_id, count(*) AS request_count, count(*) FILTER (succeeded) AS success_count,
           quantile_cont(latency_ms, 0.5) FILTER (succeeded) AS p50_ms,
           quantile_cont(latency_ms, 0.95) FILTER (succeeded) AS p95_ms,
           avg(latency_ms) FILTER (succeeded) AS mean_ms, quantile_cont(latency_ms, 0.95) AS all_p95_ms,
           success_count / nullif(max(before_end), 0) AS throughput_rps,
           100 * (request_count - success_count) / request_count AS error_pct,
           list_where(['p50', 'p95', 'throughput', 'errors', 'single_record_workload'],
                      [coalesce(p50_ms > 100, true), coalesce(p95_ms > 250, true), coalesce(throughput_rps < 20, true),
                       error_pct > 1, bool_or(record_count IS DISTINCT FROM 1)]) AS failed_checks
    FROM measured GROUP BY load_test_id
)
SELECT *, len(failed_checks) = 0 AS passed FROM tests"""

SERVING_GATE = f"""
WITH measured AS (
    SELECT *, (max(epoch_us(logged_at)) OVER (PARTITION BY load_test_id, model_version) - epoch_us(logged_at)) / 1e6
              + latency_ms / 1e3 AS before_end
    FROM ({LOAD_TEST_REQUESTS}) WHERE test_kind = 'benchmark' AND model_version IS NOT NULL
),
tests AS (
    SELECT load_test_id, model_version, count(*) AS request_count, max(logged_at) AS finished_at,
           quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
           coalesce(sum(record_count), 0) / nullif(max(before_end), 0) AS predictions_per_second,
           list_where(
               ['errors', 'latency_p50', 'latency_p95', 'throughput', 'request_count', 'batch_size', 'concurrency',
                'stale'],
               [NOT bool_and(succeeded), p50_ms > 200, p95_ms > 500, coalesce(predictions_per_second < 100, true),
                request_count < 30, bool_or(record_count IS DISTINCT FROM 32), bool_or(concurrency IS DISTINCT FROM 4),
                finished_at NOT BETWEEN TIMESTAMPTZ '2011-12-18 00:00:00+00' AND TIMESTAMPTZ '2011-12-19 00:00:00+00']
           ) AS failed_checks
    FROM measured GROUP BY load_test_id, model_version
)
SELECT *, len(failed_checks) = 0 AS passed FROM tests"""
