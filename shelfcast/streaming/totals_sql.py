"""DuckDB SQL equivalents of the ``streaming.totals`` outputs after all input has been processed."""

from shelfcast.plans.preparation_sql import DAILY_SALES
from shelfcast.plans.service_sql import REQUESTS

STREAM_DAILY_SALES = DAILY_SALES

STREAM_SERVING_COUNTERS = f"""
SELECT instance_id, route, count(*) AS request_count, count(*) FILTER (status_code >= 500) AS server_errors,
       server_errors / request_count AS error_rate,
       count(*) FILTER (isfinite(latency_ms) AND latency_ms > 250) AS slow_requests,
       coalesce(sum(latency_ms) FILTER (isfinite(latency_ms)), 0) AS total_latency_ms, max(logged_at) AS last_seen
FROM ({REQUESTS}) GROUP BY instance_id, route"""
