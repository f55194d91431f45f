"""DuckDB SQL equivalents of ``functions.metrics``, over the ``actual`` and ``prediction`` columns."""

ERROR_METRICS = """
avg(abs(prediction - actual)) AS mae,
sqrt(avg(pow(prediction - actual, 2))) AS rmse,
CASE WHEN sum(actual) > 0 THEN 100 * sum(abs(prediction - actual)) / sum(actual)
     WHEN sum(abs(prediction - actual)) = 0 THEN 0 END AS wape"""

DEMAND_SEGMENT = """
CASE WHEN actual = 0 THEN 'zero' WHEN actual <= 5 THEN 'low_1_5'
     WHEN actual <= high_cutoff THEN 'medium_6_to_p95' ELSE 'high_above_p95' END"""
