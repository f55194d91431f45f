"""Test helpers for building small input tables and comparing results."""

import math
import re
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import TABLES


def day(text, plus=0):
    return date.fromisoformat(text) + timedelta(days=plus)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples in schema order, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    """Create a DataFrame, where ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(TABLES.get(schema, schema))
    )


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def latest(spark, folder):
    return Folder(spark, str(folder)).latest()


def collect_by_key(df, key, *columns):
    """Collect a dict mapping each key to a column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.collect()
    by_key = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan, excluding AQE's initial plan sections."""
    df.collect()
    plan, skip_indent = [], None
    # Don't split on a newline after a tab: it is part of the whitespace literal used to trim ids.
    for line in re.split(
        r"(?<!\t)\n", df._jdf.queryExecution().executedPlan().toString()
    ):
        indent = len(line) - len(line.lstrip(" :+-"))
        if skip_indent is not None and indent < skip_indent:
            skip_indent = None
        if skip_indent is None and "== Initial Plan ==" in line:
            skip_indent = indent
        if skip_indent is None:
            plan.append(line)
    return "\n".join(plan)


@contextmanager
def work_of(spark):
    """Capture Spark metrics for the block. ``jobs``, ``read_rows`` and ``shuffled_rows`` are set on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage
        for job in job_ids
        for stage in spark.sparkContext.statusTracker().getJobInfo(job).stageIds
    }
    executed_ids = (
        stage_id
        for stage_id in stage_ids
        if spark.sparkContext.statusTracker().getStageInfo(stage_id)
    )
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in executed_ids
    ]
    metrics.jobs = len(job_ids)
    metrics.read_rows = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    float_mask = [pa.types.is_floating(column.type) for column in columns]

    def sort_key(row):
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            f"{value:.6g}" if value else ""
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
