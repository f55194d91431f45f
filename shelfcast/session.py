"""Spark session configuration, checkpointing and concurrent execution of independent actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Only tables of known size use a single partition, but Spark estimates their join as the product of their sizes.
    "spark.sql.maxSinglePartitionBytes": "1p",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_PARALLEL_ACTIONS = 8

# Per-task targets for ``scaled_partitions``: compressed bytes, and rows before AQE coalesces up to that byte size.
SMALL_TASK_BYTES = 8 << 20
SMALL_TASK_ROWS = 100_000


def create_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Their results do not depend on this configuration."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_options(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for options that are not already set on the session."""
    options = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in options:
            spark.conf.unset(name)


def scaled_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily size partitions for sorting JSON rows, scaling the partition count with ``row_count``.

    Spark sizes tasks by compressed bytes and a fixed partition count, but these rows expand over 10x in memory.
    """
    num_partitions = max(
        math.ceil(row_count / SMALL_TASK_ROWS),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    options = {
        "spark.sql.files.maxPartitionBytes": SMALL_TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SMALL_TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    return default_options(spark, {name: str(value) for name, value in options.items()})


def shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, or under the warehouse where that is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        fallback_dir = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/shelfcast-checkpoints"
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or fallback_dir
        )
    return sc.getCheckpointDir()


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
