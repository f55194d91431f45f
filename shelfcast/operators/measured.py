"""Collect counts, digests and sizes as observed metrics while writing a table, without an extra Spark job.

Spark counts a task's observed metrics exactly once only in the final stage of a job; an earlier stage that is
retried after executor loss would be double-counted. No shuffle may therefore follow the observation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from shelfcast.session import materialize

ONE_TASK_BYTES = 8 << 20

StoreFn = Callable[[DataFrame], DataFrame]


def store_with_metrics(
    df: DataFrame, store: StoreFn, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Apply ``store`` to ``df`` and return the stored table with the observed value of each metric."""
    observation = Observation()
    table = store(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get


@dataclass(frozen=True)
class SizedTable:
    """A stored table and the total size of its rows serialized as JSON."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, store: StoreFn = materialize) -> SizedTable:
        table, metrics = store_with_metrics(
            df, store, size=F.sum(octet_length(to_json(struct("*"))))
        )
        return cls(table, metrics["size"] or 0)

    @property
    def fits_one_task(self) -> bool:
        return self.size_bytes <= ONE_TASK_BYTES

    @property
    def compact(self) -> DataFrame:
        """The table, coalesced to one partition if it fits one task so that aggregations and joins need no exchange."""
        return (
            self.table.coalesce(1).hint("merge") if self.fits_one_task else self.table
        )
