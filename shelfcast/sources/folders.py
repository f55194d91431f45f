"""Output directories with atomic publishing on any file system Spark supports.

Jobs never overwrite or delete data. Each run writes a new *edition* (a versioned subdirectory of
its output folder) and adds a commit marker last. Readers use the latest committed edition, so a
rerun replaces the previous output atomically and an interrupted run exposes no partial output.
No directories are renamed, which makes this safe on object stores.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, to_json, when

from shelfcast.errors import DataQualityError
from shelfcast.functions.numbers import is_finite
from shelfcast.operators.measured import SizedTable
from shelfcast.session import run_in_parallel, materialize, shared_dir

UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_EDITION_PATTERN = re.compile(r"edition-(\d{8})-[0-9a-f]{8}")
_COMMIT_MARKER = "_SEALED"


@dataclass(frozen=True)
class Folder:
    """A file system path with read and write helpers. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _locate(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def size_bytes(self) -> int:
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        file_system, path = self._locate()
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        file_system, path = (self / name)._locate()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_document(self, name: str, document: Any) -> None:
        """Write ``name.json``, serializing dates as ISO strings and rejecting NaN."""
        text = json.dumps(
            document, indent=2, allow_nan=False, default=lambda value: value.isoformat()
        )
        self.write_bytes(f"{name}.json", f"{text}\n".encode())

    def read_document(self, name: str) -> Any:
        return json.loads(self.read_bytes(f"{name}.json"))

    def write_table(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        frame.write.partitionBy(*partition_by).parquet((self / name).path)
        return (
            self.spark.read.schema(frame.schema)
            .parquet((self / name).path)
            .select(*frame.columns)
        )

    def write_summary(self, name: str, frame: DataFrame) -> DataFrame:
        """Write a typically small table with ``write_table``. If it is small, downstream steps can avoid a shuffle."""
        return SizedTable.of(frame, partial(self.write_table, name)).compact

    def write_tables(self, **frames: DataFrame) -> dict[str, DataFrame]:
        """Write multiple tables in parallel."""
        write_tasks = (
            partial(self.write_table, name, frame) for name, frame in frames.items()
        )
        return dict(zip(frames, run_in_parallel(self.spark, *write_tasks)))

    def read_table(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet((self / name).path)

    def write_csv(self, name: str, frame: DataFrame, gzip: bool = False) -> None:
        """Write CSV with a header and ISO dates, serializing nested columns as JSON strings."""
        json_columns = {
            column: to_json(column)
            for column, dtype in frame.dtypes
            if dtype.endswith(">")
        }
        writer = frame.withColumns(json_columns).write.options(
            **CSV_OPTIONS, **UTC_TIMESTAMP_OPTIONS
        )
        suffix, compression = (".csv.gz", "gzip") if gzip else (".csv", "none")
        writer.csv((self / f"{name}{suffix}").path, compression=compression)

    def write_json_lines(self, name: str, frame: DataFrame) -> None:
        """Write one JSON object per row, keeping nulls. NaN and infinite values fail the write."""
        validated_columns = {
            column: _json_number(column)
            for column, dtype in frame.dtypes
            if dtype == "double"
        }
        writer = frame.withColumns(validated_columns).write.options(
            ignoreNullFields=False, **UTC_TIMESTAMP_OPTIONS
        )
        writer.json((self / f"{name}.jsonl").path)

    def write_report(self, name: str, frame: DataFrame) -> DataFrame:
        """Materialize a report, write it as both CSV and JSON Lines, and return it."""
        report = materialize(frame)
        run_in_parallel(
            self.spark,
            lambda: self.write_csv(name, report),
            lambda: self.write_json_lines(name, report),
        )
        return report

    @contextmanager
    def publish(self) -> Iterator[Folder]:
        """Yield the next edition and commit it if the block exits without an exception."""
        edition_numbers = [
            int(match[1])
            for match in map(_EDITION_PATTERN.fullmatch, self.names())
            if match
        ]
        edition = (
            self
            / f"edition-{max(edition_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        yield edition
        edition.write_bytes(_COMMIT_MARKER, b"")

    def publish_document(self, name: str, document: Any) -> None:
        """Publish an edition containing a single JSON document."""
        with self.publish() as edition:
            edition.write_document(name, document)

    def editions(self) -> Iterator[Folder]:
        """Iterate over the committed editions, newest first."""
        candidates = (
            self / name
            for name in reversed(self.names())
            if _EDITION_PATTERN.fullmatch(name)
        )
        return (
            edition for edition in candidates if (edition / _COMMIT_MARKER).exists()
        )

    def latest(self) -> Folder | None:
        """Return the latest committed edition, or None if there is none."""
        return next(self.editions(), None)

    def read_appended(self, name: str) -> DataFrame | None:
        """Read an append-only table across all committed editions, or return None if no edition contains it."""
        paths = [
            (edition / name).path
            for edition in self.editions()
            if (edition / name).exists()
        ]
        return self.spark.read.parquet(*paths) if paths else None

    def require_latest(self) -> Folder:
        """Return the latest committed edition, raising ``DataQualityError`` if there is none."""
        edition = self.latest()
        if edition is None:
            raise DataQualityError(f"nothing has been published in {self.path}")
        return edition

    def resume(self, inputs: dict[str, Any], build: Callable[[Folder], Any]) -> Folder:
        """Reuse the latest edition if its inputs match; otherwise publish a new one written by ``build``."""
        edition = self.latest()
        if (
            edition
            and (edition / "inputs.json").exists()
            and edition.read_document("inputs") == inputs
        ):
            return edition
        with self.publish() as edition:
            edition.write_document("inputs", inputs)
            build(edition)
        return edition


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder for ``output_dir``, defaulting to a unique path in the session's shared directory."""
    return Folder(
        spark,
        (
            str(output_dir)
            if output_dir
            else f"{shared_dir(spark)}/run-{uuid.uuid4().hex}"
        ),
    )


def stored(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory.

    Unlike a checkpoint, this supports column pruning and predicate pushdown.
    """
    return output_folder(frame.sparkSession, None).write_table(
        "table", frame, partition_by
    )


def summary(frame: DataFrame) -> DataFrame:
    """Materialize a typically small but unbounded table, like ``stored``. See ``Folder.write_summary``."""
    return output_folder(frame.sparkSession, None).write_summary("table", frame)


def _json_number(name: str) -> Column:
    value = col(name)
    non_finite_error = raise_error(lit(f"{name} is not finite and has no JSON form"))
    return when(value.isNull() | is_finite(value), value).otherwise(non_finite_error)
