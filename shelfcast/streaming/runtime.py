"""Streaming file sources, sinks, and helpers for running queries until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfcast.errors import DataQualityError
from shelfcast.functions.text import strip
from shelfcast.session import default_options
from shelfcast.settings import StreamSettings
from shelfcast.sources.folders import Folder, output_folder
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.tables import (
    CSV_READ_OPTIONS,
    find_table,
    small_table,
    cast_csv_fields,
    parse_json_lines,
)

BATCH_BYTES_PER_CORE = 128 << 20
CHANGES_PER_SNAPSHOT = 16

# State grows with key cardinality, so store it on disk instead of the heap unless the session overrides this.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    streams: StreamSettings,
    optional: bool = False,
) -> DataFrame:
    """Stream a table's Parquet, JSON Lines or CSV files in bounded micro-batches using its declared schema.

    A missing table raises ``DataQualityError`` unless it is optional. Streams cannot generate line
    numbers, so text files must include ``line_no`` if the schema declares it.
    """
    schema = StructType.fromDDL(TABLES[name])
    root = str(data_dir).rstrip("/")
    locations = find_table(spark, root, name)
    if not locations and not optional:
        raise DataQualityError(f"{root} holds no table {name}")
    reader = spark.readStream.option("maxFileAge", "36500d")
    if streams.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", streams.max_files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    paths = [location.path for location in locations] or [f"{root}/{name}.parquet"]
    # A glob pattern can match individual files as well as directories from multiple editions.
    glob_pattern = (
        f"{root}/{{{','.join(path.removeprefix(f'{root}/') for path in paths)}}}"
    )
    if paths[0].endswith(".parquet"):
        return reader.schema(schema).parquet(glob_pattern)
    if paths[0].endswith(".jsonl"):
        lines_df = reader.text(glob_pattern).filter(strip(col("value")) != "")
        return parse_json_lines(lines_df.withColumn("line_no", lit(None)), schema)
    csv_schema = (
        spark.read.options(**CSV_READ_OPTIONS).csv(paths).schema
        if any(map(Folder.size_bytes, locations))
        else schema
    )
    return cast_csv_fields(
        reader.schema(csv_schema).options(**CSV_READ_OPTIONS).csv(glob_pattern),
        schema,
        paths[0],
    )


class EditionSink:
    """Sink that publishes each micro-batch as an edition, exactly once. Multiple sources may share the folder."""

    def __init__(self, output: Folder, name: str, source: str) -> None:
        self._output = output
        self._folder = output / name
        self._source = source

    def editions(self) -> Iterator[Folder]:
        """Iterate over this source's editions, newest first."""
        return (
            edition
            for edition in self._folder.editions()
            if (edition / f"{self._source}.json").exists()
        )

    def writer(
        self, stream_df: DataFrame, write_batch: Callable[[Folder, DataFrame], None]
    ) -> DataStreamWriter:
        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_edition = next(self.editions(), None)
            if (
                latest_edition is None
                or latest_edition.read_document(self._source)["batch"] != batch_id
            ):
                with self._folder.publish() as edition:
                    write_batch(edition, batch_df)
                    edition.write_document(self._source, {"batch": batch_id})

        return _create_checkpointed_writer(
            stream_df, self._output, self._source
        ).foreachBatch(publish_batch)


class AppendTable:
    """Append-only Parquet sink with exactly-once semantics."""

    def __init__(self, output: Folder, name: str, stream_df: DataFrame) -> None:
        self.writer = (
            _create_checkpointed_writer(stream_df, output, name)
            .format("parquet")
            .option("path", (output / name).path)
        )


class UpsertTable:
    """Table holding the latest row per key, stored as editions of changed rows with periodic full snapshots.

    Upserts are idempotent, so a batch can safely be replayed after a restart.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str], schema: StructType | str
    ) -> None:
        self._folder = folder
        self._key = list(key)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _parts(self) -> Iterator[Folder]:
        """Yield the change sets since the latest snapshot, newest first, followed by that snapshot."""
        for edition in self._folder.editions():
            if (edition / "snapshot").exists():
                yield edition / "snapshot"
                return
            yield edition / "changes"

    def _stored(self) -> list[DataFrame]:
        return [
            self._folder.spark.read.schema(self._schema).parquet(part.path)
            for part in self._parts()
        ]

    def _latest(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if len(dfs) < 2:
            return dfs[0] if dfs else small_table(self._folder.spark, [], self._schema)
        *deltas, base_df = dfs
        changes_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", lit(age)) for age, df in enumerate(deltas)),
        )
        latest_values = (
            min_by(name, "_age").alias(name)
            for name in self._schema.names
            if name not in self._key
        )
        latest_changes_df = changes_df.groupBy(*self._key).agg(*latest_values)
        # The base table is the large one, so only anti-join it on the changed keys rather than aggregating it.
        join_key = struct(*self._key).alias("_key")
        unchanged_df = (
            base_df.select("*", join_key)
            .join(changes_df.select(join_key), "_key", "left_anti")
            .drop("_key")
        )
        return unchanged_df.unionByName(latest_changes_df)

    def read(self) -> DataFrame:
        return self._latest(self._stored())

    def upsert(self, changes_df: DataFrame) -> None:
        """Atomically insert or replace rows by key."""
        stored_dfs = self._stored()
        with self._folder.publish() as edition:
            if len(stored_dfs) < CHANGES_PER_SNAPSHOT:
                edition.write_table("changes", changes_df)
            else:
                edition.write_table("snapshot", self._latest([changes_df, *stored_dfs]))


def foreach_updated_batch(
    totals: DataFrame, output: Folder, name: str, action: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``action`` with the aggregate rows updated by each micro-batch."""
    writer = _create_checkpointed_writer(totals, output, name).outputMode("update")

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in the stream's session, so reload the rows in the caller's session for the action.
        action(output_folder(output.spark, None).write_table("changes", changes_df))

    return writer.foreachBatch(process_batch)


def _create_checkpointed_writer(
    df: DataFrame, output: Folder, name: str
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", (output / "progress" / name).path
    ).trigger(availableNow=True)


def catch_up(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the streaming queries concurrently until each has processed all available files."""
    queries = []
    try:
        # Each query keeps its own copy of the session configuration it was started with.
        with default_options(spark, _STATE_OPTIONS):
            queries.extend(writer.start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
