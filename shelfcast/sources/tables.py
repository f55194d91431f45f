"""Locate and read input tables by name.

A table is a file or subdirectory of the data directory, such as ``sku_history.csv.gz``. The output
directory of a job that publishes or appends to the table can also be used as a data directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.errors import DataQualityError
from shelfcast.functions import json_values
from shelfcast.functions.logic import with_computed_columns
from shelfcast.functions.text import strip
from shelfcast.operators.ranking import with_rows_before
from shelfcast.sources.csv_records import POSITION
from shelfcast.sources.csv_tables import read_checked_csv
from shelfcast.sources.folders import CSV_OPTIONS, Folder
from shelfcast.sources.schemas import OPTIONAL_COLUMNS, TABLES

_POSITION_COLUMNS = ["_file", "_block", "_row"]

CSV_READ_OPTIONS = {**CSV_OPTIONS, "enforceSchema": False, "multiLine": True}

# Alternative column names accepted in text files.
_COLUMN_ALIASES = {"sale_date": "date", "logged_at": "timestamp"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a table in any supported format using its declared schema. A missing optional table is read as empty."""
    schema = StructType.fromDDL(TABLES[name])
    locations = find_table(spark, data_dir, name)
    if not locations:
        if optional:
            return small_table(spark, [], schema)
        raise DataQualityError(f"{data_dir} holds no table {name}")
    reader = _READERS[locations[0].name.removeprefix(name)]
    return reader(spark, [location.path for location in locations], schema)


def find_table(spark: SparkSession, data_dir: str, name: str) -> list[Folder]:
    """Return a table's locations, or an empty list if it is not found.

    Search ``data_dir`` itself, then all editions of ``data_dir/name``, then the latest edition of ``data_dir``.
    """
    root = Folder(spark, str(data_dir))
    for search_folders in (
        [root],
        (root / name).editions(),
        islice(root.editions(), 1),
    ):
        locations = [
            location
            for folder in search_folders
            if (location := _find_in_any_format(folder, name))
        ]
        if locations:
            return locations
    return []


def _find_in_any_format(folder: Folder, name: str) -> Folder | None:
    candidates = (folder / f"{name}{suffix}" for suffix in _READERS)
    return next((candidate for candidate in candidates if candidate.exists()), None)


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read Parquet and cast it to the declared schema. Missing required columns raise instead of becoming null."""
    df = spark.read.parquet(*paths)
    missing_optional = (
        name
        for name in OPTIONAL_COLUMNS
        if name in schema.names and name not in df.columns
    )
    df = df.withColumns({name: lit(None) for name in missing_optional})
    require_columns(df.columns, schema.names, paths[0])
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read plain or gzipped CSV with a header. Unparseable values become null; a missing ``line_no`` is generated."""
    validated_df = read_checked_csv(
        spark, paths, schema, _COLUMN_ALIASES, optional=["line_no"]
    )
    if "line_no" not in schema.names:
        return validated_df.select("row.*")
    numbered_df = with_rows_before(
        validated_df.select(*POSITION, "row"), [], POSITION
    ).select("row.*", "rows_before")
    return numbered_df.withColumn(
        "line_no", coalesce("line_no", col("rows_before") + 1)
    ).drop("rows_before")


def cast_csv_fields(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Cast streamed CSV fields to the schema, matching columns by name. Unparseable values become null."""
    df = df.withColumnsRenamed(
        {
            alias: name
            for name, alias in _COLUMN_ALIASES.items()
            if name not in df.columns
        }
    )
    require_columns(df.columns, schema.names, source)
    return df.select(*(col(field.name).try_cast(field.dataType) for field in schema))


def read_json_lines(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines. Blank lines are skipped and malformed lines become rows of nulls.

    Nested values declared as strings are kept as JSON text. Log lines without a ``line_no`` are
    numbered in file order, and a missing ``log_name`` defaults to ``live``.
    """
    lines_df = spark.read.text(paths).where(strip(col("value")) != "")
    return parse_json_lines(
        _with_line_numbers(lines_df) if "line_no" in schema.names else lines_df, schema
    )


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON ``value`` column of a batch or streaming DataFrame.

    Records without a ``line_no`` fall back to the input's ``line_no`` column.
    """
    text, parsed = col("value"), col("parsed")
    extended_schema = StructType(
        [
            *schema,
            *(StructField(alias, StringType()) for alias in _COLUMN_ALIASES.values()),
        ]
    )
    fields = when(
        json_values.is_object(text),
        from_json(text, extended_schema, json_values.STRICT_JSON),
    )
    fallbacks = {name: parsed[alias] for name, alias in _COLUMN_ALIASES.items()}
    fallbacks.update(line_no=col("line_no"), log_name=lit("live"))

    def resolve_column(field: StructField) -> Column:
        fallback = fallbacks.get(field.name, lit(None)).try_cast(field.dataType)
        return coalesce(parsed[field.name], fallback).alias(field.name)

    return with_computed_columns(lines_df, parsed=fields).select(
        *map(resolve_column, schema)
    )


def read_files(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read files recursively, returning one row per file with an ID (path hash), the path and the binary content."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.select(xxhash64("path"), "path", "content").toDF(*schema.names)


_READERS = {
    ".parquet": read_parquet,
    ".csv.gz": read_csv,
    ".csv": read_csv,
    ".jsonl": read_json_lines,
    ".files": read_files,
}


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ``DataQualityError`` naming the source if any required column is missing."""
    missing_columns = sorted(set(required) - set(columns))
    if missing_columns:
        raise DataQualityError(f"{source} lacks the columns {missing_columns}")


def small_table(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of settings or summary rows, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def _with_line_numbers(df: DataFrame) -> DataFrame:
    position = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    ranked_df = with_rows_before(
        df.withColumns(dict(zip(_POSITION_COLUMNS, position))), [], _POSITION_COLUMNS
    )
    return ranked_df.select(
        *(ranked_df[f"`{name}`"] for name in df.columns),
        (col("rows_before") + 1).alias("line_no"),
    )
