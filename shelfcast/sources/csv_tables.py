"""Read plain or gzipped CSV files with headers into typed DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    nullifzero,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from shelfcast.errors import DataQualityError
from shelfcast.functions.logic import first_match, with_computed_columns
from shelfcast.operators.lookup import Lookup
from shelfcast.sources.csv_records import POSITION, parse_fields, read_records


def read_checked_csv(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    column_aliases: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read each non-header ``record`` with its ``POSITION``, typed ``row`` and ``fault``, if any.

    Schema columns are resolved against each file's header by name or through ``column_aliases``. A missing column
    raises unless it is ``optional``. Strings are never trimmed or inferred as numbers, and a quoted empty field
    is an empty string. Blank lines are skipped, except in single-column files. The fault codes are ``oversized``,
    ``bad_quoting``, ``wrong_field_count`` and ``bad_value``; unparseable values are null in ``row``.
    """
    records = read_records(spark, paths)
    is_header = expr("part = 0 AND line = 0")

    def find_column_index(name: str) -> Column:
        candidates = {name: None, (column_aliases or {}).get(name, name): None}
        return coalesce(
            *(
                nullifzero(array_position("names", candidate))
                for candidate in candidates
            )
        ).cast("int")

    parsed_headers = records.filter(is_header).select(
        "file", parse_fields(col("record")).alias("names")
    )
    column_indices = array(*map(find_column_index, schema.names)).alias("places")
    headers = Lookup(
        parsed_headers.select("file", size("names").alias("width"), column_indices),
        ["file"],
    )
    _require_columns(
        headers.table, [None if name in optional else name for name in schema.names]
    )

    data_records = headers.join(records.filter(~is_header)).filter(
        "record != '' OR width = 1"
    )
    parsed = with_computed_columns(
        data_records, fields=when(col("whole"), parse_fields(col("record")))
    )
    raw_values = [
        try_element_at("fields", col("places")[i]) for i in range(len(schema))
    ]
    typed_values = (
        raw.try_cast(field.dataType).alias(field.name)
        for raw, field in zip(raw_values, schema)
    )
    cast_failures = (
        raw.isNotNull() & col("row")[name].isNull()
        for raw, name in zip(raw_values, schema.names)
    )
    rules = {
        "oversized": ~col("whole"),
        "bad_quoting": isnull("fields"),
        "wrong_field_count": size("fields") != col("width"),
        "bad_value": greatest(lit(False), *cast_failures),
    }
    typed = with_computed_columns(parsed, row=struct(*typed_values))
    return typed.select(*POSITION, "record", "row", first_match(rules).alias("fault"))


def _require_columns(headers: DataFrame, required: list[str | None]) -> None:
    missing = zip_with(
        lit(required), "places", lambda name, index: when(index.isNull(), name)
    )
    invalid = headers.select(
        "file", sort_array(array_compact(missing)).alias("absent")
    ).filter("size(absent) > 0")
    for file, missing_columns in invalid.take(1):
        raise DataQualityError(f"{file} lacks the columns {missing_columns}")
