"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import iter_batch_slices


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_bytes(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes. Nulls become empty, and invalid bytes are replaced with U+FFFD."""
    return make_valid_utf8(coalesce(column(text_col).cast("string"), lit(""))).cast(
        "binary"
    )


def fingerprint(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256 hash, for use as a join key even in very large corpora."""
    return unhex(substring(sha2(content, 256), 1, 32))


def row_fingerprint(df: DataFrame, text_col: str) -> Column:
    """Return a fingerprint over all columns, shared only by identical rows."""
    values = (
        sha2(column(name).cast("string"), 256) if name == text_col else column(name)
        for name in df.columns
    )
    return fingerprint(to_json(struct(*values), {"timeZone": "UTC"}))


def with_batch_columns(
    df: DataFrame,
    values: Column,
    schema: str,
    compute: Callable[[pa.Array], Iterator[Sequence[Any]]],
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` yields for consecutive slices of each batch of ``values``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in compute(batch):
                yield pa.record_batch(list(columns), arrow_schema).to_struct_array()

    result_col = unique_column_name(df, "computed")
    # Wrap the UDF in explode so that downstream filters reuse its result instead of evaluating it again.
    computed_df = df.withColumn(
        result_col, explode(array(arrow_udf(compute_batches, spark_schema)(values)))
    )
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute: Callable[[pa.Array], Sequence[Any]],
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on batches of about 1 MB of complete UTF-8 texts."""
    return with_batch_columns(
        df,
        text_bytes(text_col),
        schema,
        lambda texts: (compute(texts[chunk]) for chunk in iter_batch_slices(texts)),
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter that lazily evaluates ``factory(*args)`` and caches the result in each Python worker.

    The arguments are broadcast, so they must be plain values of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
