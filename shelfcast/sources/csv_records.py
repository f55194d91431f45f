"""Read CSV files with multiline quoted fields in parallel across file splits.

Spark splits uncompressed files at line feeds, but a task cannot tell whether its split starts inside quotes. The
first pass computes each split's final quote state for both possible initial states, and a prefix sum of these
parities per file gives each split's actual initial state. The second pass assembles lines into records. The few
records that cross a boundary are emitted as fragments, and only those fragments are shuffled.

A quote opens a quoted field only at the start of a field, so a stray quote corrupts only its own record.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from shelfcast.functions.logic import bind
from shelfcast.operators.lookup import Lookup
from shelfcast.sources.folders import stored

# An unclosed quote would turn the rest of the file into one record. Records over this limit remain fragmented.
MAX_RECORD_BYTES = 64 << 20

PART = ["file", "part"]
POSITION = [*PART, "line"]

_QUOTED_TEXT = '"(?:[^"]|"")*'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED_TEXT}")?(?:[^",][^,]*)?,)*{_QUOTED_TEXT}\z'
_FIELD_AND_COMMA = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each ``record`` as a string without its line terminator, along with its starting ``POSITION``.

    ``part`` is the split's byte offset in the file and ``line`` is the zero-based line index within the split.
    ``whole`` is false for fragments of an oversized record.
    """
    split_cols = col("_metadata.file_path").alias("file"), col(
        "_metadata.file_block_start"
    ).alias("part")
    lines = spark.read.text(paths, lineSep="\n").select(
        *split_cols, col("value").cast("binary")
    )
    # Gzip files are not splittable, so their only split always starts outside quotes.
    parities = lines.filter(~col("file").endswith(".gz")).mapInArrow(
        _quote_parities, "file string, part long, a int, b int"
    )
    start_states = Lookup(_parts_starting_in_quotes(parities), PART)
    schema = "file string, part long, line long, record binary, opens boolean, closes boolean"
    joined = start_states.join(
        lines.withColumn("order", monotonically_increasing_id()), "left"
    )
    ordered = (
        joined
        if start_states.is_broadcast
        else joined.repartition(*PART).sortWithinPartitions(*PART, "order")
    )
    fragments = stored(ordered.drop("order").mapInArrow(_record_fragments, schema))
    complete_records = fragments.filter("opens AND closes").select(
        *POSITION, "record", lit(True).alias("whole")
    )
    records = complete_records.unionByName(
        _merge_fragments(fragments.filter("NOT (opens AND closes)"))
    )
    text = col("record").cast("string")
    return records.withColumn(
        "record",
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
    )


def parse_fields(record: Column) -> Column:
    """Parse a record into an array of fields, or null if its quoting is malformed. Unquoted empty fields are null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).when(field != "", field)

    def null_if_incomplete(fields: Column) -> Column:
        return when(
            octet_length(array_join(fields, ",")) == octet_length(record), fields
        )

    quoted = bind(
        regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1),
        null_if_incomplete,
    )
    return transform(
        when(record.contains('"'), quoted).otherwise(split(record, ",")), unquote
    )


def _parts_starting_in_quotes(parities: DataFrame) -> DataFrame:
    """Return the file splits that start inside a quoted field.

    ``a`` and ``b`` indicate whether a split ends inside quotes when it starts outside or inside them, respectively.
    When they are equal, the final state is independent of earlier splits, so the prefix sum restarts there.
    """
    file_window = Window.partitionBy("file").orderBy("part")
    runs = parities.withColumn("run", count_if(col("a") == col("b")).over(file_window))
    ends_in_quotes = (
        F.sum("a").over(Window.partitionBy("file", "run").orderBy("part")) % 2 == 1
    )
    start_states = runs.withColumn("ends", ends_in_quotes).select(
        *PART, lag("ends").over(file_window).alias("inside")
    )
    return start_states.filter("inside")


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file").orderBy("part", "line")
    numbered = fragments.withColumn("number", count_if("opens").over(file_window))
    within_limit = (
        F.sum(length("record")).over(Window.partitionBy("file", "number"))
        <= MAX_RECORD_BYTES
    )
    fragment_key = when(~col("whole"), struct("part", "line"))
    fragment = struct("part", "line", col("record").cast("string").alias("record"))
    ordered = sort_array(collect_list(fragment)).alias("pieces")
    grouped = (
        numbered.withColumn("whole", within_limit)
        .groupBy("file", "number", "whole", fragment_key)
        .agg(ordered)
    )
    start = (col("pieces")[0][name].alias(name) for name in ("part", "line"))
    return grouped.select(
        "file",
        *start,
        array_join("pieces.record", "\n").cast("binary").alias("record"),
        "whole",
    )


def _group_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group batches by file split, since a task may read several splits sequentially."""

    def slice_batches() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            ends = np.union1d(
                *(pc.run_end_encode(batch[name]).run_ends.to_numpy() for name in PART)
            ).tolist()
            for start, end in zip([0, *ends], ends):
                yield tuple(batch[name][start].as_py() for name in PART), batch.slice(
                    start, end - start
                )

    return (
        (split_key, map(itemgetter(1), group))
        for split_key, group in groupby(slice_batches(), itemgetter(0))
    )


def _quote_state_after_lines(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes. Row 0 assumes the first line starts outside, row 1 inside."""
    # Lines without quotes leave the state unchanged, so skip the regex for them.
    a = np.zeros(len(lines), bool)
    b = np.ones(len(lines), bool)
    has_quote = pc.match_substring(lines, '"')
    quoted = lines.filter(has_quote)
    mask = np.asarray(has_quote)
    prefixed = pc.binary_join_element_wise(pa.scalar(b'"'), quoted, pa.scalar(b""))
    a[mask], b[mask] = (
        np.asarray(pc.match_substring_regex(arr, _ENDS_INSIDE_QUOTES))
        for arr in (quoted, prefixed)
    )
    resets, flips = a == b, np.cumsum(a)
    flips_since_reset = flips - np.maximum.accumulate(np.where(resets, flips - a, 0))
    return (
        np.stack(
            [flips_since_reset, flips_since_reset + ~np.logical_or.accumulate(resets)]
        )
        % 2
    )


def _quote_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, split_offset), split_batches in _group_by_part(batches):
        in_quotes = np.array([0, 1])
        for batch in split_batches:
            in_quotes = _quote_state_after_lines(batch["value"])[in_quotes, -1]
        yield pa.record_batch(
            [[file], [split_offset], *in_quotes.astype(np.int32)[:, None]],
            [*PART, "a", "b"],
        )


def _record_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, split_offset), split_batches in _group_by_part(batches):
        in_quotes, line_offset = None, 0
        for batch in split_batches:
            in_quotes = (
                int(batch["inside"][0].is_valid) if in_quotes is None else in_quotes
            )
            end_states = _quote_state_after_lines(batch["value"])[in_quotes]
            bounds = np.append(
                0, np.union1d(np.flatnonzero(end_states == 0) + 1, len(batch))
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays(bounds.astype(np.int32), batch["value"]),
                pa.scalar(b"\n"),
            )
            starts_record = (bounds[:-1] > 0) | (not in_quotes)
            ends_record = end_states[bounds[1:] - 1] == 0
            position = (
                pa.repeat(file, len(texts)),
                pa.repeat(split_offset, len(texts)),
                line_offset + bounds[:-1],
            )
            yield pa.record_batch(
                [*position, texts, starts_record, ends_record],
                [*POSITION, "record", "opens", "closes"],
            )
            in_quotes = end_states[-1]
            line_offset = line_offset + len(batch)
