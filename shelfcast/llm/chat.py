"""Format conversations as training text with a loss mask, using only native Spark expressions.

Turns are collected and sorted, consecutive turns with the same role are merged into a message, and the
messages are concatenated::

    <|role|>user<|text|>Hello<|more|>Anyone there?</s><|role|>assistant<|text|>Yes</s>

Control strings in a role or text are escaped with a backslash after their first character, and existing
backslashes are doubled. This prevents turn injection and lets ``parse_turns`` recover the input exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from shelfcast.errors import SettingsError
from shelfcast.functions.logic import bind, with_computed_columns
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranking import with_rows_before
from shelfcast.sources.folders import stored

TURNS_PER_PART = 1024

_CHUNK_CHARS = 1024
_FOLD_STEPS = 32
_SPANS = "array<struct<start:int,length:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message markers, additional reserved strings to escape, and the roles included in the loss mask."""

    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    more_mark: str = "<|more|>"
    end_mark: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if len(set(self.controls)) < len(self.controls) or any(
            len(control) < 2
            or "\\" in control
            or first_chars & set(control[1:])
            or any(
                other != control and other.startswith(control)
                for other in self.controls
            )
            for control in self.controls
        ):
            raise SettingsError(
                "control strings need two characters or more and no backslash, and may not overlap"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.role_mark,
            self.text_mark,
            self.more_mark,
            self.end_mark,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in ``text``."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Remove the escaping added by ``escape``."""
        return regexp_replace(text, r"\\(\\?)", "$1")


def format_parts(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, formatted, loss_spans``.

    Each part has at most ``turns_per_part`` turns, regardless of their numbering, so a very long conversation
    is split across tasks and rows. Parts are numbered from 0, and concatenating them in order gives the full
    conversation. ``loss_spans`` holds a zero-based start and a length, in code points of the part's
    ``formatted``, for every text whose role is in ``loss_roles``. Spans never include markers.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are retained. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    single_part_df, multi_part_df = _format(turns, template, turns_per_part)
    return single_part_df.union(multi_part_df)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format turns like ``format_parts``, but return one ``conv_id, formatted, loss_spans`` row per conversation.

    ``turns_per_part`` has no effect on the result. Only multi-part conversations need an extra shuffle.
    Each conversation must fit in one row; if one might not, use ``format_parts`` instead.
    """
    single_part_df, multi_part_df = _format(turns, template, turns_per_part)
    sorted_parts = sort_array(collect_list(struct("part", "formatted", "loss_spans")))
    grouped_df = multi_part_df.groupBy("conv_id").agg(sorted_parts.alias("segments"))
    return single_part_df.drop("part").union(
        grouped_df.select("conv_id", *_concat_segments(col("segments")))
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into its original turns, as an array of ``role, text`` structs."""

    def split(text: Column, marker: str) -> Column:
        return F.split(text, re.escape(marker))

    def parse_message(fields: Column) -> Column:
        role = template.unescape(
            substr(fields[0], lit(len(template.role_mark) + 1))
        ).alias("role")
        texts = split(fields[1], template.more_mark)
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    messages = array_remove(split(formatted, template.end_mark), "")
    return flatten(
        transform(
            messages,
            lambda message: bind(split(message, template.text_mark), parse_message),
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(chunks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_chunk = floor(span["start"] / _CHUNK_CHARS)
            offset = span["start"] % _CHUNK_CHARS
            num_chunks = ceil((offset + span["length"]) / _CHUNK_CHARS)
            enclosing_text = array_join(
                F.slice(chunks, first_chunk.cast("int") + 1, num_chunks.cast("int")), ""
            )
            return substring(enclosing_text, offset + 1, span["length"])

        return array_join(transform(loss_spans, extract_span), "")

    # substring scans from the start of its input, so chunk the text first to keep each scan short.
    chunks = regexp_extract_all(formatted, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    return ChatTemplate.unescape(bind(chunks, concat_spans))


def _format(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return the formatted parts of single-part and multi-part conversations as separate DataFrames."""
    if turns_per_part < 1:
        raise SettingsError("turns_per_part must be positive")
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turn_struct = struct(isnull("turn").alias("unnumbered"), "turn", role, text).alias(
        "said"
    )
    keyed_df = turns.select(struct("conv_id").alias("key"), "conv_id", turn_struct)
    long_convs = Lookup(
        keyed_df.groupBy("key").count().filter(col("count") > turns_per_part), ["key"]
    )
    sorted_turns = sort_array(collect_list("said")).alias("turns")

    null_role = lit(None).cast("string")
    short_df = (
        long_convs.join(keyed_df, "left")
        .filter(isnull("count"))
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    short_df = short_df.withColumns(
        {"part": lit(0).cast("long"), "role_before": null_role, "role_after": null_role}
    )
    adjacent_roles = (F.max(name).alias(name) for name in ("role_before", "role_after"))
    long_df = (
        _assign_parts(long_convs.join(keyed_df), turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sorted_turns, *adjacent_roles)
    )
    return _render_parts(short_df, template), _render_parts(long_df, template)


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part``, and add boundary rows with each part's ``role_before`` and ``role_after``."""
    # Identical turns are interchangeable, so break ties by partition ID to spread heavy duplicates across tasks.
    salted_df = df.select("conv_id", "said", spark_partition_id().alias("origin"))
    ranked_df = stored(with_rows_before(salted_df, ["conv_id"], ["said", "origin"]))
    position = col("rows_before")
    role = col("said.role")
    part = call_function("div", position, lit(turns_per_part))
    last_turns_df = ranked_df.filter(
        ((position + 1) % turns_per_part == 0) & (position + 1 < col("group_rows"))
    )
    first_turns_df = ranked_df.filter((position % turns_per_part == 0) & (position > 0))
    before_df = last_turns_df.select(
        "conv_id", (part + 1).alias("part"), role.alias("role_before")
    )
    after_df = first_turns_df.select(
        "conv_id", (part - 1).alias("part"), role.alias("role_after")
    )
    turns_df = ranked_df.select("conv_id", part.alias("part"), "said")
    return turns_df.unionByName(before_df, allowMissingColumns=True).unionByName(
        after_df, allowMissingColumns=True
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each part's text and loss spans. A message spanning parts opens in the first and closes in the last."""

    def render_messages(messages: Column) -> Column:
        def render_message(message: Column, index: Column) -> Column:
            continues_from_prev = (index == 0) & message["role"].eqNullSafe(
                col("role_before")
            )
            continues_in_next = (index == size(messages) - 1) & message[
                "role"
            ].eqNullSafe(col("role_after"))
            return _render_segments(
                message, template, continues_from_prev, continues_in_next
            )

        return flatten(transform(messages, render_message))

    segments = bind(_merge_consecutive_turns(col("turns")), render_messages)
    return with_computed_columns(parts, segments=segments).select(
        "conv_id", "part", *_concat_segments(col("segments"))
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge sorted turns into messages by finding the start index of each same-role run, then slicing once."""

    def append_run_start(starts: Column, index: Column) -> Column:
        is_same_role = get(turns, index - 1)["role"] == turns[index]["role"]
        return when(is_same_role, starts).otherwise(array_append(starts, index))

    def slice_messages(starts: Column) -> Column:
        def build_message(start: Column, index: Column) -> Column:
            run = F.slice(
                turns, start + 1, coalesce(get(starts, index + 1), size(turns)) - start
            )
            return struct(
                turns[start]["role"].alias("role"), run["text"].alias("texts")
            )

        return transform(starts, build_message)

    index_chunks = _chunk_array(transform(turns, lambda _, index: index))
    starts = transform(
        index_chunks,
        lambda chunk: aggregate(chunk, F.array().cast("array<int>"), append_run_start),
    )
    return bind(flatten(starts), slice_messages)


def _chunk_array(values: Column) -> Column:
    """Split an array into chunks to aggregate separately, since each aggregation step copies the accumulator."""

    def slice_chunks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(_FOLD_STEPS))
        return transform(starts, lambda start: F.slice(array, start, _FOLD_STEPS))

    return bind(values, slice_chunks)


def _exclusive_prefix_sums(values: Column) -> Column:
    """Return the sum of the preceding elements for each element of an integer array."""

    def scan(chunk: Column, offset: Column) -> Column:
        sums = aggregate(
            chunk,
            F.array(offset),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(sums, 1, size(chunk))

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda acc, x: acc + x)
        )
        return flatten(zip_with(chunks, scan(totals, lit(0)), scan))

    return bind(_chunk_array(values), scan_chunks)


def _render_segments(
    message: Column,
    template: ChatTemplate,
    continues_from_prev: Column,
    continues_in_next: Column,
) -> Column:
    """Render each text of a message as a segment with its markers and a segment-relative loss span."""
    header = concat(
        lit(template.role_mark),
        template.escape(message["role"]),
        lit(template.text_mark),
    )

    def render_segment(text: Column, index: Column) -> Column:
        prefix = when((index == 0) & ~continues_from_prev, header).otherwise(
            template.more_mark
        )
        suffix = when(
            (index == size(message["texts"]) - 1) & ~continues_in_next,
            template.end_mark,
        ).otherwise("")
        span = struct(length(prefix).alias("start"), length(text).alias("length"))
        spans = when(
            message["role"].isin(*template.loss_roles), F.array(span)
        ).otherwise(F.array().cast(_SPANS))
        return struct(
            concat(prefix, text, suffix).alias("formatted"), spans.alias("loss_spans")
        )

    return transform(
        transform(message["texts"], lambda text: template.escape(text)), render_segment
    )


def _concat_segments(segments: Column) -> tuple[Column, Column]:
    """Concatenate the text of consecutive segments and offset their loss spans to match."""

    def shift_spans(segment: Column, offset: Column) -> Column:
        return transform(
            segment["loss_spans"],
            lambda span: span.withField("start", span["start"] + offset),
        )

    offsets = _exclusive_prefix_sums(
        transform(segments, lambda segment: length(segment["formatted"]))
    )
    spans = flatten(zip_with(segments, offsets, shift_spans))
    return array_join(segments["formatted"], "").alias("formatted"), spans.alias(
        "loss_spans"
    )
