"""Exact SentencePiece token counts, with large documents split into chunks that are encoded in parallel.

Why merging chunks is exact: a token sequence is the BPE encoding of its text if and only if each adjacent
pair of tokens is the encoding of that pair's text. If two overlapping chunks contain the same token at
the same offset, take the left chunk up to that token and the right chunk from that token onwards. Every
adjacent pair then occurs in one of two valid encodings, so the merged sequence is the correct encoding, and
the start of the common token is a boundary that is unaffected by the text on either side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    bool_and,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    inline_outer,
    lag,
    least,
    length,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from shelfcast.errors import SettingsError
from shelfcast.functions.logic import bind
from shelfcast.llm.frames import (
    fingerprint,
    cache_per_worker,
    unique_column_name,
    text_bytes,
    with_text_columns,
)
from shelfcast.llm.tokenizer_files import read_tokenizer_file
from shelfcast.operators.lookup import Lookup
from shelfcast.session import materialize
from shelfcast.sources.folders import stored

_WIDENING = 8

ModelLoader = Callable[[], SentencePieceProcessor]


def count_tokens(
    documents: DataFrame,
    model_path: str,
    text: str = "text",
    chunk_bytes: int = 32_768,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece BPE token count of each full text, excluding BOS and EOS tokens.

    Texts longer than ``chunk_bytes`` are split into chunks that extend ``overlap_bytes`` into adjacent
    chunks. If two adjacent chunks share no token, for example inside a long run of one character, the
    text is split again with a larger overlap. Neither setting affects the counts.

    Null and empty texts have 0 tokens. All rows are returned, including duplicates; empty input returns
    an empty DataFrame. An existing ``n_tokens`` column is replaced.
    """
    if not 0 < 2 * overlap_bytes <= chunk_bytes:
        raise SettingsError(
            "overlap_bytes must be positive and at most half of chunk_bytes"
        )
    model_proto = read_tokenizer_file(model_path)
    model = cache_per_worker(
        documents.sparkSession,
        lambda proto: SentencePieceProcessor(model_proto=proto),
        model_proto,
    )

    def count_unchunked(texts: pa.Array) -> list[list[int]]:
        return [
            [
                len(ids)
                for ids in model().encode_as_numpy(texts.to_pylist(), num_threads=1)
            ]
        ]

    is_large = coalesce(length(text_bytes(text)) > chunk_bytes, lit(False))
    small_df = with_text_columns(
        documents.filter(~is_large), text, "n_tokens long", count_unchunked
    )

    key_col = unique_column_name(documents, "key")
    count_col = unique_column_name(documents, "count")
    large_df = materialize(
        documents.filter(is_large).withColumn(key_col, fingerprint(text_bytes(text)))
    )
    texts = large_df.select(
        col(key_col).alias("key"), text_bytes(text).alias("content")
    ).dropDuplicates(["key"])
    count_lookup = Lookup(
        _count_in_chunks(texts, model, chunk_bytes, overlap_bytes).toDF(
            key_col, count_col
        ),
        [key_col],
    )
    return small_df.union(
        count_lookup.join(large_df)
        .withColumn("n_tokens", col(count_col))
        .drop(key_col, count_col)
    )


def _count_in_chunks(
    texts: DataFrame, model: ModelLoader, chunk_bytes: int, overlap: int
) -> DataFrame:
    """Return ``key, n_tokens`` for distinct texts. In the worst case, retries stop once a text fits in one chunk."""
    encode_schema = (
        "key binary, chunk long, n_tokens long, head array<long>, tail array<long>"
    )
    aligned_dfs = []
    while True:
        chunks_df = _cut(texts, chunk_bytes, overlap).repartition("key", "chunk")
        counts_df = stored(
            _merge_chunk_counts(
                chunks_df.mapInArrow(
                    partial(_encode, model, chunk_bytes, overlap), encode_schema
                )
            )
        )
        aligned_dfs.append(counts_df.filter("aligned").select("key", "n_tokens"))
        unaligned_df = counts_df.filter("not aligned")
        if unaligned_df.isEmpty():
            return reduce(DataFrame.union, aligned_dfs)
        texts = materialize(texts.join(unaligned_df, "key", "left_semi"))
        overlap *= _WIDENING
        chunk_bytes = max(chunk_bytes, 2 * overlap)


def _cut(texts: DataFrame, chunk_bytes: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks. Mid-character splits are safe: fragments match no token in the other chunk."""

    def split_into_chunks(content: Column) -> Column:
        def build_chunk(chunk_index: Column) -> Column:
            start = greatest(chunk_index * chunk_bytes - overlap, lit(0))
            stop = least((chunk_index + 1) * chunk_bytes + overlap, length(content))
            chunk_content = substring(
                content, (start + 1).cast("int"), (stop - start).cast("int")
            )
            return struct(
                chunk_index.alias("chunk"),
                start.alias("start"),
                chunk_content.alias("content"),
            )

        return transform(
            sequence(lit(0), ceil(length(content) / chunk_bytes) - 1), build_chunk
        )

    return texts.select("key", inline_outer(bind(col("content"), split_into_chunks)))


def _encode(
    model: ModelLoader,
    chunk_bytes: int,
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each chunk's tokens, and list the offset and id of those in its two overlap regions."""
    for batch in batches:
        counts, heads, tails = [], [], []
        for chunk_index, start, content in zip(
            batch["chunk"].to_pylist(), batch["start"].to_pylist(), batch["content"]
        ):
            encoding = model().encode_as_offset_mapping(content.as_py())
            token_starts, token_ends = (
                np.array(encoding["offsets"], np.int64).reshape(-1, 2).T + start
            )
            tokens = token_starts << 32 | np.array(encoding["ids"], np.int64)
            # Don't align on the first token (the model prepends a space) or on leading fallback bytes (empty spans).
            is_alignable = (token_ends > token_starts) & (np.arange(len(tokens)) > 0)
            counts.append(len(tokens))
            heads.append(
                np.where(is_alignable, tokens, -1)[
                    token_starts < chunk_index * chunk_bytes + overlap
                ]
            )
            tails.append(
                np.where(is_alignable, tokens, -2)[
                    token_starts >= (chunk_index + 1) * chunk_bytes - overlap
                ]
            )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "chunk": batch["chunk"],
                "n_tokens": counts,
                "head": heads,
                "tail": tails,
            }
        )


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum chunk token counts per text, splicing at each overlap's first common token to avoid double counting."""
    overlaps_df = chunks_df.withColumn(
        "left", lag("tail").over(Window.partitionBy("key").orderBy("chunk"))
    )
    common_token = get(array_intersect("left", "head"), 0)
    overcount = (
        size("left")
        - array_position("left", common_token)
        + array_position("head", common_token)
    )
    overlaps_df = overlaps_df.withColumn(
        "surplus", when(col("chunk") == 0, 0).otherwise(overcount)
    )
    return overlaps_df.groupBy("key").agg(
        F.sum(col("n_tokens") - col("surplus")).alias("n_tokens"),
        bool_and(col("surplus").isNotNull()).alias("aligned"),
    )
