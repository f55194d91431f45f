"""Store a corpus as a single stream of token IDs in grammar-compressed shards with random access.

Each version of the output folder contains two Parquet tables. Each row of ``shards`` holds consecutive
whole documents: their IDs and lengths, and a Re-Pair grammar of their tokens. ``parts`` has one row per
write partition with its global token offset; a shard's ``offset`` is relative to its partition.

The grammar's three arrays (``rules``, expansion ``lengths`` and the ``sequence``) are uint32 values
stored as four byte planes, from least to most significant.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.errors import DataQualityError, SettingsError
from shelfcast.llm.arrays import start_offsets
from shelfcast.llm.frames import column, cache_per_worker, text_bytes
from shelfcast.llm.repair import Grammar, compress
from shelfcast.llm.tokenizer_files import parse_byte_level_bpe, read_tokenizer_file
from shelfcast.llm.word_cache import WordCachedTokenizer
from shelfcast.operators.lookup import Lookup
from shelfcast.sources.folders import Folder

_SHARD_SCHEMA = (
    "offset long, n_tokens long, crc32 long, doc_ids array<long>, doc_lengths array<long>, "
    "first_rule long, rules binary, lengths binary, sequence binary"
)
# Shards are few and large, so check the row group size after every row to keep row groups small for readers.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    shard_bytes: int = 4 << 20,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each document in full, append ``eos_token_id``, and publish shards in ascending document ID order.

    A shard is flushed once it holds ``shard_bytes`` of text; documents are never split, so it can exceed that.
    Null or empty text produces only the EOS token. Null IDs sort last, ties are broken by text hash, and
    duplicate rows are preserved. Other columns are ignored. Empty input produces no shards.
    """
    if not 0 <= eos_token_id < 1 << 24:
        raise SettingsError("end_id must be the id of a token")
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer_file(tokenizer_path)
    parse_byte_level_bpe(tokenizer_json)
    get_tokenizer = cache_per_worker(spark, WordCachedTokenizer, tokenizer_json)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, texts in _group_into_shards(batches, shard_bytes):
            token_ids, token_counts = get_tokenizer().encode(texts)
            token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_token_id)
            yield _build_shard_row(offset, doc_ids, token_counts + 1, token_ids)
            offset += len(token_ids)

    docs_df = documents.select(
        column(doc_id_col).cast("long").alias("doc_id"),
        text_bytes(text_col).alias("text"),
    )
    # Identical rows are interchangeable, so the last partition key can spread heavy duplicates across tasks.
    docs_df = docs_df.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = asc_nulls_last("doc_id"), "tie"
    shards = (
        docs_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    with Folder(spark, str(output_dir)).publish() as version_dir:
        shards_with_part = shards.withColumn("part", spark_partition_id())
        shards_with_part.write.options(**_PARQUET_OPTIONS).parquet(
            (version_dir / "shards").path
        )
        parts = (
            version_dir.read_table("shards")
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        version_dir.write_table(
            "parts", parts.select("part", part_start.alias("part_start"))
        )


def read_token_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document, with ``ids`` as little-endian uint32 bytes.

    ``start`` is the document's global token offset. The read fails if a shard's checksum does not match.
    """

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            token_ids = (
                _parse_grammar(shard)
                .extract(0, shard["n_tokens"])
                .astype("<u4", copy=False)
            )
            if zlib.crc32(token_ids) != shard["crc32"]:
                raise DataQualityError(
                    f"the shard at token {shard['start']} is damaged"
                )
            lengths = np.array(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + start_offsets(lengths),
                    "n_tokens": lengths,
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(
                            token_ids, start_offsets(lengths)[1:]
                        )
                    ],
                }
            )

    return _read_shards(spark, output_dir).mapInArrow(
        decompress_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, output_dir: str, start: int, stop: int
) -> DataFrame:
    """Return the token IDs at positions ``[start, stop)``, as one ``start, ids`` row per overlapping shard.

    Other shards are pruned by their stored ``part`` and ``offset``, and only the requested range is decompressed.
    """

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            token_ids = (
                _parse_grammar(shard).extract(local_start, local_stop).astype(np.int32)
            )
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [token_ids]}
            )

    overlaps_range = greatest("start", lit(start)) < least(
        expr("start + n_tokens"), lit(stop)
    )
    parts = Folder(spark, str(output_dir)).require_latest().read_table("parts")
    part_info = struct("part", "part_start")
    first, last = parts.agg(
        *(
            F.max(when(col("part_start") <= max(position, 0), part_info))
            for position in (start, stop)
        )
    ).first()
    (first_part, _), (last_part, last_start) = first or (0, 0), last or (0, 0)
    pruning_filter = f"part BETWEEN {first_part} AND {last_part} AND (part < {last_part} OR `offset` < {stop - last_start})"
    return (
        _read_shards(spark, output_dir)
        .filter(pruning_filter)
        .filter(overlaps_range)
        .mapInArrow(extract_range, "start long, ids array<int>")
    )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    doc_ids, texts, buffered_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            buffered_bytes += len(texts[-1]) + 16
            if buffered_bytes >= shard_bytes:
                yield doc_ids, texts
                doc_ids, texts, buffered_bytes = [], [], 0
    if doc_ids:
        yield doc_ids, texts


def _build_shard_row(
    offset: int, doc_ids: list[int], doc_lengths: np.ndarray, token_ids: np.ndarray
) -> pa.RecordBatch:
    def encode_byte_planes(values: np.ndarray) -> list[bytes]:
        return [values.astype("<u4").ravel().view(np.uint8).reshape(-1, 4).T.tobytes()]

    grammar = compress(token_ids)
    return pa.record_batch(
        {
            "offset": [offset],
            "n_tokens": [len(token_ids)],
            "crc32": [zlib.crc32(token_ids.astype("<u4", copy=False))],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_lengths": [doc_lengths],
            "first_rule": [grammar.first_rule],
            "rules": encode_byte_planes(grammar.rules),
            "lengths": encode_byte_planes(grammar.lengths),
            "sequence": encode_byte_planes(grammar.sequence),
        }
    )


def _parse_grammar(shard: dict[str, Any]) -> Grammar:
    def decode_byte_planes(field: str) -> np.ndarray:
        return (
            np.stack(np.split(np.frombuffer(shard[field], np.uint8), 4), axis=1)
            .ravel()
            .view("<u4")
        )

    return Grammar(
        shard["first_rule"],
        decode_byte_planes("rules").reshape(-1, 2),
        decode_byte_planes("lengths"),
        decode_byte_planes("sequence"),
    )


def _read_shards(spark: SparkSession, output_dir: str) -> DataFrame:
    version_dir = Folder(spark, str(output_dir)).require_latest()
    shards = Lookup(version_dir.read_table("parts"), ["part"]).join(
        version_dir.read_table("shards")
    )
    return shards.withColumn("start", col("part_start") + col("offset"))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (
        batch.slice(row_index, 1).to_pylist()[0]
        for batch in batches
        for row_index in range(len(batch))
    )
