"""Byte-level BPE encoding and decoding of DataFrames, in a single pass without a shuffle.

The output matches the ``tokenizers`` library with no special tokens added or skipped: a special token
that appears literally in the text is encoded as that token's id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from shelfcast.llm.arrays import list_array
from shelfcast.llm.bpe_transducer import Decoder, Encoder, character_classes
from shelfcast.llm.frames import (
    column,
    cache_per_worker,
    with_batch_columns,
    with_text_columns,
)
from shelfcast.llm.tokenizer_files import parse_byte_level_bpe, read_tokenizer_file

_CHUNK_LENGTH = 16_384
_DECODE_BATCH_ROWS = 256


def encode_texts(
    df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, replacing any existing ``ids`` column.

    Null or empty text produces an empty list. Texts of any length are streamed to the encoder in chunks.
    All rows are preserved, including duplicates, and empty input produces empty output.
    """
    get_codec = _make_codec_loader(df.sparkSession, tokenizer_path)
    return with_text_columns(
        df, text_col, "ids array<int>", lambda texts: [_encode(get_codec()[0], texts)]
    )


def decode_ids(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each list of token ids.

    A null or empty list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes become U+FFFD. All rows are preserved, and any existing ``decoded`` column is replaced.
    """
    get_codec = _make_codec_loader(df.sparkSession, tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> Iterator[list[list[str]]]:
        return (
            [_decode(get_codec()[1], chunk)]
            for chunk in _iter_chunks(id_lists, _DECODE_BATCH_ROWS)
        )

    id_lists = coalesce(column(ids_col), array()).try_cast("array<int>")
    return with_batch_columns(df, id_lists, "decoded string", decode_batch)


def encode_and_decode(
    df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` without serializing the ids to Spark and back in between.

    Null or empty text has no ids and decodes to an empty string. Texts are never truncated. All rows are preserved,
    and any existing ``ids`` and ``decoded`` columns are replaced. Empty input produces empty output.
    """
    get_codec = _make_codec_loader(df.sparkSession, tokenizer_path)

    def round_trip(texts: pa.Array) -> list:
        encoder, decoder = get_codec()
        ids = _encode(encoder, texts)
        return [ids, _decode(decoder, ids)]

    return with_text_columns(df, text_col, "ids array<int>, decoded string", round_trip)


def _make_codec_loader(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], tuple[Encoder, Decoder]]:
    def build_codec(content: bytes, char_classes: tuple) -> tuple[Encoder, Decoder]:
        spec = parse_byte_level_bpe(content)
        return Encoder(spec, char_classes), Decoder(spec)

    content = read_tokenizer_file(tokenizer_path)
    parse_byte_level_bpe(content)
    return cache_per_worker(spark, build_codec, content, character_classes())


def _iter_chunks(sequence: Sequence, chunk_size: int = _CHUNK_LENGTH) -> Iterator:
    return (
        sequence[start : start + chunk_size]
        for start in range(0, len(sequence), chunk_size)
    )


def _encode(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    packed = [
        b"".join(encoder.encode(_iter_chunks(text.decode())))
        for text in texts.to_pylist()
    ]
    return list_array(
        np.frombuffer(b"".join(packed), np.int32), [len(ids) // 4 for ids in packed]
    )


def _decode(decoder: Decoder, id_lists: pa.ListArray) -> list[str]:
    return [
        "".join(decoder.decode(_iter_chunks(ids.values.drop_null().to_numpy())))
        for ids in id_lists
    ]
