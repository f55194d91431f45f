import zlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import word_cache
from shelfcast.llm.queries import BYTE_TOKENIZER, token_shard_round_trip
from shelfcast.llm.repair import MIN_USES, compress
from shelfcast.llm.token_shards import (
    read_token_documents,
    read_token_range,
    write_token_shards,
)
from shelfcast.llm.tokenizer_files import read_tokenizer_file
from shelfcast.sources.folders import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_by_key, frame, latest

TEXT_FRAGMENTS = [*"as'.,1 \n\té語\xa0\u2003", "<|endoftext|>"]


@pytest.fixture(scope="module")
def cached():
    return word_cache.WordCachedTokenizer(read_tokenizer_file(BYTE_TOKENIZER))


def assert_encoding_matches_library(tokenizer, reference, texts):
    ids, counts = tokenizer.encode([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        reference.encode(t).ids for t in texts
    ]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 70_000]), min_size=1, max_size=40),
    st.integers(1, 30),
    st.data(),
)
def test_grammar_extract_matches_original_ids_for_any_range(pattern, repeats, data):
    ids = pattern * repeats
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    grammar = compress(np.array(ids))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_compress_prefers_more_frequent_overlapping_pair_and_nests_rules():
    grammar = compress(
        np.array(
            [
                n
                for filler in range(10, 14)
                for n in (1, 2, 3, filler, 2, 3, filler + 10)
            ]
        )
    )
    assert grammar.rules.tolist() == [
        [2, 3],
        [1, grammar.first_rule],
    ] and grammar.lengths.tolist() == [2, 3]
    pattern = np.random.default_rng(0).integers(0, 50_000, 500)
    for ids in (np.zeros(100_000), np.tile(pattern, 200)):
        grammar = compress(ids)
        assert len(grammar.sequence) + grammar.rules.size < 0.03 * len(ids)


@pytest.mark.parametrize("vocabulary", [2, 300, 50_000])
def test_compress_replaces_all_frequent_pairs_when_repeats_are_sparse(vocabulary):
    rng = np.random.default_rng(0)
    pattern = rng.integers(0, vocabulary, 200)
    ids = np.concatenate(
        [
            part
            for n in range(4)
            for part in (pattern, rng.integers(0, vocabulary, 50_000 + n))
        ]
    )
    grammar = compress(ids)
    runs = [
        (symbol, len(list(run))) for symbol, run in groupby(grammar.sequence.tolist())
    ]
    pair_counts = Counter(pairwise(symbol for symbol, _ in runs))
    for symbol, length in runs:
        pair_counts[symbol, symbol] += length // 2
    assert max(pair_counts.values()) < MIN_USES
    assert np.array_equal(grammar.extract(0, len(ids)), ids)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12), min_size=1, max_size=4
    )
)
def test_word_cache_does_not_change_token_ids(cached, library, texts):
    assert_encoding_matches_library(cached, library, list(map("".join, texts)))


def test_word_cache_respects_size_limit(cached, library, monkeypatch):
    monkeypatch.setattr(word_cache, "_KNOWN_BYTES", 3000)
    for seed in (0, 1, 0, 2, 1):
        assert_encoding_matches_library(
            cached, library, [generate_text(400, seed), *EDGE_CASE_TEXTS]
        )
        assert cached._words.nbytes <= 3000


def test_shards_round_trip_edge_cases_in_id_order_and_support_range_reads(
    spark, out, library
):
    rows = [
        (-5, None),
        *enumerate(EDGE_CASE_TEXTS),
        *[(40, "twice over")] * 2,
        (50, generate_text(60_000, 0)),
        (None, "no id"),
    ]
    df = frame(
        spark, "doc_id long, text string, tie string, start string", rows[::-1]
    ).repartition(3)
    write_token_shards(df, out, BYTE_TOKENIZER, shard_bytes=100)

    expected, stream = [], []
    for doc_id, text in rows:
        ids = [*library.encode(text or "").ids, 0]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert (
        list(map(tuple, read_token_documents(spark, out).orderBy("start").collect()))
        == expected
    )
    for start, stop in (
        (3, 2500),
        (90_000, 90_007),
        (len(stream) - 2, len(stream) + 9),
        (5, 5),
    ):
        chunks = read_token_range(spark, out, start, stop).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:stop]


def test_handles_empty_input_and_raises_on_corrupt_shard(spark, out):
    write_token_shards(documents(spark, []), out, BYTE_TOKENIZER)
    assert read_token_documents(spark, out).collect() == []

    write_token_shards(documents(spark, ["some words"]), out, BYTE_TOKENIZER)
    valid_version = latest(spark, out)
    shards = valid_version.read_table("shards").toArrow()
    # Deliberately corrupt each shard by changing its first symbol.
    corrupt_rows = [
        row | {"sequence": b"\x01" + row["sequence"][1:]} for row in shards.to_pylist()
    ]
    with Folder(spark, str(out)).publish() as version:
        version.write_table(
            "shards",
            spark.createDataFrame(pa.Table.from_pylist(corrupt_rows, shards.schema)),
        )
        version.write_table("parts", valid_version.read_table("parts"))
    with pytest.raises(Exception, match="is damaged"):
        read_token_documents(spark, out).collect()


def test_query_matches_reference_tokenizer(spark, small, library):
    table = pq.read_table(f"{small}/documents.parquet").sort_by("doc_id")
    expected, start = {}, 0
    for doc_id, encoding in zip(
        table["doc_id"].to_pylist(),
        library.encode_batch_fast(table["text"].to_pylist()),
    ):
        ids = np.array([*encoding.ids, 0], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert (
        collect_by_key(
            token_shard_round_trip(spark, small),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
