import hashlib
import random
from itertools import islice, repeat

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.errors import SettingsError
from shelfcast.llm.bpe import decode_ids, encode_texts
from shelfcast.llm.bpe_transducer import (
    Decoder,
    Encoder,
    character_classes,
    sufficient_lookahead,
)
from shelfcast.llm.queries import BYTE_TOKENIZER, document_bpe_round_trip
from shelfcast.llm.tokenizer_files import parse_byte_level_bpe, read_tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_by_key, frame

TEXT_FRAGMENTS = [
    *"ast'1!. \n\té語😀\xa0",
    "re",
    "ll",
    "<|endoftext|>",
    "<|end",
    "th" * 150,
    " " * 200,
    "'" * 170,
    "語" * 160,
]


@pytest.fixture(scope="module")
def spec():
    return parse_byte_level_bpe(read_tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(spec):
    return Encoder(spec, character_classes())


def encode_in_chunks(encoder, text, step):
    chunks = (text[start : start + step] for start in range(0, len(text), step))
    return np.frombuffer(b"".join(encoder.encode(chunks)), np.int32).tolist()


def test_lookahead_accounts_for_leftward_merge_chains():
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    assert sufficient_lookahead([("a", "a"), ("aa", "aa")]) == 3
    with pytest.raises(SettingsError):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("step", [1, 7, 200, 10_000])
def test_chunked_encoding_matches_reference_on_edge_cases(encoder, library, step):
    for text in [*EDGE_CASE_TEXTS, generate_text(300, 0).replace(" ", "")]:
        assert encode_in_chunks(encoder, text, step) == library.encode(text).ids


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=14),
    st.integers(1, 300),
)
def test_chunked_encoding_matches_reference_on_arbitrary_text(
    encoder, library, fragments, step
):
    text = "".join(fragments)
    assert encode_in_chunks(encoder, text, step) == library.encode(text).ids


def test_encoder_buffer_stays_bounded_on_unbounded_word(encoder, library):
    consumed = []
    emitted = b"".join(
        islice(
            encoder.encode(
                consumed.append(chunk) or chunk for chunk in repeat("thereupon" * 5)
            ),
            200,
        )
    )
    buffered_chars = len("".join(consumed)) - len(
        library.decode(np.frombuffer(emitted, np.int32).tolist())
    )
    assert len(consumed) > 500 and buffered_chars < 4 * encoder.lookahead


def test_chunked_decoding_matches_reference_on_random_ids(spec, library):
    decoder, rng = Decoder(spec), random.Random(0)
    for _ in range(2000):
        ids = rng.choices(
            [*range(94, 256), 50256, 60_000, 47249, 1000], k=rng.randint(0, 9)
        )
        chunks = np.array_split(np.array(ids, np.int32), rng.randint(1, 5))
        assert "".join(decoder.decode(chunks)) == library.decode(
            ids, skip_special_tokens=False
        )


def test_round_trip_handles_edge_case_rows_and_column_name_collisions(spark, library):
    texts = [None, *EDGE_CASE_TEXTS, generate_text(100_000, 1)]
    df = documents(spark, texts, ids="old", computed="kept", **{"a.b": "dotted"})
    rows = decode_ids(
        encode_texts(df.union(df), BYTE_TOKENIZER), BYTE_TOKENIZER
    ).collect()
    expected = [
        (i, text, library.encode(text or "").ids, "kept", "dotted", text or "")
        for i, text in enumerate(texts)
    ]
    assert list(map(tuple, rows)) == expected * 2
    assert encode_texts(documents(spark, []), BYTE_TOKENIZER).collect() == []


def test_skips_null_and_unknown_ids_and_rejects_unsupported_tokenizers(spark):
    df = frame(
        spark,
        "n int, ids array<long>",
        [(0, None), (1, []), (2, [64, None, -1, 2**40, 65])],
    )
    assert collect_by_key(decode_ids(df, BYTE_TOKENIZER), "n", "decoded") == {
        0: "",
        1: "",
        2: "ab",
    }
    with pytest.raises(SettingsError):
        encode_texts(documents(spark, []), "word_bpe_49k.json")


def test_round_trip_query_matches_reference(spark, tiny, library):
    expected = {}
    for row in pq.read_table(f"{tiny}/documents.parquet").to_pylist():
        ids = library.encode(row["text"]).ids
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected[row["doc_id"]] = (len(ids), *digests)
    result_df = document_bpe_round_trip(spark, tiny)
    assert (
        collect_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
