import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from shelfcast.errors import SettingsError
from shelfcast.llm import token_counts
from shelfcast.llm.queries import PIECE_MODEL, document_token_counts
from shelfcast.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, tokenizer_path
from tests.support import collect_by_key, frame


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


def test_counts_are_exact_with_small_chunks_and_overlap_grows_on_misalignment(
    spark, model, monkeypatch
):
    overlaps, original_cut = [], token_counts._cut
    monkeypatch.setattr(
        token_counts,
        "_cut",
        lambda *args: overlaps.append(args[2]) or original_cut(*args),
    )
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("ab  \né𠀀=t", k=rng.randint(60, 900))) for _ in range(150)
    ]
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *(text * 9 for text in EDGE_CASE_TEXTS[:7]),
        generate_text(3000, 0),
        *noise,
    ]
    counts = collect_by_key(
        count_tokens(documents(spark, texts), PIECE_MODEL, "text", 64, 8),
        "doc_id",
        "n_tokens",
    )
    assert counts == {
        doc_id: len(model.encode(text or "")) for doc_id, text in enumerate(texts)
    }
    assert overlaps[:2] == [8, 64]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, model):
    long_text = generate_text(200_000, 2)
    rows = [
        (None, long_text, "k", "c", "old"),
        (None, long_text, "k", "c", "old"),
        (1, "short", None, None, None),
    ] * 2
    df = frame(
        spark,
        "doc_id long, text string, key string, computed string, n_tokens string",
        rows,
    )
    result_df = count_tokens(df, PIECE_MODEL)
    assert result_df.columns == df.columns
    expected = [(None, "k", "c", len(model.encode(long_text)))] * 4 + [
        (1, None, None, 1)
    ] * 2
    assert (
        list(map(tuple, result_df.drop("text").orderBy("doc_id").collect())) == expected
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert count_tokens(documents(spark, []), PIECE_MODEL).collect() == []
    with pytest.raises(SettingsError):
        count_tokens(documents(spark, []), PIECE_MODEL, chunk_bytes=10, overlap_bytes=6)
    with pytest.raises(SettingsError):
        count_tokens(documents(spark, []), "absent.model")


def test_query_matches_sentencepiece(spark, small, model):
    expected = {}
    for row in pq.read_table(f"{small}/documents.parquet").to_pylist():
        n_tokens = len(model.encode(row["text"]))
        expected[row["doc_id"]] = (len(row["text"].encode()), n_tokens, n_tokens > 4096)
    assert (
        collect_by_key(
            document_token_counts(spark, small),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )
