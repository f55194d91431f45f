import base64
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfcast.llm import quality
from shelfcast.llm.quality import assess_quality, drop_low_quality
from shelfcast.llm.queries import document_quality
from shelfcast.llm.queries_sql import DOCUMENT_WORD_MEASURES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_by_key, get_executed_plan, frame

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def by_brute_force(text):
    content = (text or "").encode()
    tokens = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    n_symbols = sum(map(content.count, b"#*$%&|<>"))
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "é#\n", "\n", " \r\n", "\xa0", "\x1c", "<>\x0b"]
    noise = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    boundary_texts = [" ".join(words(count, 1) + words(5, 1)) for count in (45, 44)]
    texts = [
        *boundary_texts,
        None,
        *EDGE_CASE_TEXTS,
        *["a a a a a"] * 3,
        "a a a a a a",
        *noise,
        generate_text(300_000, 0) * 2,
    ]
    actual = collect_by_key(
        assess_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == dict(enumerate(map(by_brute_force, texts)))
    assert (actual[0][-1], actual[1][-1]) == (False, True)


def test_bands_reject_templates_blobs_and_mixed_content_regardless_of_script(spark):
    # Synthetic data: a filled-in template and an encoded blob, neither containing a repeated n-gram.
    template = " ".join(
        f"catalogue-entry-number {number} temporarily-unavailable"
        for number in range(400)
    )
    blob = base64.encodebytes(random.Random(0).randbytes(15_000)).decode()
    non_latin_text = generate_text(3000, 0).translate(
        {code: code + 0xE01 - 97 for code in range(97, 123)}
    )
    cases = [
        (generate_text(12, 0), None),
        (generate_text(3000, 0), None),
        (non_latin_text, None),
        (generate_text(20_000, 0) + blob, None),
        (template, "repetitive"),
        (blob, "incompressible"),
        (template + blob, "odd_chunks"),
        (None, "too_few_words"),
        ("round and round it goes " * 9, "repeated_words"),
    ]
    actual = collect_by_key(
        assess_quality(documents(spark, [text for text, _ in cases])),
        "doc_id",
        "reason",
        "kept",
    )
    assert actual == {
        doc_id: (reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    }


def test_bands_are_fitted_per_language_and_source_and_ignore_duplicates(spark):
    # Synthetic data: symbol-heavy text and random noise. Both fall within the hard limits.
    def make_symbol_text(seed, n_words=400):
        return " ".join(f"{word}##" for word in words(n_words, seed))

    rng = random.Random(0)
    noise = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=5))
        for _ in range(500)
    )
    valid = [(generate_text(300 + 5 * seed, seed), "en", "web") for seed in range(120)]
    valid += [(make_symbol_text(seed), "en", "manuals") for seed in range(200, 230)]
    valid += [(make_symbol_text(seed), None, "web") for seed in range(300, 330)] + [
        (make_symbol_text(0), "rare", "web")
    ]
    valid += [
        (generate_text(450 + seed % 100, seed), "en", None) for seed in range(400, 500)
    ]
    cases = [(row, None) for row in valid] + [
        ((make_symbol_text(0), "en", "web"), "repetitive")
    ] * 300
    cases += [
        ((noise, "en", "web"), "incompressible"),
        ((make_symbol_text(1, 700), "en", "small"), "repetitive"),
    ]
    df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, (row, _) in enumerate(cases)],
    )
    assessed_df = assess_quality(df)
    actual = collect_by_key(assessed_df, "doc_id", "reason")
    assert actual == {doc_id: reason for doc_id, (_, reason) in enumerate(cases)}
    assert "Exchange hashpartitioning" not in get_executed_plan(assessed_df)


@pytest.fixture(scope="module")
def judged(spark, data_root):
    return document_quality(spark, str(data_root / "sf0.1"))


def test_subset_rejections_approximate_full_corpus_rejections(spark, data_root, judged):
    subset_df = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").filter(
        "doc_id < 150"
    )
    is_outlier = "doc_id < 150 AND NOT base_failed AND NOT kept"
    actual, expected = (
        {r.doc_id for r in df.filter(is_outlier).collect()}
        for df in (assess_quality(subset_df), judged)
    )
    assert len(expected) >= 8 and len(actual ^ expected) <= 2


def test_bulk_near_duplicates_are_rejected_without_skewing_bands(
    spark, data_root, judged
):
    rows = pq.read_table(data_root / "sf0.1/documents.parquet").to_pylist()
    before = collect_by_key(judged, "doc_id", "reason")
    spam = next(
        row
        for row in rows
        if before[row["doc_id"]] == "repetitive" and row["n_chars"] > 4000
    )
    near_dups = [
        spam | {"doc_id": -n, "text": f"{spam['text']} {n}", "source": "flood"}
        for n in range(1, 1501)
    ]
    after = collect_by_key(
        assess_quality(frame(spark, DOCUMENTS_SCHEMA, rows + near_dups).repartition(8)),
        "doc_id",
        "reason",
    )
    assert {after[row["doc_id"]] for row in near_dups} == {"repetitive"}
    assert sum(after[doc_id] != reason for doc_id, reason in before.items()) <= 1


def test_rejects_most_low_quality_documents_and_keeps_clean_ones(
    spark, data_root, judged
):
    labelled_df = judged.join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id"
    )
    counts = Counter(
        map(
            tuple,
            labelled_df.filter("not base_failed").select("quality", "kept").collect(),
        )
    )
    assert counts[0, False] > 2 * counts[0, True]
    assert counts[1, False] < 0.001 * counts[1, True]


def test_filter_preserves_rows_and_columns_in_single_pass(spark, monkeypatch):
    df = documents(
        spark, [generate_text(50, 0), "", None], kept="mine", row="mine", N_WORDS="mine"
    )
    filtered_df = drop_low_quality(df.union(df))
    assert (
        list(map(tuple, filtered_df.collect()))
        == [(0, generate_text(50, 0), "mine", "mine", "mine")] * 2
    )
    n_measured = spark.sparkContext.accumulator(0)
    measure = quality._measure
    monkeypatch.setattr(
        quality,
        "_measure",
        lambda rules, texts: n_measured.add(len(texts)) or measure(rules, texts),
    )
    assert (
        "Exchange hashpartitioning" not in get_executed_plan(drop_low_quality(df))
        and n_measured.value == 3
    )
    assert collect_by_key(assess_quality(df), "doc_id", "n_words", "kept") == {
        0: (50, True),
        1: (0, False),
        2: (0, False),
    }
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_bands_keep_clean_documents(spark, small, sql):
    result_df = document_quality(spark, small)
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS), sql(DOCUMENT_WORD_MEASURES)
    )
    clean_df = result_df.join(
        spark.read.parquet(f"{small}/labels.parquet").filter("quality = 1"), "doc_id"
    )
    assert {row.kept for row in clean_df.filter("not base_failed").collect()} == {True}
