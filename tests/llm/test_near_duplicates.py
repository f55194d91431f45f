import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import hot_groups, near_duplicates
from shelfcast.llm.arrays import GOLDEN_GAMMA, mix_bits
from shelfcast.llm.components import connected_components
from shelfcast.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from shelfcast.llm.probminhash import (
    Shingles,
    probability_jaccard,
    signatures,
    weighted_shingles,
)
from shelfcast.llm.queries import document_duplicate_classes
from shelfcast.operators import lookup
from tests.llm.corpus import documents, generate_text, words
from tests.support import collect_by_key, frame


def weights_of(text):
    tokens = (text or "").lower().encode().split()
    counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x, y):
    weight_pairs = Counter(
        (x.get(key, 0), y.get(key, 0)) for key in x.keys() | y.keys()
    )
    shared = ((a, b, count) for (a, b), count in weight_pairs.items() if a and b)
    return sum(
        count / sum(n * max(u / a, v / b) for (u, v), n in weight_pairs.items())
        for a, b, count in shared
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low != high
            else labels
        )
    return labels


def brute_force_clusters(texts):
    weights = list(map(weights_of, texts))
    hashes = [set(map(hash, doc_weights)) for doc_weights in weights]
    candidates = (
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if not hashes[i].isdisjoint(hashes[j])
    )
    edges = (
        pair
        for pair in candidates
        if reference_probability_jaccard(*(weights[i] for i in pair)) >= 0.8 - 1e-9
    )
    return label_connected_components(range(len(texts)), edges)


def compute_shingles(*texts):
    return weighted_shingles(pa.array([text.encode() for text in texts]), 5)


def mutate_tokens(tokens, n_edits, seed):
    mutated = list(tokens)
    for i, position in enumerate(
        random.Random(seed).sample(range(len(mutated)), n_edits)
    ):
        mutated[position] = f"edit{seed}x{i}"
    return mutated


def test_probability_jaccard_matches_reference():
    rng = random.Random(0)
    for _ in range(50):
        left, right = (
            " ".join(rng.choices("ab", k=rng.randint(1, 80))) for _ in range(2)
        )
        expected = reference_probability_jaccard(*map(weights_of, (left, right)))
        assert probability_jaccard(*compute_shingles(left, right)) == pytest.approx(
            expected
        )


def test_signature_collision_rate_approximates_probability_jaccard():
    keys = np.sort(mix_bits(np.arange(40, dtype=np.uint64)))
    left, right = (
        Shingles(keys, np.random.default_rng(seed).dirichlet(np.ones(40)))
        for seed in (1, 2)
    )
    minhashes = signatures([left, right], 20_000)
    assert probability_jaccard(left, right) < 0.7
    assert (minhashes[0] == minhashes[1]).mean() == pytest.approx(
        probability_jaccard(left, right), abs=0.012
    )


def test_early_stopping_does_not_change_signatures():
    shingle_sets = compute_shingles(
        "one", generate_text(9, 0), generate_text(300, 1) + " and so on and on" * 20
    )
    for shingles, signature in zip(shingle_sets, signatures(shingle_sets, 16)):
        bits = mix_bits(
            shingles.keys + GOLDEN_GAMMA * np.arange(1, 501, dtype=np.uint64)[:, None]
        )
        times = (
            np.cumsum(-np.log(((bits >> 32) + 0.5) / 2**32), axis=0) / shingles.weights
        )
        slots = (bits & 0xFFFFFFFF) * 16 >> 32
        assert list(signature) == [
            shingles.keys[np.where(slots == i, times, np.inf).min(axis=0).argmin()]
            for i in range(16)
        ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(900, 999)),
        (5000, 5000),
    ]
    edges += [tuple(rng.sample(range(1000, 1300), 2)) for _ in range(200)]
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_by_key(
        connected_components(frame(spark, "a long, b long", edges * 2)), "node", "root"
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


@pytest.mark.parametrize("hot_rows", [hot_groups.MIN_HOT_ROWS, 4])
def test_clusters_match_brute_force_with_small_blocks(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(hot_groups, "MIN_HOT_ROWS", hot_rows)
    original, prefix = words(120, 0), words(90, 1)
    variants = [mutate_tokens(original, 1 + seed % 5, seed) for seed in range(90)]
    chain = [words(100, 2)]
    for seed in range(12):
        chain.append(mutate_tokens(chain[-1], 2, 100 + seed))
    prefixed = [prefix + words(10 + seed % 30, 200 + seed) for seed in range(70)]
    at_threshold = [words(54, 3), words(44, 3), words(54, 4), words(43, 4)]
    texts = [
        " ".join(tokens)
        for tokens in (*variants, original, *chain, *prefixed, *at_threshold)
    ]
    expected = brute_force_clusters(texts)
    assert [
        expected[len(texts) - offset] == len(texts) - offset for offset in (3, 1)
    ] == [False, True]
    clusters_df = near_duplicate_classes(
        documents(spark, texts), Similarity(block_shingles=3000)
    )
    assert collect_by_key(clusters_df, "doc_id", "class_id") == expected


def test_candidates_below_threshold_are_not_reverified_per_lsh_band(spark, monkeypatch):
    template, rng = words(200, 6), random.Random(6)
    field_sets = [set(rng.sample(range(5, 195, 5), 4)) for _ in range(4000)]
    texts = [
        " ".join(
            f"field{i}" if i in fields else word for i, word in enumerate(template)
        )
        for fields in field_sets
    ]
    # Each suffix is used eight times so that no document can be pruned based on shingles unique to it.
    suffixes = [generate_text(14, 1000 + i % 500) for i in range(4000)]
    texts = [f"{text} {suffix}" for text, suffix in zip(texts, suffixes)]
    verify = near_duplicates._verify
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    actual = collect_by_key(
        near_duplicate_classes(documents(spark, texts)), "doc_id", "class_id"
    )

    shingle_ids = {}
    shingle_matrix = np.zeros((len(texts), 10_000), np.float32)
    for row, text in zip(shingle_matrix, texts):
        row[
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in weights_of(text)
            ]
        ] = 1
    overlap = shingle_matrix @ shingle_matrix.T
    sizes = shingle_matrix.sum(axis=1)
    edges = np.argwhere(
        np.triu(5 * overlap >= 4 * (sizes + sizes[:, None] - overlap), 1)
    ).tolist()
    assert actual == label_connected_components(range(len(texts)), edges)
    assert sum(candidate_counts) < 20 * len(texts)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_doc_tokens = words(150_000, 5)
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \n", "a"),
        (4, "Two words", "b"),
        (4, "Two words", "a"),
        (4, "Two words", "a"),
        (None, "two  WORDS", "a"),
        (4, "same id but another text", "a"),
        (None, "nobody names me", "a"),
        (8, " ".join(long_doc_tokens), "a"),
        (7, " ".join(mutate_tokens(long_doc_tokens, 50, 0)), None),
    ]
    df = frame(spark, "doc_id long, text string, node string, class string", rows)
    actual = Counter(map(tuple, near_duplicate_classes(df).collect()))
    blank_docs = [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    short_docs = [*[(4, 4, 4)] * 3, (None, 4, 4)]
    assert actual == Counter(
        [*blank_docs, *short_docs, (4, 4, 1), (None, None, 1), (8, 7, 2), (7, 7, 2)]
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        rows[i][:2] for i in (0, 3, 7, 8, 10)
    )


def test_keeps_one_row_per_cluster_when_duplicates_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    hot_text, duplicated, unique = (generate_text(60, seed) for seed in range(3))
    rows = [
        *((i, hot_text) for i in range(10, 400)),
        (9, f"{hot_text} more"),
        *[(1, duplicated)] * 3,
        (2, unique),
    ]
    deduped_df = drop_near_duplicates(frame(spark, "doc_id long, text string", rows))
    assert sorted(map(tuple, deduped_df.collect())) == [
        (1, duplicated),
        (2, unique),
        (9, f"{hot_text} more"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_duplicate_classes_query_matches_brute_force(spark, small):
    texts = (
        pq.read_table(f"{small}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = brute_force_clusters(texts)
    assert len(set(expected.values())) < len(set(texts)) < len(texts)
    assert (
        collect_by_key(document_duplicate_classes(spark, small), "doc_id", "class_id")
        == expected
    )
