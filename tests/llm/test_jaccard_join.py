import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import jaccard_join
from shelfcast.llm.count_tree import CountTree, count_vectors
from shelfcast.llm.jaccard_join import JaccardJoin, JaccardSettings
from shelfcast.llm.queries import document_jaccard_components
from shelfcast.llm.shingle_sets import group_keys, shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import collect_by_key, frame


def shingles(text, width=3):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_join(texts, percent=90):
    """Return each document's shingle count and component ID, and each edge's intersection and union sizes."""
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = {}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(sorted(texts), 2):
        sizes = len(sets[left]), len(sets[right])
        overlap = (
            len(sets[left] & sets[right])
            if 100 * min(sizes) >= percent * max(sizes)
            else 0
        )
        if overlap and 100 * overlap >= percent * (sum(sizes) - overlap):
            edges[left, right] = overlap, sum(sizes) - overlap
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(sets[doc_id]), min(components[doc_id])) for doc_id in texts
    }, edges


def mutate_tokens(tokens, n_edits, seed):
    tokens, rng = list(tokens), random.Random(seed)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def make_near_duplicate_texts():
    """Generate variants above and below the threshold, sliding windows, texts with a shared prefix, and edge cases."""
    base = words(150, 1)
    chain = words(400, 2)
    prefix = generate_text(90, 3)
    texts = [mutate_tokens(base, seed % 7, seed) for seed in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        f"{prefix} {generate_text(2 + seed % 30, seed // 2)}" for seed in range(120)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "one ",
        "ONE two",
        "one\ttwo",
        "Étude",
        "étude",
        "a a a a",
        "a a a",
    ]
    return (
        texts
        + EDGE_CASE_TEXTS
        + [generate_text(12, 9), generate_text(11, 9), generate_text(10, 9)]
    )


@pytest.mark.parametrize(
    ("percent", "block_shingles"), [(90, 1 << 20), (90, 6_000), (55, 6_000)]
)
def test_components_and_pairs_match_brute_force(spark, percent, block_shingles):
    texts = make_near_duplicate_texts()
    expected, edges = brute_force_jaccard_join(dict(enumerate(texts)), percent)
    join = JaccardJoin(
        documents(spark, texts).repartition(3),
        JaccardSettings(percent, block_shingles=block_shingles),
    )

    assert (
        collect_by_key(join.components(), "doc_id", "n_shingles", "component_id")
        == expected
    )
    canonical_ids = {texts.index(text) for text in texts}
    assert sorted(join.pairs().collect()) == [
        (*pair, *sizes) for pair, sizes in edges.items() if set(pair) <= canonical_ids
    ]


def test_pairs_expanded_by_membership_recover_all_document_edges(spark):
    base = generate_text(100, 1)
    texts = [
        f"{base} more",
        base,
        base,
        None,
        f"{base} more",
        "",
        "",
        generate_text(50, 2),
        base,
        "few words",
        "few words",
    ]
    join = JaccardJoin(documents(spark, texts))
    members = collect_by_key(join.membership(), "doc_id", "text_id", "copies")
    pairs = join.pairs().collect()

    edges = [{row.doc_id, row.other_id} for row in pairs] + [
        {text_id} for text_id, _ in members.values()
    ]
    expanded = {
        pair
        for pair in combinations(sorted(members), 2)
        if {members[doc_id][0] for doc_id in pair} in edges
    }
    assert len(pairs) == 1 and expanded == set(
        brute_force_jaccard_join(dict(enumerate(texts)))[1]
    )
    assert (members[8], members[6]) == ((1, 3), (6, 1))


def test_components_query_matches_brute_force(spark, small):
    table = pq.read_table(f"{small}/documents.parquet")
    expected, edges = brute_force_jaccard_join(
        dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    result_df = document_jaccard_components(spark, small)
    assert (
        len(edges) > 50
        and collect_by_key(result_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_candidate_count_stays_linear_for_near_duplicates_and_shared_prefixes(
    spark, monkeypatch
):
    base = generate_text(200, 1)
    prefix = generate_text(160, 2)
    candidate_counts = []
    find_edges = jaccard_join._links
    texts = [f"{base} copy{i}" for i in range(1500)] + [
        f"{prefix} {generate_text(40, seed)}" for seed in range(1500)
    ]

    def find_edges_spy(candidates_df, *args, **kwargs):
        candidate_counts.append(candidates_df.count())
        return find_edges(candidates_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_links", find_edges_spy)
    result_df = JaccardJoin(
        documents(spark, texts), JaccardSettings(block_shingles=20_000)
    ).components()

    assert collect_by_key(result_df, "doc_id", "component_id") == {
        i: i * (i >= 1500) for i in range(3000)
    }
    assert sum(candidate_counts) < 1600


def test_handles_null_and_duplicate_ids_long_texts_column_name_collisions_and_empty_input(
    spark,
):
    long_text = generate_text(150_000, 5)
    rows = [
        (None, long_text),
        (7, f"{long_text} end"),
        (7, "other words"),
        (7, "other words"),
        (None, "alone"),
        (1, None),
    ]
    df = frame(
        spark,
        "`doc.id` long, body string, text int, digest int, member int, keys int",
        rows,
    )
    actual = JaccardJoin(df, doc_id="doc.id", text="body").components().collect()

    size = len(shingles(long_text))
    expected = [
        (None, size, 7, 2),
        (7, size + 1, 7, 2),
        (7, 1, 7, 2),
        (7, 1, 7, 2),
        (None, 1, None, 1),
        (1, 0, 1, 1),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert JaccardJoin(documents(spark, [])).components().collect() == []


@pytest.mark.parametrize("percent", [100, 90, 80, 35])
def test_sets_at_similarity_threshold_share_a_group_key(percent):
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 200), 5000]:
        tokens = rng.integers(0, 2**64, overlap * 100 // percent, np.uint64)
        for split_index in (overlap, (overlap + len(tokens)) // 2):
            sets = np.sort(tokens[:split_index]), np.sort(
                np.append(tokens[:overlap], tokens[split_index:])
            )
            keys = group_keys(
                np.concatenate(sets),
                np.array([*map(len, sets)]),
                Fraction(percent, 100),
            ).to_pylist()
            assert set(keys[0]) & set(keys[1])


def test_count_tree_finds_all_candidate_pairs_and_prunes_most_nodes():
    texts = [
        mutate_tokens(words(60 + 25 * (seed % 12), seed % 12), seed % 5, seed).encode()
        for seed in range(700)
    ]
    tokens, sizes = shingle_sets(pa.array(texts), 3)
    vectors = count_vectors(np.split(tokens, np.cumsum(sizes)[:-1]))
    visits = []
    overlap_bound = np.array(
        [np.minimum(vector, vectors).sum(axis=1, dtype=int) for vector in vectors]
    )
    candidate_mask = np.triu(
        10 * overlap_bound >= 9 * (sizes[:, None] + sizes - overlap_bound), 1
    )

    tree = CountTree(vectors, np.arange(700))
    actual = list(tree.join(tree, Fraction(9, 10), lambda *rows: visits.append(rows)))
    assert sorted(map(sorted, actual)) == np.argwhere(candidate_mask).tolist()
    assert len(visits) < (700 / 16) ** 2 / 2 / 3
