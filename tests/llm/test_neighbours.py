import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import neighbours
from shelfcast.llm.neighbours import (
    ForestSettings,
    PrefixForest,
    measure_recall,
    nearest_neighbours,
)
from shelfcast.llm.prefix_ranges import PrefixRanges
from shelfcast.llm.queries import embedding_neighbours
from tests.support import frame

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    return cosines


def test_query_meets_recall_target_with_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    cosines = compute_cosine_similarities(np.array(table["embedding"].to_pylist()))
    expected = {
        (query, row)
        for query in range(0, len(cosines), 50)
        for row in np.argsort(-cosines[query])[:5]
    }
    rows = embedding_neighbours(spark, data_dir).orderBy("query_id", "rank").collect()
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * (len(expected) // 5)
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-14)
        for row in rows
    )
    assert all(
        prev.score >= curr.score for prev, curr in zip(rows, rows[1:]) if curr.rank > 1
    )
    assert len(expected & {(row.query_id, row.vec_id) for row in rows}) >= 0.9 * len(
        expected
    )


def test_sharded_search_is_exact_at_full_recall_and_measured_recall_tracks_target(
    spark,
):
    vectors = np.random.default_rng(0).standard_normal((3000, 16))
    df = frame(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    queries_df = df.filter("vec_id < 60")
    cosines = compute_cosine_similarities(vectors)
    exact_df = nearest_neighbours(
        df, queries_df, 3, ForestSettings(recall=1, trees=4, shard_rows=200)
    )
    expected = [row for query in range(60) for row in np.argsort(-cosines[query])[:3]]
    assert [
        row.vec_id for row in exact_df.orderBy("query_id", "rank").collect()
    ] == expected
    assert measure_recall(df, queries_df, 5) >= 0.95
    assert 0.2 <= measure_recall(df, queries_df, 5, ForestSettings(recall=0.2)) < 0.9


def test_search_stops_early_when_neighbours_are_close():
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((400, 64)), 10, axis=0
    ) + 0.3 * rng.standard_normal((4000, 64))
    forest = PrefixForest(np.arange(4000), vectors, ForestSettings())
    visited = set()
    original_ascend = forest._ascend
    forest._ascend = lambda keys: (
        visited.update(level[1]) or level for level in original_ascend(keys)
    )
    ((ids, _),) = forest.search(np.array([0]), vectors[:1], 5)
    assert set(ids) < set(range(1, 10)) and len(visited) < 100


def test_handles_invalid_vectors_ties_duplicates_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (7, [1e-300, 0.0])] * 2 + [
        (9, [1e300, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 20)]
    df = frame(spark, f"{VECTORS_SCHEMA}, id string, score string, shard string", rows)
    result_df = nearest_neighbours(
        df, df.filter("vec_id in (0, 4) or vec_id >= 20 or vec_id is null"), 5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 7, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 3, -1.0),
    ]
    assert nearest_neighbours(frame(spark, VECTORS_SCHEMA, []), df, 5).collect() == []


def test_identical_vectors_break_ties_by_smallest_id(spark):
    vector = np.random.default_rng(2).standard_normal(33).tolist()
    df = frame(spark, VECTORS_SCHEMA, [(vec_id, vector) for vec_id in range(2000)])
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 1"), 3, ForestSettings(shard_rows=300)
    )
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 2, 3]


def clusters(n_clusters, seed):
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.standard_normal((n_clusters, 32)), 8, axis=0)
    return centres + 0.05 * rng.standard_normal(centres.shape)


def compute_recall(result_df, vectors, query_ids, k):
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (query, row)
        for query in query_ids
        for row in np.argsort(-normalised @ normalised[query])[1 : k + 1]
    }
    pairs = [(row.query_id, row.vec_id) for row in result_df.collect()]
    assert len(pairs) == len(set(pairs)) == len(expected)
    return len(expected.intersection(pairs)) / len(expected)


def test_shuffle_volume_scales_linearly_on_clustered_data(spark, monkeypatch):
    original_visit = neighbours._visit
    shuffle_counts = []

    def counting_visit(rows_df, queries_df, *args):
        shuffle_counts[-1] += rows_df.count(), queries_df.count()
        return original_visit(rows_df, queries_df, *args)

    monkeypatch.setattr(neighbours, "_visit", counting_visit)
    for vectors in (clusters(400, 3), clusters(1600, 4)):
        shuffle_counts.append(np.zeros(2))
        df = frame(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
        result_df = nearest_neighbours(
            df,
            df.filter("vec_id % 10 = 0"),
            5,
            ForestSettings(trees=16, shard_rows=100),
        )
        assert compute_recall(result_df, vectors, range(0, len(vectors), 10), 5) >= 0.95
    assert max(shuffle_counts[1] / shuffle_counts[0]) < 4.5
    assert shuffle_counts[1][1] < 7 * 1280


def test_queries_without_close_neighbours_search_more_shards_to_meet_recall_target(
    spark,
):
    vectors = np.random.default_rng(5).standard_normal((4000, 8))
    df = frame(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    result_df = nearest_neighbours(
        df, df.filter("vec_id < 100"), 5, ForestSettings(trees=8, shard_rows=10)
    )
    assert compute_recall(result_df, vectors, range(100), 5) >= 0.95


def test_shard_routing_handles_ties_duplicates_mixed_dimensions_and_fewer_than_k_matches(
    spark,
):
    vectors = np.random.default_rng(6).standard_normal((200, 4)).tolist()
    rows = [
        *enumerate(vectors, 1000),
        *((vec_id, [1.0, 2.0, 3.0, 4.0]) for vec_id in range(300)),
        (None, vectors[0]),
    ]
    rows += [
        (500, [1.0, 0.0]),
        (501, [1e300, 0.0]),
        (502, [-1.0, 0.0]),
        (503, None),
        (504, [1.0]),
    ] * 2
    df = frame(spark, VECTORS_SCHEMA, rows)
    settings = ForestSettings(trees=4, shard_rows=40)
    queries_df = df.filter("vec_id in (1, 500, 503, 504)").union(
        frame(spark, VECTORS_SCHEMA, [(600, [1.0] * 9)])
    )
    result_df = nearest_neighbours(df, queries_df, 3, settings).orderBy(
        "query_id", "rank"
    )
    assert [(r.query_id, r.vec_id) for r in result_df.collect()] == [
        (1, 0),
        (1, 2),
        (1, 3),
        (500, 501),
        (500, 502),
    ]


def test_prefix_covers_all_matching_shards_and_at_most_one_extra(spark):
    keys = np.random.default_rng(7).choice([*range(64), *[20] * 30], 300).tolist()
    schema = "row long, length int, keys array<long>"
    rows_df = frame(
        spark, f"{schema}, own long", [(i, 1, [key], key) for i, key in enumerate(keys)]
    )
    index = PrefixRanges(rows_df, trees=1, key_bits=6, shard_rows=16)
    prefixes = [(key, depth) for key in (0, 19, 20, 21, 63) for depth in range(7)]
    queries_df = frame(
        spark,
        f"{schema}, depth int",
        [(i, 1, [key], depth) for i, (key, depth) in enumerate(prefixes)],
    )
    probes_df = index.covered(queries_df)
    sharded_rows = index.rows_of(probes_df).collect()
    probes = probes_df.collect()
    assert (
        sorted(Counter(row.shard for row in sharded_rows).values()) == [12] + [16] * 18
    )
    for i, (key, depth) in enumerate(prefixes):
        matching_shards = {
            row.shard
            for row in sharded_rows
            if row.own >> 6 - depth == key >> 6 - depth
        }
        covered_shards = {probe.shard for probe in probes if probe.row == i}
        assert (
            matching_shards <= covered_shards
            and len(covered_shards) <= len(matching_shards) + 1
        )
