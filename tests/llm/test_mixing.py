from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.errors import SettingsError
from shelfcast.llm import mixing
from shelfcast.llm.mixing import (
    Mix,
    MixSettings,
    permute,
    count_shard_draws,
    with_targets,
)
from shelfcast.llm.queries import cycled_weights, source_mix
from tests.support import assert_same_rows, collect_by_key, frame

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def test_excess_is_redistributed_until_no_source_exceeds_max_epochs(spark):
    def compute_targets(sizes, weights, total, max_epochs):
        sources_df = frame(
            spark, "source_size long, weight double", list(zip(sizes, weights))
        )
        return [
            row.target
            for row in with_targets(
                sources_df, MixSettings(total / sum(sizes), max_epochs)
            ).collect()
        ]

    assert compute_targets([100, 100], [3, 1], 200, 3) == [150, 50]
    assert compute_targets([10, 200, 790, 0], [5, 2, 1, 5], 1000, 3) == [
        30,
        600,
        370,
        0,
    ]
    assert compute_targets([10, 10], [1, 0], 100, 3) == [30, 0]
    with pytest.raises(SettingsError):
        compute_targets([1], [-1], 1, 3)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_valid_permutation_for_each_key(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or list(first) != list(second) != sorted(second)


def test_draw_counts_fill_shards_sum_to_quotas_and_have_multinomial_variance():
    quotas = np.array([30_000, 0, 15_000, 5007])
    settings = MixSettings(shard_blocks=100)
    offsets, counts = map(
        np.array,
        zip(*(count_shard_draws(quotas, shard, settings) for shard in range(501))),
    )
    assert counts.sum(axis=1).tolist() == [100] * 500 + [7]
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == np.cumsum(counts, axis=0) - counts
    ).all()
    assert 0.7 < counts[:500, 0].std() / np.sqrt(100 * 0.6 * 0.4) < 1.7


@pytest.mark.parametrize(
    "strata", [mixing.MAX_STRATA, 2], ids=["a source each", "shared strata"]
)
def test_blocks_documents_and_word_counts_are_consistent(spark, monkeypatch, strata):
    monkeypatch.setattr(mixing, "MAX_STRATA", strata)
    sizes = {"a": [7] * 5, "b": [300, 1, 45], None: [13] * 60}
    doc_specs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    rows = [
        (i, source, "\n ".join(f"{i}:{j}" for j in range(size)))
        for i, (source, size) in enumerate(doc_specs)
    ]
    settings = MixSettings(block_words=16, shard_blocks=10)
    mix = Mix(frame(spark, DOCUMENTS_SCHEMA, rows), cycled_weights, settings)
    blocks = mix.blocks().collect()
    sample_counts = mix.taken().collect()

    word_counts = Counter(
        word for block in blocks for text in block.texts for word in text.split()
    )
    spans = mix.documents(with_places=True).collect()
    assert word_counts == Counter(word for row in spans for word in row.text.split())
    assert all(row.text in rows[row.doc_id][2] for row in spans)
    words_by_slot = {
        (block.shard, block.slot): " ".join(block.texts).split() for block in blocks
    }
    assert all(
        row.text.split()[0] in words_by_slot[row.shard, row.slot] for row in spans
    )
    counts_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert all(row.taken == counts_by_doc[row.doc_id] for row in sample_counts)
    assert {row.source: row.target for row in sample_counts} == {
        "a": 105,
        "b": 704,
        None: 352,
    }
    assert [
        sum(row.taken for row in sample_counts if row.source == source)
        for source in sizes
    ] == [105, 704, 352]
    for source, epochs in (("a", {3}), ("b", {2, 3}), (None, {0, 1})):
        assert {
            word_counts[word]
            for _, name, text in rows
            if name == source
            for word in text.split()
        } == epochs

    assert sorted(block.shard * 10 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(block.n_words for block in blocks) == 16
        and sum(block.n_words < 16 for block in blocks) == 3 + 3 + 0
    )
    reordered_df = frame(spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(5)
    assert_same_rows(Mix(reordered_df, cycled_weights, settings).pieces, mix.pieces)


def test_non_adjacent_blocks_are_not_merged_into_one_row(spark):
    df = frame(spark, DOCUMENTS_SCHEMA, [(0, "a", " ".join(map(str, range(2000))))])
    mixed_df = Mix(df, {"a": 1}, MixSettings(share=0.5, block_words=50)).documents()
    spans = sorted(list(map(int, row.text.split())) for row in mixed_df.collect())
    assert sum(map(len, spans)) == 1000 and 5 < len(spans) < 20
    assert all(span == list(range(span[0], span[-1] + 1)) for span in spans)
    assert all(previous[-1] + 1 < current[0] for previous, current in pairwise(spans))


def test_handles_nulls_duplicates_long_texts_and_column_name_collisions(spark):
    rows = [
        (1, "a", None),
        (2, "a", " "),
        *[(None, "a", " x y ")] * 3,
        (4, "b", "w " * 300_000),
        (5, "left out", "z"),
    ]
    df = frame(spark, f"{DOCUMENTS_SCHEMA}, key string, size string, use string", rows)
    mix = Mix(df, {"a": 1, "b": 1})
    actual = Counter((row.doc_id, row.size, row.taken) for row in mix.taken().collect())
    assert actual == Counter(
        [(1, 0, 0), (2, 0, 0), *[(None, 2, 6)] * 3, (4, 300_000, 299_989), (5, 1, 0)]
    )
    mixed_df = mix.documents()
    assert mixed_df.columns == df.columns
    assert Counter(row.text for row in mixed_df.collect()) == {
        " x y ": 9,
        "w " * 299_989: 1,
    }


def test_empty_input_returns_empty_mix(spark):
    mix = Mix(frame(spark, DOCUMENTS_SCHEMA, []), cycled_weights)
    assert mix.taken().collect() == mix.blocks().collect() == []


def test_source_mix_query_meets_all_targets(spark, small):
    documents = pq.read_table(f"{small}/documents.parquet").to_pylist()
    sizes = {
        row["doc_id"]: len((row["text"] or "").encode().split()) for row in documents
    }
    totals = Counter()
    for row in documents:
        totals[row["source"]] += sizes[row["doc_id"]]
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(totals))
    }
    targets, excess = dict.fromkeys(totals, 0), totals.total()
    while excess:
        allocations = {
            source: excess * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        targets = {
            source: target + allocations.get(source, 0)
            for source, target in targets.items()
        }
        excess = sum(
            max(target - 3 * totals[source], 0) for source, target in targets.items()
        )
        targets = {
            source: min(target, 3 * totals[source])
            for source, target in targets.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 3 * totals[source]
        }

    result_df = source_mix(spark, small)
    rows = result_df.collect()
    assert (
        collect_by_key(result_df, "doc_id", "size") == sizes
        and {row.source: row.source_size for row in rows} == totals
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets, rel=1e-12)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(
        row.taken <= 3 * row.size and row.target <= 3 * row.source_size for row in rows
    )
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == round(target)
