from collections import Counter

import corpus_pipeline
from shelfcast.operators import lookup
from shelfcast.sources.folders import stored
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.support import frame


def test_each_stage_processes_previous_output_with_broadcast_lookups_disabled(
    spark, library, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    clean = [
        (i, generate_text(200, i), "en", "rare" if i < 2 else "common")
        for i in range(30)
    ]
    clean += [
        (30, generate_text(100_000, 30), None, "common"),
        (None, generate_text(40, 31), None, None),
    ]
    low_quality = [(40, None), (41, ""), (42, "buy it now and save " * 30)]
    duplicates = [clean[0], (50, clean[1][1]), (51, clean[2][1] + " one more")]
    df = frame(
        spark,
        f"{DOCUMENTS_SCHEMA}, kept string, key string, ids string",
        clean + low_quality + duplicates,
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        df = stored(stage(spark, df, "unused"))
        stage_outputs.append(df.collect())
    filtered, deduplicated, mixed, encoded = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        row[0] for row in clean + duplicates
    )
    assert Counter(row[:4] for row in deduplicated) == Counter(clean)
    assert filtered[0].__fields__ == deduplicated[0].__fields__ == mixed[0].__fields__
    doc_counts = Counter(row.doc_id for row in mixed)
    assert (doc_counts[0], doc_counts[1], doc_counts[None]) == (3, 3, 3) and doc_counts[
        30
    ]
    assert all(
        row.text in {doc[0]: doc[1] for doc in clean}[row.doc_id] for row in mixed
    )
    assert sum(len(row.text.split()) for row in mixed) == sum(
        len(row.text.split()) for row in deduplicated
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter((row.doc_id, library.decode(row.ids)) for row in encoded) == Counter(
        row[:2] for row in mixed
    )
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in encoded)


def test_pipeline_handles_empty_corpus(spark, data):
    frame(spark, DOCUMENTS_SCHEMA, []).write.parquet(str(data / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(data)).collect() == []
