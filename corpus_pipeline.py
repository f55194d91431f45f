"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Texts are never
truncated, empty input produces empty output, and the first three stages pass extra columns through unchanged
regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from shelfcast.llm.bpe import encode_and_decode
from shelfcast.llm.mixing import Mix
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.quality import drop_low_quality
from shelfcast.llm.queries import BYTE_TOKENIZER, cycled_weights, read_corpus_table
from shelfcast.sources.folders import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Other rows are unchanged."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates. Identical rows are kept once."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, treating null as its own source.

    A document appears once per time it is sampled, up to three times, and is dropped if it is not sampled or
    has no words. If only some of its blocks are sampled, each contiguous run of blocks becomes a separate row.
    """
    mixed_df = Mix(docs, cycled_weights).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null or empty text) and whether they decode to the original text."""
    return encode_and_decode(docs, BYTE_TOKENIZER).select(
        "doc_id",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
