"""Queries that run each corpus operator on a full table in a data directory and return a compact, verifiable result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha1,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from shelfcast.functions.logic import with_computed_columns
from shelfcast.llm.bpe import encode_and_decode
from shelfcast.llm.chat import format_conversations, extract_loss_text, parse_turns
from shelfcast.llm.frames import text_bytes
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.mixing import Mix
from shelfcast.llm.near_duplicates import near_duplicate_classes
from shelfcast.llm.neighbours import nearest_neighbours
from shelfcast.llm.quality import assess_quality
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_shards import read_token_documents, write_token_shards
from shelfcast.llm.url_filter import ALLOW, BLOCK, classify_urls
from shelfcast.llm.warc import archive_pages, read_archive, warc_field
from shelfcast.llm.whitening import Whitening, distinct_vectors
from shelfcast.session import run_in_parallel
from shelfcast.sources.folders import output_folder
from shelfcast.sources.tables import small_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
QUERY_ID_STEP = 50
NEIGHBOURS = 5
WHITENED_COMPONENTS = 16
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cycled_weights(source: Column, rank: Column) -> Column:
    """Assign the weights in ``SOURCE_WEIGHT_CYCLE`` to sources round-robin by rank."""
    return get(
        lit(list(SOURCE_WEIGHT_CYCLE)), (rank % len(SOURCE_WEIGHT_CYCLE)).cast("int")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str = PIECE_MODEL
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sized_df = documents.select(
        "doc_id", "text", length(text_bytes("text")).cast("long").alias("n_bytes")
    )
    return (
        count_tokens(sized_df, model_path)
        .withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
        .drop("text")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation and return digests of the turns and loss-masked text parsed from the result."""
    formatted_df = format_conversations(turns)
    text = col("formatted")
    parsed_df = with_computed_columns(
        formatted_df,
        turns=parse_turns(text),
        loss=extract_loss_text(text, col("loss_spans")),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(text).cast("long").alias("formatted_chars"),
    )


def document_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix the same size as the corpus."""
    return Mix(read_corpus_table(spark, data_dir, "documents"), cycled_weights).taken()


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    rules = small_table(spark, URL_RULES, "verdict string, host string, path string")
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def document_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shard_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str = BYTE_TOKENIZER,
) -> DataFrame:
    """Write all documents as compressed token shards, and read back each one's location, length and checksum."""
    shard_dir = output_folder(spark, output_dir).path
    write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), shard_dir, tokenizer_path
    )
    return (
        read_token_documents(spark, shard_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def page_archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC records, then read them back and return each record's metadata."""
    archive_dir = output_folder(spark, output_dir).path
    record = col("record")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        warc_field(record, "Page-Id").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc_field(record, "WARC-Type").alias("record_type"),
        warc_field(record, "Refers-To-Page-Id").cast("long").alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed_df = assess_quality(
        read_corpus_table(spark, data_dir, "documents"), keep_text=False
    )
    return assessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "compression_ratio"
    )


def whitened_components(
    embeddings: DataFrame, n_components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Fit whitening on the ``n`` distinct valid integer embeddings; return one row per valid embedding and component.

    ``deviation`` is the exact squared distance from the mean multiplied by n squared, or null on 64-bit overflow.
    """
    distinct_df = distinct_vectors(embeddings)
    whitening = Whitening.fit(distinct_df, n_components)
    exploded_df = distinct_df.filter(size("embedding") == len(whitening.mean)).select(
        posexplode("embedding")
    )
    identity_error, dimension_sums = run_in_parallel(
        embeddings.sparkSession,
        lambda: whitening.identity_error(distinct_df),
        lambda: [
            total
            for _, total in sorted(
                exploded_df.groupBy("pos").agg(try_sum("col")).collect()
            )
        ],
    )
    n_vectors = lit(whitening.count).cast("long")

    def squared_deviation(value: Column, total: Column) -> Column:
        deviation = try_subtract(try_multiply(n_vectors, value), total)
        return try_multiply(deviation, deviation)

    squares = zip_with(
        "embedding", lit(dimension_sums).cast("array<long>"), squared_deviation
    )
    whitened_df = whitening.transform(embeddings.select("vec_id", "embedding"))
    deviations_df = with_computed_columns(
        whitened_df, deviation=aggregate(squares, lit(0).cast("long"), try_add)
    )
    return deviations_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("position", "whitened")
    ).select(
        "vec_id",
        (col("position") + 1).alias("component"),
        n_vectors.alias("n"),
        "deviation",
        "whitened",
        get(
            lit(whitening.explained.tolist()).cast("array<double>"), col("position")
        ).alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def document_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word shingle count and its connected component at a Jaccard threshold of 0.9."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()
