"""Store WARC records in a content-addressed archive.

Each version of an archive folder contains two Parquet tables. ``payloads`` holds the deduplicated payloads,
keyed by SHA-256 ``digest``. ``headers`` has one row per record: the exact bytes preceding its payload, the
payload's digest, and an ``omitted`` flag for records that leave out the payload, such as revisits. Joining
the two tables reconstructs every record byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from shelfcast.errors import DataQualityError
from shelfcast.llm.frames import column, text_bytes
from shelfcast.llm.warc_files import RECORD_END
from shelfcast.operators.lookup import Lookup, salted_join
from shelfcast.sources.folders import Folder, stored

# WARC 1.1 profile for a record whose payload is already stored in an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAYLOAD_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 32 << 20,
}


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    crawl_time: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Publish an archive with one WARC record per page, using the UTF-8 encoded HTML as the payload.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest ID becomes a
    response record and the rest become revisit records. Smaller payloads are always responses. The IDs are
    stored in the ``Page-Id`` and ``Refers-To-Page-Id`` fields.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. Null IDs sort first. Every row produces a record, so rows tied for the largest ID are
    all responses. Other columns are ignored, and empty input produces an empty archive. Each page is a
    single payload regardless of length.
    """
    payload = text_bytes(html_col)
    uri = coalesce(column(url_col), lit("about:blank"))
    page_metadata = pages.select(
        column(page_id_col).alias("page_id"),
        replace(replace(uri, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")).alias(
            "uri"
        ),
        length(payload).alias("n_bytes"),
        sha1(payload).alias("sha1"),
        _digest(payload).alias("digest"),
    )
    page_metadata = stored(page_metadata)
    large_by_digest = page_metadata.filter(col("n_bytes") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = large_by_digest.agg(
        F.max(struct("page_id", "uri")).alias("original"), count("*").alias("copies")
    )
    joined_df = Lookup(originals.filter("copies > 1"), ["digest"]).join(
        page_metadata, "left"
    )
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    headers = joined_df.select(
        _page_header(is_revisit, crawl_time).alias("header"),
        "digest",
        is_revisit.alias("omitted"),
    )
    _publish(headers, pages.select(payload.alias("payload")), archive_dir)


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Publish an archive of ``header, payload`` rows, e.g. from ``read_warc_files``. Nulls become empty bytes."""
    header, payload = (
        coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")
    )
    headers = records.select(
        header, _digest(payload).alias("digest"), lit(False).alias("omitted")
    )
    _publish(headers, records.select(payload), archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each ``record`` exactly as archived, along with its full ``payload`` even if the record omits it.

    The read fails if a payload is missing or does not match its digest.
    """
    version_dir = Folder(spark, str(archive_dir)).require_latest()
    valid_payloads = version_dir.read_table("payloads").filter(
        _digest(col("payload")) == col("digest")
    )
    joined_df = salted_join(
        version_dir.read_table("headers"), valid_payloads, ["digest"], "left"
    )
    payload_error = raise_error(
        concat(lit("a payload is missing or damaged: "), F.hex("digest"))
    )
    validated_df = joined_df.withColumn("payload", coalesce("payload", payload_error))
    content = when(col("omitted"), lit(b"")).otherwise(col("payload"))
    return validated_df.select(
        concat("header", content, lit(RECORD_END)).alias("record"), "payload"
    )


def warc_field(record: Column, name: str) -> Column:
    """Extract a field's value from a record's WARC header, or return null if the field is missing."""
    header = substring_index(record.cast("string"), RECORD_END.decode(), 1)
    return get(
        regexp_extract_all(header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"), 1), 0
    )


def _publish(headers: DataFrame, payloads: DataFrame, archive_dir: str) -> None:
    """Write the headers and deduplicated payloads as a new archive version.

    Payloads with the same digest are compared byte for byte, and each is shuffled at most once. If the
    duplicate digests are few enough to broadcast, all other payloads skip the shuffle.
    """
    with Folder(headers.sparkSession, str(archive_dir)).publish() as version_dir:
        reference_counts = (
            version_dir.write_table("headers", headers).groupBy("digest").count()
        )
        hashed_payloads = payloads.select(
            _digest(col("payload")).alias("digest"), "payload"
        )
        duplicate_digests = Lookup(reference_counts.filter("count > 1"), ["digest"])
        if duplicate_digests.is_broadcast:
            flagged_df = duplicate_digests.join(hashed_payloads, "left")
            deduplicated_df = (
                flagged_df.filter(isnull("count"))
                .union(flagged_df.filter(isnotnull("count")).distinct())
                .drop("count")
            )
        else:
            deduplicated_df = hashed_payloads.distinct()
        deduplicated_df.write.options(**_PAYLOAD_OPTIONS).parquet(
            (version_dir / "payloads").path
        )

        written_counts = (
            version_dir.read_table("payloads")
            .groupBy("digest")
            .agg(count("*").alias("kept"))
        )
        if (
            not reference_counts.join(written_counts, "digest", "left")
            .filter(~col("kept").eqNullSafe(1))
            .isEmpty()
        ):
            raise DataQualityError("a digest does not stand for exactly one payload")


def _digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _record_id(page_id: Column, uri: Column, crawl_time: str) -> Column:
    """Derive a deterministic version 8 UUID from the record's content, so task retries produce the same ID."""
    hex_digest = sha2(
        concat_ws("\n", page_id, uri, lit(crawl_time), F.hex("digest")), 256
    )
    return regexp_replace(
        hex_digest, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _page_header(is_revisit: Column, crawl_time: str) -> Column:
    def format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
        lines = (
            concat(lit(f"{name}: "), lit(value).cast("string"))
            for name, value in fields.items()
        )
        return concat(concat_ws("\r\n", lit(first_line), *lines), lit("\r\n\r\n"))

    n_bytes = col("n_bytes")
    original = col("original")
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": n_bytes},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("uri"), crawl_time),
        "WARC-Date": crawl_time,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original["page_id"], original["uri"], crawl_time)
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["uri"]),
        "WARC-Refers-To-Date": when(is_revisit, crawl_time),
        "Page-Id": col("page_id"),
        "Refers-To-Page-Id": when(is_revisit, original["page_id"]),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(n_bytes),
    }
    return concat(format_header("WARC/1.1", fields), http_header).cast("binary")
