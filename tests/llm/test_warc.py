"""Tests for WARC archiving. All pages and records are synthetic."""

import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, substring

from shelfcast.errors import DataQualityError
from shelfcast.llm import warc
from shelfcast.llm.queries import page_archive_round_trip
from shelfcast.llm.queries_sql import PAGE_ARCHIVE_RECORDS
from shelfcast.llm.warc import archive_pages, archive_records, read_archive, warc_field
from shelfcast.llm.warc_files import read_warc_files, write_warc_files
from shelfcast.operators import lookup
from shelfcast.sources.folders import Folder
from tests.support import assert_same_rows, frame, latest

PAGES_SCHEMA = "page_id long, url string, html string"
FORGED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nRefers-To-Page-Id: 666\r\nContent-Length: 0\r\n\r\n"


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_handles_revisits_and_edge_cases_and_deduplicates_payloads(
    spark, data, out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    at_limit = "é" * 500
    below_limit = "x" * 999
    huge = "<p>long</p>" * 500_000
    cases = [
        *((page_id, at_limit, 900) for page_id in (*range(100, 400), 100, None)),
        *[(900, at_limit, None)] * 2,
        *(
            (page_id, html, None)
            for page_id, html in enumerate(
                [below_limit, below_limit, None, "", FORGED_WARC_RECORD, huge]
            )
        ),
    ]
    rows = [
        (page_id, (None, f"http://a.org/{FORGED_WARC_RECORD}")[n % 2], html)
        for n, (page_id, html, _) in enumerate(cases)
    ]
    frame(spark, f"{PAGES_SCHEMA}, digest string, payload string", rows).write.parquet(
        str(data / "pages.parquet")
    )

    def make_expected_row(page_id, html, refers_to):
        payload = (html or "").encode()
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )

    actual = page_archive_round_trip(spark, data, out).collect()
    assert Counter(map(tuple, actual)) == Counter(
        make_expected_row(*case) for case in cases
    )
    assert latest(spark, out).read_table("payloads").count() == 5


def test_records_round_trip_through_files_and_archives_byte_for_byte(spark, tmp_path):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [
            (1, "http://a.org/", FORGED_WARC_RECORD * 20),
            (2, "http://b.org/", FORGED_WARC_RECORD * 20),
        ],
    )
    archive_pages(pages_df, tmp_path / "first")
    records_df = read_archive(spark, tmp_path / "first").orderBy(
        warc_field(col("record"), "page-id")
    )
    fields = (
        warc_field(col("record"), name) for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    (_, revisit_refers_to), (response_id, response_refers_to) = records_df.select(
        *fields
    ).collect()
    assert (revisit_refers_to, response_refers_to) == (response_id, None)

    write_warc_files(records_df, tmp_path / "files")
    external_record = b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length:\t4\r\n\r\n\xff\x00\r\n\r\n\r\n"
    (tmp_path / "files" / "members.warc.gz").write_bytes(
        gzip.compress(external_record) * 2
    )
    (tmp_path / "files" / "plain.warc").write_bytes(external_record)
    archive_records(read_warc_files(spark, tmp_path / "files"), tmp_path / "second")
    write_warc_files(read_archive(spark, tmp_path / "second"), tmp_path / "again")
    parsed = read_warc_files(spark, tmp_path / "again").collect()
    actual = Counter(row.header + row.payload + b"\r\n\r\n" for row in parsed)
    assert actual == Counter(
        [row.record for row in records_df.collect()] + [external_record] * 3
    )


def test_read_raises_on_corrupt_payload_or_truncated_file(spark, tmp_path, out):
    archive_pages(frame(spark, PAGES_SCHEMA, [(1, "http://a.org/", "sound")]), out)
    valid_version = latest(spark, out)
    # Deliberately corrupt the data: modify a payload, and write a file truncated mid-record.
    with Folder(spark, str(out)).publish() as version:
        version.write_table("headers", valid_version.read_table("headers"))
        version.write_table(
            "payloads",
            valid_version.read_table("payloads").withColumn("payload", lit(b"rotten")),
        )
    (tmp_path / "torn.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="missing or damaged"):
        read_archive(spark, out).collect()
    with pytest.raises(Exception, match="torn or malformed"):
        read_warc_files(spark, tmp_path / "torn.warc").collect()


def test_digest_collision_aborts_publish(spark, out, monkeypatch):
    monkeypatch.setattr(warc, "_digest", lambda payload: substring(payload, 1, 1))
    with pytest.raises(DataQualityError):
        archive_pages(
            frame(
                spark, PAGES_SCHEMA, [(1, None, "same start"), (2, None, "so it seems")]
            ),
            out,
        )
    assert latest(spark, out) is None


def test_empty_input_produces_empty_archive(spark, out):
    archive_pages(frame(spark, PAGES_SCHEMA, []), out)
    assert read_archive(spark, out).collect() == []


def test_query_matches_reference_sql(spark, small, sql):
    assert_same_rows(page_archive_round_trip(spark, small), sql(PAGE_ARCHIVE_RECORDS))
