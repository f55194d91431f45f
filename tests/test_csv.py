"""CSV parsing is independent of input split boundaries. All file contents here are synthetic."""

import csv
import gzip
import io
import math
import random
from datetime import datetime

import pytest

from shelfcast.errors import DataQualityError
from shelfcast.operators import lookup
from shelfcast.plans import intake
from shelfcast.settings import Settings
from shelfcast.sources import csv_records
from shelfcast.sources.csv_tables import read_checked_csv
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import read_table
from tests.support import collect_by_key, frame, latest

HEADER = "invoice_id,sku_id,description,quantity,invoice_datetime,unit_price,customer_id,country,source_sheet"


@pytest.fixture
def cut_every(spark):
    options = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.maxPartitionNum")
    yield lambda split_bytes: [
        spark.conf.set(*option) for option in zip(options, (split_bytes, 6))
    ]
    for option in options:
        spark.conf.unset(option)


def to_csv_bytes(rows, ending="\n"):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, quoting=csv.QUOTE_STRINGS, lineterminator=ending).writerows(rows)
    return buffer.getvalue().encode()


@pytest.mark.parametrize(("part_bytes", "broadcast_bytes"), [(7, 1 << 20), (150, 0)])
def test_preserves_quotes_and_newlines_across_splits(
    spark, data, cut_every, monkeypatch, part_bytes, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "é日",
        "1,a,b\n",
        "n,one,two\n",
        '","',
    ]

    def make_random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 9])))
        )

    rows = [
        (row_id, make_random_text(), make_random_text()) for row_id in range(100)
    ] + [(100, "line\n" * 100, "")]
    (data / "plain.csv").write_bytes(to_csv_bytes([("n", "one", "two"), *rows]))
    cut_every(part_bytes)
    schema = frame(spark, "n long, one string, two string", []).schema
    records = (
        read_checked_csv(spark, [f"{data}/plain.csv"], schema)
        .orderBy("part", "line")
        .collect()
    )

    assert [tuple(record.row) for record in records] == rows and not any(
        record.fault for record in records
    )
    assert len({record.part for record in records}) > 10


def test_invoice_ingest_preserves_values_from_plain_and_gzip_files_with_different_headers(
    spark, data, out
):
    timestamp = datetime(2011, 3, 13, 2, 30, 0, 123456)
    rows = [
        ("007", " 1.0 ", "a\nb", 0.1 + 0.2, timestamp, math.inf, None, "", "2011")
    ] * 2
    rows += [("C1", "x", HEADER, 1e-300, None, -math.inf, "null", "\\N", "2010")]
    (data / "invoice_lines.csv").write_bytes(
        to_csv_bytes([HEADER.split(","), *rows], ending="\r\n") + b"\n"
    )
    reversed_with_extra = [("extra", *row[::-1]) for row in (HEADER.split(","), *rows)]
    (data / "invoice_lines.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes(reversed_with_extra))
    )
    intake.ingest_invoice_csv(spark, data, out, Settings(strict=True))
    assert sorted(
        map(tuple, read_table(spark, out, "invoice_lines").collect())
    ) == sorted(rows * 2)


def test_malformed_records_are_quarantined_without_affecting_valid_records(
    spark, data, out, cut_every, monkeypatch
):
    # Deliberate errors: stray quote, text after a closing quote, wrong field counts, non-numeric value, unclosed quote.
    records = [
        "n,text",
        "1,ok",
        '2,5" nail',
        '3,"o\nk"',
        '4,"a"b',
        "5",
        "6,a,b",
        "seven,x",
        "8,ok",
    ]
    records += ['9,"never', *"abcdef"]
    (data / "t.csv").write_text("\n".join(records))
    cut_every(10)
    paths = [f"{data}/t.csv"]
    output = Folder(spark, str(out))
    valid_df = intake.ingest_csv(output, paths, "t", "n int, text string")

    assert collect_by_key(valid_df, "n", "text") == {1: "ok", 3: "o\nk", 8: "ok"}
    assert collect_by_key(
        latest(spark, out).read_table("quarantine"), "record", "fault"
    ) == {
        **dict.fromkeys(['2,5" nail', '4,"a"b', "\n".join(records[9:])], "bad_quoting"),
        **dict.fromkeys(["5", "6,a,b"], "wrong_field_count"),
        "seven,x": "bad_value",
    }
    with pytest.raises(DataQualityError, match=r"lacks the columns \['other'\]"):
        intake.ingest_csv(output, paths, "t", "n int, other string")

    (data / "t.csv").write_text("\n".join(records[:2] + records[9:]))
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 12)
    with pytest.raises(DataQualityError, match="oversized"):
        intake.ingest_csv(output, paths, "t", "n int, text string", strict=True)
    assert latest(spark, out).read_document("counts") == {"records": 9, "malformed": 6}
