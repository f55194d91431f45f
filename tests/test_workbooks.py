import io
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

import pytest

from shelfcast.errors import DataQualityError
from shelfcast.plans import intake, preparation
from shelfcast.settings import Settings
from shelfcast.sources import workbooks
from tests.support import collect_by_key, day, frame, latest, write_tables

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
HEADER = ["Invoice No.", "Stock Code", "QUANTITY", "InvoiceDate"]


def make_zip(members):
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_relationships_xml(targets):
    elements = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in targets.items()
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def make_workbook(sheets, shared=True):
    """Build an XLSX file from {sheet name: {row number: values}}, numbering sheet files in reverse tab order."""
    shared_strings = []

    def make_cell_xml(address, value):
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        shared_strings.append(
            f"<r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r>"
        )
        if shared:
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    def make_row_xml(row_no, values):
        cells = (
            make_cell_xml(f"{column}{row_no}", value)
            for column, value in zip([*"ABCDZ", "AA", "AB"], values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    paths = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    parts = {
        f"xl/{paths[name]}": f"<worksheet {SPREADSHEET_XMLNS}>{''.join(make_row_xml(*item) for item in rows.items())}</worksheet>"
        for name, rows in sheets.items()
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{path}"/>' for name, path in paths.items()
    )
    targets = {path: ("worksheet", path) for path in paths.values()} | {
        "s": ("sharedStrings", "/xl/strings.xml")
    }
    parts["_rels/.rels"] = make_relationships_xml(
        {"main": ("officeDocument", "xl/workbook.xml")}
    )
    parts["xl/workbook.xml"] = (
        f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = make_relationships_xml(targets)
    parts["xl/strings.xml"] = (
        f"<sst {SPREADSHEET_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>"
    )
    return make_zip(parts)


SHEETS = {
    "Web & phone": {
        1: [*HEADER, "Note", "Unit Price", "Price"],
        2: [501, 1001.0, 6, 40544.5, None, 2.5, 99],
        3: [],
        5: [" C502 ", "\t7.0", " -2 ", "2011-01-02 03:04:05", None, "1,5"],
        6: [1e16, " ", "1d", "2011-02-30 00:00:00"],
        7: [None, None, None, None, "only a note"],
    },
    "Counter": {1: HEADER[::-1], 2: ["40544", 1.5, "ab", "503"]},
}
EXPECTED_LINES = {
    ("Web & phone", 2, "501", "1001", 6.0, datetime(2011, 1, 1, 12), 2.5),
    ("Web & phone", 5, "C502", "7", -2.0, datetime(2011, 1, 2, 3, 4, 5), None),
    ("Web & phone", 6, "10000000000000000", None, None, None, None),
    ("Web & phone", 7, None, None, None, None, None),
    ("Counter", 2, "503", "ab", 1.5, None, None),
}


@pytest.fixture
def deliveries(data):
    # All archives are synthetic, and most are intentionally malformed.
    valid_workbook = make_workbook(SHEETS)
    contents = [
        make_zip({"a/b/LEDGER.xlsx": valid_workbook, "old_ledger.xlsx": b""}),
        make_zip({"ledger.xlsx": make_workbook(SHEETS, shared=False)}),
        None,
        make_zip({"ledger.xlsx": valid_workbook})[:200],
        make_zip({"notes.txt": "none today"}),
        make_zip({"ledger.xlsx": valid_workbook, "backup/Ledger.XLSX": valid_workbook}),
        make_zip({"ledger.xlsx": "not a workbook"}),
        make_zip({"ledger.xlsx": make_workbook({})}),
        make_zip(
            {
                "ledger.xlsx": make_workbook(
                    SHEETS | {"Short": {1: HEADER[:1] + HEADER[2:3], 2: [1, 2]}}
                )
            }
        ),
        make_zip({"ledger.xlsx": make_workbook({"Late header": {2: HEADER}})}),
    ]
    return write_tables(
        data,
        workbook_archives=[
            (n, f"{n}.zip", content) for n, content in enumerate(contents)
        ],
    )


def test_audit_reports_outcome_for_each_archive(spark, deliveries):
    audit_df = intake.workbook_intake_audit(spark, deliveries)
    assert collect_by_key(
        audit_df, "archive_id", "outcome", "sheet_count", "absent_columns"
    ) == {
        0: ("accepted", 2, []),
        1: ("accepted", 2, []),
        2: ("unreadable_archive", None, []),
        3: ("unreadable_archive", None, []),
        4: ("no_workbook", None, []),
        5: ("several_workbooks", None, []),
        6: ("unreadable_workbook", None, []),
        7: ("unreadable_workbook", None, []),
        8: ("missing_columns", 3, ["invoice_datetime", "sku_id"]),
        9: (
            "missing_columns",
            1,
            ["invoice_datetime", "invoice_id", "quantity", "sku_id"],
        ),
    }


def test_ingests_accepted_archives_idempotently(spark, deliveries, out):
    intake.ingest_workbook_archives(spark, deliveries, out)
    lines = intake.ingest_workbook_archives(spark, deliveries, out).collect()

    assert len(lines) == 2 * len(EXPECTED_LINES)
    assert set(map(tuple, lines)) == {
        (archive_id, *line) for archive_id in (0, 1) for line in EXPECTED_LINES
    }
    assert latest(spark, out).read_table("refused_archives").count() == 8
    with pytest.raises(DataQualityError):
        intake.ingest_workbook_archives(spark, deliveries, out, Settings(strict=True))


@pytest.mark.parametrize("workbook_name", ["Sales.xlsx", None])
def test_file_ingestion_output_is_valid_preparation_input(
    spark, data, out, workbook_name
):
    (data / "workbook_archives.files").mkdir()
    content = (
        make_zip({workbook_name: make_workbook(SHEETS)})
        if workbook_name
        else make_workbook(SHEETS)
    )
    (data / "workbook_archives.files" / "north").write_bytes(content)

    lines_df = intake.ingest_workbook_archives(
        spark, data, out, Settings(workbook_name=workbook_name)
    )

    assert set(map(tuple, lines_df.drop("archive_id").collect())) == EXPECTED_LINES
    assert preparation.dense_daily_panel(spark, out).collect() == [
        ("1001", day("2011-01-01"), 6)
    ]


def test_panel_restatement_deduplicates_archives_and_is_idempotent(spark, data, out):
    def make_archive(*lines):
        return make_zip(
            {
                "ledger.xlsx": make_workbook(
                    {"sales": dict(enumerate([HEADER, *lines], 1))}
                )
            }
        )

    content = make_archive(
        ["9", "A", 4, "2020-01-03 10:00:00"],
        ["9", "N", 1, "2020-01-11 10:00:00"],
        ["9", "A", "many"],
    )
    archives = [
        (1, "first.zip", content),
        (2, "resent.zip", content),
        (3, "lost.zip", None),
    ]
    archives.append(
        (4, "earlier.zip", make_archive(["8", "A", 2, "2019-12-31 10:00:00"]))
    )
    lines = [
        ("1", "A", None, 1.0, datetime(2020, 1, january_day)) for january_day in (1, 10)
    ]
    write_tables(data, invoice_lines=lines, workbook_archives=archives)

    for _ in range(2):
        changes_df = intake.restate_panel_from_deliveries(spark, data, out)

    assert {row.forecast_origin_date.day: row[2:] for row in changes_df.collect()} == {
        31: ("added", 2, 5, None, None),
        1: ("revised", 1, 4, 1, 0),
        2: ("revised", 0, 4, 0, 0),
        3: ("revised", 4, 1, 0, 1),
        4: ("added", 0, 1, None, None),
    }
    restated_folder = latest(spark, out / "restated")
    rejection_reasons = collect_by_key(
        restated_folder.read_table("refused_archives"), "archive_id", "outcome"
    )
    assert rejection_reasons == {2: "resent", 3: "unreadable_archive"}
    assert (
        restated_folder.read_table("quarantine").count() == 1
        and len(list((out / "restated").iterdir())) == 1
    )


def test_rows_are_emitted_before_archive_outcome_and_dropped_if_a_later_sheet_is_invalid(
    spark,
):
    archives = [
        (1, "", make_workbook(SHEETS)),
        (2, "", make_workbook(SHEETS | {"Last": {1: HEADER[:2]}})),
    ]
    unpacked_df = workbooks.unpack_archives(
        frame(spark, "workbook_archives", archives), None
    )
    outcomes = [row.outcome for row in unpacked_df.filter("archive_id = 2").collect()]

    assert outcomes == [None] * len(EXPECTED_LINES) + ["missing_columns"]
    assert [
        row.archive_id for row in workbooks.invoice_lines(unpacked_df).collect()
    ] == [1] * len(EXPECTED_LINES)
