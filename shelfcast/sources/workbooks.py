"""Extract invoice lines from zipped workbooks.

Spark distributes the archives across tasks. Python only extracts cells; casting and cleaning use Spark
expressions. An archive is the unit of work because compressed sheets are not splittable. Its rows are
emitted in batches, followed by an outcome row, and are kept only if that outcome is ``accepted``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Generator, Iterable, Iterator, Mapping
from decimal import Decimal
from functools import partial
from itertools import islice
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions.instants import from_date_serial, parse_local_time
from shelfcast.functions.numbers import plain_decimal
from shelfcast.functions.text import normalize_sku, strip
from shelfcast.operators.cleaning import REQUIRED_COLUMNS
from shelfcast.operators.lookup import Lookup
from shelfcast.sources import xlsx

# Maps normalized headers (lowercase, alphanumeric only) to canonical column names.
HEADER_ALIASES = {
    "invoice": "invoice_id",
    "invoiceno": "invoice_id",
    "stockcode": "sku_id",
    "quantity": "quantity",
    "invoicedate": "invoice_datetime",
    "price": "unit_price",
    "unitprice": "unit_price",
    "description": "description",
    "customerid": "customer_id",
    "country": "country",
}
DESCRIPTIVE_COLUMNS = ("description", "customer_id", "country")
LINE_COLUMNS = (*REQUIRED_COLUMNS, "unit_price", *DESCRIPTIVE_COLUMNS)

_EXTRACTED_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "outcome": pa.string(),
        "sheet_count": pa.int32(),
        "absent_columns": pa.list_(pa.string()),
        "source_sheet": pa.string(),
        "sheet_row": pa.int32(),
        **dict.fromkeys(LINE_COLUMNS, pa.string()),
        "date_serial": pa.float64(),
    }
)
# Yields batches of an archive's invoice lines and returns its validation outcome.
_BatchGenerator = Generator[pa.RecordBatch, None, dict]
_BATCH_ROWS = 10_000
_MAX_DOUBLE_EXPONENT = 330

# Exceptions the standard library raises for truncated, encrypted or malformed archives and sheets.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    OSError,
    EOFError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,
)


def match_headers(headers: Iterable[tuple[int | str, object]]) -> dict[str, int | str]:
    """Map each known column to its first position, given (position, header) pairs ordered left to right."""
    positions: dict[str, int | str] = {}
    for position, header in headers:
        column = HEADER_ALIASES.get(re.sub("[^a-z0-9]", "", str(header).lower()))
        if column:
            positions.setdefault(column, position)
    return positions


def unpack_archives(
    archives_df: DataFrame, workbook_name: str | None, with_lines: bool = True
) -> DataFrame:
    """Extract each archive once, producing the input for ``get_archive_outcomes`` and ``invoice_lines``.

    Without a ``workbook_name``, each input file is treated as the workbook itself. Parsing an archive costs
    far more than shuffling it, so archives are repartitioned evenly regardless of their storage layout.
    """
    num_partitions = int(
        archives_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = archives_df.select("archive_id", "zip_bytes").repartition(
        num_partitions, "archive_id"
    )
    unpack_batches = partial(
        _unpack_batches, workbook_name and workbook_name.lower(), with_lines
    )
    return repartitioned_df.mapInArrow(
        unpack_batches, from_arrow_schema(_EXTRACTED_SCHEMA)
    )


def get_archive_outcomes(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per archive indicating whether it has exactly one readable workbook with the required columns."""
    return unpacked_df.dropna(subset="outcome").select(
        "archive_id", "outcome", "sheet_count", "absent_columns"
    )


def invoice_lines(unpacked_df: DataFrame) -> DataFrame:
    """Return typed invoice lines from all sheets of the accepted archives."""
    rejected_df = (
        get_archive_outcomes(unpacked_df)
        .where(col("outcome") != "accepted")
        .select("archive_id", "outcome")
    )
    lines_df = Lookup(rejected_df, ["archive_id"]).join(
        unpacked_df.where(isnull("outcome")).drop("outcome"), "left"
    )
    return _cast_columns(lines_df.where(isnull("outcome"))).select(
        "archive_id", "source_sheet", "sheet_row", *LINE_COLUMNS
    )


def _cast_columns(df: DataFrame) -> DataFrame:
    trimmed = {column: strip(col(column)) for column in LINE_COLUMNS}
    typed_columns = {
        "invoice_id": trimmed["invoice_id"],
        "sku_id": normalize_sku(col("sku_id")),
        "quantity": plain_decimal(trimmed["quantity"]),
        "invoice_datetime": coalesce(
            from_date_serial(col("date_serial")),
            parse_local_time(trimmed["invoice_datetime"]),
        ),
        "unit_price": plain_decimal(trimmed["unit_price"]),
    }
    return df.withColumns(typed_columns).drop("date_serial")


def _unpack_batches(
    workbook_name: str | None, with_lines: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_id, content in zip(
            batch["archive_id"].to_pylist(), batch["zip_bytes"]
        ):
            outcome = yield from _read_archive(
                archive_id, content.as_py() or b"", workbook_name, with_lines
            )
            yield pa.RecordBatch.from_pylist(
                [{"archive_id": archive_id, "absent_columns": [], **outcome}],
                _EXTRACTED_SCHEMA,
            )


def _read_archive(
    archive_id: int, content: bytes, workbook_name: str | None, with_lines: bool
) -> _BatchGenerator:
    try:
        if workbook_name:
            archive = ZipFile(io.BytesIO(content))
            members = [
                name
                for name in archive.namelist()
                if posixpath.basename(name).lower() == workbook_name
            ]
            if len(members) != 1:
                return {"outcome": "several_workbooks" if members else "no_workbook"}
            content = archive.read(members[0])
    except _CORRUPT_FILE_ERRORS:
        return {"outcome": "unreadable_archive"}
    try:
        return (
            yield from _read_workbook(
                archive_id, ZipFile(io.BytesIO(content)), with_lines
            )
        )
    except _CORRUPT_FILE_ERRORS:
        return {"outcome": "unreadable_workbook"}


def _read_workbook(
    archive_id: int, workbook: ZipFile, with_lines: bool
) -> _BatchGenerator:
    sheet_count = 0
    missing_columns = set()
    for name, rows in xlsx.iter_sheets(workbook):
        sheet_count += 1
        row_number, cells = next(rows, (None, {}))
        positions = match_headers(sorted(cells.items())) if row_number == 1 else {}
        missing_columns.update(set(REQUIRED_COLUMNS) - set(positions))
        lines = (
            {
                "archive_id": archive_id,
                "source_sheet": name,
                **_parse_invoice_line(*row, positions),
            }
            for row in rows
            if with_lines
        )
        while chunk := list(islice(lines, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, _EXTRACTED_SCHEMA)
    if not sheet_count:
        return {"outcome": "unreadable_workbook"}
    if missing_columns:
        return {
            "outcome": "missing_columns",
            "sheet_count": sheet_count,
            "absent_columns": sorted(missing_columns),
        }
    return {"outcome": "accepted", "sheet_count": sheet_count}


def _parse_invoice_line(
    row_number: int, cells: dict[int, xlsx.Cell], positions: Mapping[str, int]
) -> dict:
    date_cell = cells.get(positions.get("invoice_datetime"))
    values = {
        column: _format_cell(cells[position])
        for column, position in positions.items()
        if position in cells
    }
    return {
        "sheet_row": row_number,
        **values,
        "date_serial": float(date_cell) if isinstance(date_cell, Decimal) else None,
    }


def _format_cell(cell: xlsx.Cell) -> str:
    """Return strings unchanged and format numbers in fixed-point notation, omitting decimals for integers."""
    if (
        isinstance(cell, str)
        or not cell.is_finite()
        or abs(cell.adjusted()) > _MAX_DOUBLE_EXPONENT
    ):
        return str(cell)
    return str(int(cell)) if cell == int(cell) else format(cell, "f")
