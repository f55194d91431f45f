"""Read an XLSX workbook row by row using only the standard library."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from zipfile import ZipFile

Cell = str | Decimal
Rows = Iterator[tuple[int, dict[int, Cell]]]


def iter_sheets(workbook: ZipFile) -> Iterator[tuple[str, Rows]]:
    """Yield each worksheet's name and non-empty rows in tab order. Rows are (row number, cells by column) pairs."""
    workbook_part = _get_related_parts(workbook, "", "officeDocument").popitem()[1]
    worksheets = _get_related_parts(workbook, workbook_part, "worksheet")
    shared_strings = [
        _text(item)
        for part in _get_related_parts(
            workbook, workbook_part, "sharedStrings"
        ).values()
        for item in _iter_elements(workbook, part, "si")
    ]
    for sheet in _iter_elements(workbook, workbook_part, "sheet"):
        rel_id = next(
            (value for key, value in sheet.items() if key.endswith("}id")), None
        )
        if rel_id in worksheets:
            yield sheet.attrib["name"], _rows(
                workbook, worksheets[rel_id], shared_strings
            )


def _get_related_parts(workbook: ZipFile, part: str, rel_type: str) -> dict[str, str]:
    """Return the target paths of a part's relationships of the given type, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    relationships = _iter_elements(
        workbook, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    )
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        for rel in relationships
        if rel.attrib["Type"].endswith(f"/{rel_type}")
    }


def _iter_elements(
    workbook: ZipFile, part: str, local_name: str
) -> Iterator[ElementTree.Element]:
    """Yield XML elements with the given local name, clearing each after use to free memory."""
    with workbook.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == local_name:
                yield element
                element.clear()


def _rows(workbook: ZipFile, part: str, shared_strings: list[str]) -> Rows:
    row_number = 0
    for row in _iter_elements(workbook, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        cells = {}
        for cell in row:
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            value = _parse_cell_value(cell, shared_strings)
            if value is not None:
                cells[column_number] = value
        if cells:
            yield row_number, cells


def _parse_column_number(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = 26 * column_number + ord(letter) - ord("A") + 1
    return column_number


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> Cell | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline_string = cell.find("{*}is")
        return None if inline_string is None else _text(inline_string)
    raw_value = cell.findtext(cell.tag[:-1] + "v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "n":
        return Decimal(raw_value)
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    if cell_type == "d":
        return raw_value.replace("T", " ")
    return shared_strings[int(raw_value)] if cell_type == "s" else raw_value


def _text(item: ElementTree.Element) -> str:
    """Extract plain or rich text content, excluding phonetic hints."""
    return "".join(
        run.text or "" for run in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))
    )
