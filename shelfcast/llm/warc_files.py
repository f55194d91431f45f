"""Read and write plain or gzipped WARC files compatible with other crawling tools."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substring

from shelfcast.errors import DataQualityError

RECORD_END = b"\r\n\r\n"

_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` as one ``header, payload`` row per record; ``header`` includes any HTTP header.

    Each file is decompressed record by record in a single task. A truncated or malformed record fails the read.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            for header, payload in _parse_records(file_path.as_py(), content.as_py()):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    files = spark.read.load(str(path), "binaryFile").select("path", "content")
    return files.mapInArrow(parse_files, "header binary, payload binary")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new folder as gzipped WARC files, one per partition."""
    unterminated = substring("record", 1, length("record") - len(RECORD_END))
    records.select(unterminated.cast("string")).write.text(
        str(path), "gzip", lineSep=RECORD_END.decode()
    )


def _parse_records(file_path: str, content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while (
            not header.endswith(RECORD_END)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise DataQualityError(f"{file_path} holds a torn or malformed WARC record")
        http_header, blank_line, payload = block.partition(RECORD_END)
        yield (
            (header + http_header + blank_line, payload)
            if _HTTP_CONTENT_TYPE.search(header)
            else (header, block)
        )
