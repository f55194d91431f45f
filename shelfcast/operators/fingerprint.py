"""Digests of table content that are independent of row order and file layout."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    expr,
    lit,
    sha2,
    shiftright,
)

from shelfcast.errors import StaleInputError

DIGEST_TERMS = tuple(f"term_{index}" for index in range(9))


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return ``hash_0`` and ``hash_1``, together a 128-bit hash of the row's values and null positions."""
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return [
        expr(f"xxhash64({seed}, {hash_args})").alias(f"hash_{seed}") for seed in (0, 1)
    ]


def row_digest_terms(columns: Sequence[str]) -> dict[str, Column]:
    """Return a row's contribution to each of the ``DIGEST_TERMS``: a count of 1 and its hashes in 16-bit slices.

    Terms are summed, so duplicates affect the digest but row order does not. Sums cannot overflow below 2^47 rows.
    """
    slices = (
        shiftright(row_hash, shift).bitwiseAND(65535)
        for row_hash in row_hashes(columns)
        for shift in (0, 16, 32, 48)
    )
    return dict(zip(DIGEST_TERMS, (lit(1), *slices)))


def aggregate_digest(terms: Iterable[Column | str]) -> Column:
    """Aggregate ``row_digest_terms``, or their partial sums, into a digest."""
    row_count, *hash_sums = map(F.sum, terms)
    return sha2(concat_ws(":", coalesce(row_count, lit(0)), *hash_sums), 256)


def fingerprint(table: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``digest``."""
    return table.agg(
        count("*").alias("row_count"),
        aggregate_digest(row_digest_terms(table.columns).values()).alias("digest"),
    )


def fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name``, ``row_count`` and ``digest`` of each table."""
    table_fingerprints = (
        fingerprint(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, table_fingerprints)


def digests(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return the digest of each table, keyed by table name."""
    return {row.table_name: row.digest for row in fingerprints(tables).collect()}


def require_unchanged(
    tables: Mapping[str, DataFrame], expected_digests: Mapping[str, str]
) -> None:
    """Raise ``StaleInputError`` unless every table matches its expected digest."""
    changed_tables = sorted(
        name
        for name, digest in digests(tables).items()
        if expected_digests.get(name) != digest
    )
    if changed_tables:
        raise StaleInputError(f"changed since they were checked: {changed_tables}")
