"""Identifier normalization and validation."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, regexp_replace, substring, when

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Pattern for request ids that the service accepts unchanged.
_REQUEST_ID = r"\A[A-Za-z0-9_.-]{1,64}\z"


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check whether text starts and ends with visible ASCII, as nearly all ids do. Much cheaper than trimming."""
    return substring(text, 1, 1).between("!", "~") & substring(text, -1, 1).between(
        "!", "~"
    )


def _trim(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return when(_has_visible_ascii_ends(text), text).otherwise(_trim(text))


def normalize_sku(code: Column) -> Column:
    """Trim a stock code and remove the ".0" suffix that spreadsheets add to numbers. Return null if empty."""
    normalized = nullif(regexp_replace(_trim(code), r"\A([0-9]+)\.0\z", "$1"), lit(""))
    return when(_has_visible_ascii_ends(code) & ~code.endswith(".0"), code).otherwise(
        normalized
    )


def is_request_id(text: Column) -> Column:
    """Check whether a caller-supplied request id is safe to log. Never null."""
    return text.isNotNull() & text.rlike(_REQUEST_ID)
