"""Clean and classify raw invoice lines to identify sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, upper

from shelfcast.functions.logic import first_match, with_computed_columns
from shelfcast.functions.numbers import whole_number
from shelfcast.functions.text import normalize_sku, strip
from shelfcast.settings import NON_PRODUCT_CODES

REQUIRED_COLUMNS = ("invoice_id", "sku_id", "quantity", "invoice_datetime")
LINE_STATUSES = ("invalid", "cancelled", "not_positive", "non_product", "sale")


def is_cancellation(invoice_id: Column) -> Column:
    """Check whether a trimmed invoice id marks a cancellation."""
    return invoice_id.startswith("C") | invoice_id.startswith("c")


def clean_lines(
    lines_df: DataFrame, non_product_codes: Sequence[str] = NON_PRODUCT_CODES
) -> DataFrame:
    """Normalize ids and quantity, and assign each line one of the ``LINE_STATUSES``. Supports streaming input.

    No lines are dropped, and the original quantity is kept in ``raw_quantity``. Duplicate lines count as
    real purchases, price is ignored, and returns are flagged rather than netted against sales.
    """
    normalized_df = with_computed_columns(
        lines_df.withColumn("raw_quantity", col("quantity")),
        invoice_id=strip(col("invoice_id")),
        sku_id=normalize_sku(col("sku_id")),
        quantity=whole_number(col("quantity")),
    )
    invoice_id, sku_id, quantity, invoice_datetime = map(col, REQUIRED_COLUMNS)
    rules = {
        "invalid": invoice_id.isNull()
        | sku_id.isNull()
        | quantity.isNull()
        | invoice_datetime.isNull(),
        "cancelled": is_cancellation(invoice_id),
        "not_positive": quantity <= 0,
        "non_product": upper(sku_id).isin([code.upper() for code in non_product_codes]),
    }
    return normalized_df.withColumn("fate", first_match(rules, "sale"))


def sales(cleaned_df: DataFrame) -> DataFrame:
    """Return the lines that represent product demand."""
    return cleaned_df.filter(col("fate") == "sale")


def positive_lines(cleaned_df: DataFrame) -> DataFrame:
    """Return sales and service charges, which exploratory analysis needs to find more non-product codes."""
    return cleaned_df.filter(col("fate").isin("sale", "non_product"))


def invalid_lines(cleaned_df: DataFrame) -> DataFrame:
    """Return the lines that are missing a required value."""
    return cleaned_df.filter(col("fate") == "invalid")


def invalid_value_counts(cleaned_df: DataFrame) -> DataFrame:
    """Return one row with the count of missing or unparseable values in each required column."""
    return cleaned_df.agg(
        *(count_if(isnull(name)).alias(name) for name in REQUIRED_COLUMNS)
    )
