"""Streaming aggregations of sales and service traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, panel, service
from shelfcast.operators.panel import DAY, SKU
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import output_folder
from shelfcast.streaming.runtime import (
    AppendTable,
    UpsertTable,
    catch_up,
    foreach_updated_batch,
    read_stream,
)

__all__ = ["stream_daily_sales", "stream_serving_counters"]


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate invoice lines and upsert into ``daily_sales``. Late lines update the totals for their event date."""
    output = output_folder(spark, output_dir)
    invoice_lines_df = read_stream(spark, data_dir, "invoice_lines", settings.streams)
    cleaned_df = cleaning.clean_lines(invoice_lines_df, settings.non_product_codes)
    totals_df = panel.daily_sales(cleaned_df)
    table = UpsertTable(output / "daily_sales", [SKU, DAY], totals_df.schema)
    quarantine = AppendTable(output, "quarantine", cleaning.invalid_lines(cleaned_df))
    catch_up(
        spark,
        foreach_updated_batch(totals_df, output, "daily_sales", table.upsert),
        quarantine.writer,
    )
    return table.read()


def stream_serving_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate request, error and latency metrics by instance and route, and upsert into ``counters``."""
    output = output_folder(spark, output_dir)
    totals_df = service.route_totals(
        read_stream(spark, data_dir, "service_log", settings.streams), settings.service
    )
    table = UpsertTable(
        output / "counters", [service.INSTANCE, "route"], totals_df.schema
    )
    catch_up(spark, foreach_updated_batch(totals_df, output, "counters", table.upsert))
    return table.read()
