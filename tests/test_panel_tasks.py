"""Dense panel partitioning is based on the expanded row count, not the size of the input sales."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators import panel
from shelfcast.plans import preparation
from shelfcast.settings import DEFAULTS
from tests.support import write_tables


@pytest.mark.parametrize("is_stored", [False, True])
def test_densifying_sparse_sales_keeps_partition_sizes_bounded(
    spark, data, monkeypatch, is_stored
):
    monkeypatch.setattr(panel, "TASK_DAYS", 15_000)
    sales = [
        (f"S{sku}", datetime(year, 1, 1)) for sku in range(400) for year in (2010, 2011)
    ]
    lines = [
        {"invoice_id": "1", "sku_id": sku, "quantity": 1.0, "invoice_datetime": sold_at}
        for sku, sold_at in sales
    ]
    args = spark, write_tables(data, invoice_lines=lines), DEFAULTS
    dense_df = (
        panel.densify(preparation.stored_daily_sales(*args))
        if is_stored
        else preparation.dense_panel(*args)
    )

    partition_sizes = [
        size for _, size in dense_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 366 and max(partition_sizes) < 30_000
