from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from shelfcast.llm import hot_groups
from shelfcast.llm.hot_groups import group_totals, join_totals, with_totals


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_df(spark):
    return spark.range(0, 9000, numPartitions=6).withColumn(
        "key", expr("if(id % 3 = 0, -1, id div 4)")
    )


def test_hot_key_is_distributed_evenly_across_partitions(spark, uncoalesced):
    df = make_skewed_df(spark)
    joined_rows = (
        with_totals(df, "key", top=F.max("id"))
        .select("id", "key", "top", spark_partition_id())
        .collect()
    )
    expected_df = df.withColumn("top", F.max("id").over(Window.partitionBy("key")))
    assert sorted(row[:3] for row in joined_rows) == sorted(
        map(tuple, expected_df.collect())
    )
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values())
        < 1.25 * 9000 / 8
    )


def test_join_drops_unmatched_keys_when_hot_groups_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(hot_groups, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(hot_groups, "MAX_HOT_GROUPS", 5)
    df = make_skewed_df(spark)
    totals_df = group_totals(df, "key").filter("count > 2")
    expected_df = df.join(totals_df, "key", "left_semi").select(*df.columns)
    assert sorted(join_totals(df, totals_df, "key").collect()) == sorted(
        expected_df.collect()
    )
    assert join_totals(df, totals_df.filter("count < 0"), "key").collect() == []
