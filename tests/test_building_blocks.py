"""Tests for ranking, quantiles, lookup joins, sampling, digests and output folders."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, spark_partition_id, when

from shelfcast.errors import DataQualityError, StaleInputError
from shelfcast.operators import fingerprint, lookup
from shelfcast.operators.ranking import exact_quantiles, with_rows_before
from shelfcast.operators.splits import sample_per_group
from shelfcast.sources.folders import Folder
from tests.support import assert_same_rows, collect_by_key, get_executed_plan, frame

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "p30": 0.3,
    "median": 0.5,
    "p999": 0.999,
    "highest": 1.0,
}


@pytest.fixture(params=["one range", "many ranges"])
def ranges(request, spark):
    """Toggle AQE partition coalescing, which merges small tables into a single range partition."""
    spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", request.param == "one range"
    )
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_exact_quantiles_match_numpy(spark, ranges):
    rng = random.Random(3)
    rows = [("hot", rng.expovariate(0.1)) for _ in range(3000)]
    rows += [("ties", float(rng.choice([0, 0, 0, 1, 7]))) for _ in range(500)]
    rows += [("single", -4.0), (None, 1.0), (None, 2.0), ("hot", None), ("void", None)]
    groups = defaultdict(list)
    for name, value in rows:
        if value is not None:
            groups[name].append(value)

    result = exact_quantiles(
        frame(spark, "name string, value double", rows),
        ["name"],
        "value",
        QUANTILE_LEVELS,
    )

    assert collect_by_key(
        result, "name", "value_count", "max_value", *QUANTILE_LEVELS
    ) == {
        name: pytest.approx(
            (
                len(values),
                max(values),
                *np.quantile(values, list(QUANTILE_LEVELS.values())),
            ),
            rel=1e-12,
        )
        for name, values in groups.items()
    }


def test_rows_before_is_exclusive_cumulative_sum_of_weights(spark, ranges):
    df = frame(
        spark,
        "id int, weight int",
        [(row_id, row_id % 3) for row_id in reversed(range(200))],
    )
    expected = {
        row_id: sum(prior_id % 3 for prior_id in range(row_id)) for row_id in range(200)
    }
    assert (
        collect_by_key(with_rows_before(df, [], ["id"], "weight"), "id", "rows_before")
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_uses_salted_join_above_broadcast_threshold(spark, monkeypatch, how):
    df = spark.range(0, 900, numPartitions=6).withColumn(
        "key", expr("if(id % 3 = 0, 0, nullif(id % 50, 7))")
    )
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    assert_same_rows(
        lookup.Lookup(lookup_df, ["key"]).join(df, how), df.join(lookup_df, "key", how)
    )

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 100)
    salted_df = lookup.Lookup(lookup_df, ["key"]).join(df, how)

    assert_same_rows(salted_df, df.join(lookup_df, "key", how))
    assert "Broadcast" not in get_executed_plan(salted_df)


@pytest.mark.parametrize("ranges", ["many ranges"], indirect=True)
@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_salted_join_spreads_hot_key_across_partitions(spark, ranges, hot_key):
    df = spark.range(0, 8_000, numPartitions=16).withColumn(
        "key", expr(f"if(id % 4 > 0, {hot_key}, id)")
    )
    dim_df = (
        spark.range(8_000)
        .select(col("id").cast("int").alias("key"), col("id").alias("found"))
        .hint("merge")
    )
    joined = (
        lookup.salted_join(df, dim_df, ["key"], "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )

    assert len(joined) == 8_000 and all(row.found == row.key for row in joined)
    assert max(Counter(row.task for row in joined).values()) < 3_500


def test_samples_are_exact_size_uniform_and_independent_of_partitioning(spark, ranges):
    df = spark.range(10_030).withColumn(
        "part", when(col("id") < 10_000, "large").otherwise("little")
    )
    sample = sample_per_group(df, ["part"], ["id"], 2_000, seed=42).collect()

    assert Counter(row.part for row in sample) == {"large": 2_000, "little": 30}
    assert len({row.id for row in sample}) == len(sample)
    decile_counts = Counter(row.id // 1_000 for row in sample if row.part == "large")
    assert all(150 < count < 250 for count in decile_counts.values())
    assert set(
        sample_per_group(df.repartition(3), ["part"], ["id"], 2_000, seed=42).collect()
    ) == set(sample)


def test_digests_detect_content_changes_and_ignore_row_order(spark):
    base = [("ab", "c"), (None, "x"), ("k", "k")]
    variants = {
        "base": base,
        "repeated once": [*base, base[0]],
        "repeated twice": [*base, base[0], base[0]],
        "removed": base[1:],
        "text moved": [("a", "bc"), *base[1:]],
        "null moved": [base[0], ("x", None), base[2]],
        "null emptied": [base[0], ("", "x"), base[2]],
        "empty": [],
    }
    tables = {
        name: frame(spark, "a string, b string", rows)
        for name, rows in variants.items()
    }
    digests = fingerprint.digests(tables)

    assert len(set(digests.values())) == len(variants)
    fingerprint.require_unchanged(
        {"base": frame(spark, "a string, b string", base[::-1]).repartition(2)}, digests
    )
    with pytest.raises(StaleInputError):
        fingerprint.require_unchanged({"base": tables["removed"]}, digests)


def test_interrupted_publish_is_not_visible_to_readers(spark, out):
    folder = Folder(spark, str(out))
    with pytest.raises(DataQualityError):
        folder.require_latest()
    with folder.publish() as version:
        version.write_document("note", "first")
    with pytest.raises(KeyboardInterrupt), folder.publish() as version:
        version.write_document("note", "stopped")
        raise KeyboardInterrupt

    assert folder.latest().read_document("note") == "first"
    with folder.publish() as version:
        version.write_document("note", "third")
    assert [version.read_document("note") for version in folder.editions()] == [
        "third",
        "first",
    ]


def test_stage_is_rebuilt_only_when_inputs_change(spark, out):
    folder = Folder(spark, str(out))
    built_versions = []
    versions = [
        folder.resume({"source": digest}, built_versions.append)
        for digest in ("a", "a", "b")
    ]
    assert built_versions == [versions[0], versions[2]]
    assert versions[0] == versions[1]


def test_json_reports_preserve_nulls_and_reject_nan(spark, out):
    folder = Folder(spark, str(out))
    folder.write_report(
        "fine", frame(spark, "mae double, alerts array<string>", [(None, ["a"])])
    )

    def read_part_files(name):
        return "".join(part.read_text() for part in Path(out, name).glob("part-*"))

    assert read_part_files("fine.jsonl") == '{"mae":null,"alerts":["a"]}\n'
    assert read_part_files("fine.csv") == 'mae,alerts\n,"[""a""]"\n'
    with pytest.raises(PySparkException, match="not finite"):
        folder.write_json_lines("broken", frame(spark, "mae double", [(float("nan"),)]))
