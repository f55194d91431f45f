"""Tests for validation of input sales histories and the features derived from them."""

import gzip
import json
import math
import random

import pytest

from shelfcast.errors import DataQualityError, StaleInputError
from shelfcast.plans import forecasts, forecasts_sql, validation, validation_sql
from shelfcast.settings import Settings
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    frame,
    latest,
    run_sql,
    write_tables,
)

ORIGIN_DATE = day("2020-03-01")


def make_sales_series(sku, start_date="2020-01-01", days=80):
    """Build daily sales rows with units increasing from 1, except for three zero-sales days."""
    return [
        (sku, day(start_date, n), 0.0 if 10 <= n <= 12 else n + 1.0)
        for n in range(days)
    ]


def compute_expected_labels(rows):
    return [
        (*row, sum(future_row[2] for future_row in rows[n + 1 : n + 8]))
        for n, row in enumerate(rows[:-7])
    ]


def with_units(rows, position, units):
    return [(*row[:2], units) if n == position else row for n, row in enumerate(rows)]


# Synthetic histories, each with one deliberate defect or edge case and its expected validation status.
INVALID_SERIES = {
    " padded": ("bad_sku", make_sales_series(" padded")),
    None: ("bad_sku", make_sales_series(None)),
    "undated": ("bad_date", [*make_sales_series("undated"), ("undated", None, 1.0)]),
    "future": ("no_history", make_sales_series("future", "2020-03-02", 5)),
    "negative": ("bad_units", with_units(make_sales_series("negative"), 5, -1.0)),
    "fraction": ("bad_units", with_units(make_sales_series("fraction"), 5, 1.5)),
    "nan": ("bad_units", with_units(make_sales_series("nan"), 5, math.nan)),
    "infinite": ("bad_units", with_units(make_sales_series("infinite"), 5, -math.inf)),
    "vast": ("bad_units", with_units(make_sales_series("vast"), 5, 1e19)),
    "twice": (
        "duplicate_day",
        [*make_sales_series("twice")[1:], make_sales_series("twice")[7]],
    ),
    "hole": ("gap", make_sales_series("hole")[:20] + make_sales_series("hole")[23:]),
    "stops": ("gap", make_sales_series("stops", days=60)),
    "idle": ("no_first_sale", with_units(make_sales_series("idle"), 0, 0.0)),
    "young": ("short_history", make_sales_series("young", "2020-02-03", 40)),
    "just old enough": ("ok", make_sales_series("just old enough", "2020-02-02", 40)),
    "bad later": ("ok", with_units(make_sales_series("bad later"), 70, math.nan)),
}
HISTORY = [row for _, rows in INVALID_SERIES.values() for row in rows]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (validation.history_row_faults, validation_sql.HISTORY_ROW_FAULTS),
        (validation.history_gaps, validation_sql.HISTORY_GAPS),
        (validation.target_audit, validation_sql.TARGET_AUDIT),
        (validation.validate_demand_tables, validation_sql.VALIDATE_DEMAND_TABLES),
        (forecasts.lagged_rolling_mean, forecasts_sql.LAGGED_ROLLING_MEAN),
    ],
    ids=["faults", "gaps", "audit", "checks", "lags"],
)
def test_matches_reference_sql_on_invalid_tables(spark, data, job, sql):
    labels = [
        label
        for sku in [*INVALID_SERIES, "", "stranger"]
        for label in compute_expected_labels(make_sales_series(sku))
    ]
    labels += [
        labels[3],
        ("hole", None, None, math.nan),
        ("young", day("2020-03-20"), 1.0, -0.5),
    ]
    write_tables(data, sku_history=HISTORY, history_targets=labels[2:])
    assert_same_rows(job(spark, data), run_sql(data, sql))


def write_csv(path, header, rows):
    text = "\n".join([header, *(",".join(map(str, row)) for row in rows)])
    path.write_bytes(gzip.compress(text.encode()))


def test_valid_csv_tables_pass_validation_with_skus_read_as_strings(spark, data, out):
    history = [row[::-1] for sku in ("007", "7") for row in make_sales_series(sku)]
    write_csv(data / "sku_history.csv.gz", "daily_sold_units,date,sku_id", history)
    header = "sku_id,forecast_origin_date,daily_sold_units,demand_next_7d_units"
    write_csv(
        data / "history_targets.csv.gz",
        header,
        compute_expected_labels(make_sales_series("007"))
        + compute_expected_labels(make_sales_series("7")),
    )

    checks_df = validation.validate_demand_tables(
        spark, data, out, Settings(strict=True)
    )

    assert [row.passed for row in checks_df.collect()] == [True] * 21
    totals = latest(spark, out).read_document("validation")["totals"]["sku_history"]
    assert totals == {
        "row_count": 160,
        "sku_count": 2,
        "first_date": "2020-01-01",
        "last_date": "2020-03-20",
    }

    write_csv(
        data / "sku_history.csv.gz", "sale_date,sku_id", [row[1:] for row in history]
    )
    with pytest.raises(DataQualityError, match="lacks the columns.*daily_sold_units"):
        validation.validate_demand_tables(spark, data, out)


def test_strict_validation_fails_on_empty_tables_but_still_writes_report(
    spark, data, out
):
    write_tables(data, sku_history=[], history_targets=[])
    with pytest.raises(DataQualityError, match="sku_history.empty_table"):
        validation.validate_demand_tables(spark, data, out, Settings(strict=True))
    checks = latest(spark, out).read_document("validation")["checks"]
    assert len(checks) == 21
    failed_checks = sorted(
        check["check_name"] for check in checks if check["violations"]
    )
    assert failed_checks == ["empty_table", "empty_table", "last_origin"]


def test_stored_fingerprints_detect_changed_table(spark, data, out):
    write_tables(
        data,
        **dict.fromkeys(validation.FINGERPRINTED_TABLES, []) | {"sku_history": HISTORY}
    )
    fingerprints_df = validation.dataset_fingerprint(spark, data, out)
    assert collect_by_key(fingerprints_df, "table_name", "row_count")[
        "sku_history"
    ] == len(HISTORY)

    write_tables(data, sku_history=HISTORY[::-1])
    validation.dataset_fingerprint(spark, data, recorded_dir=out)
    write_tables(data, sku_history=HISTORY[1:])
    with pytest.raises(StaleInputError, match="sku_history"):
        validation.dataset_fingerprint(spark, data, recorded_dir=out)
