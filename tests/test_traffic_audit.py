from datetime import datetime

from shelfcast.plans import logs
from tests.support import collect_by_key, day, latest, write_tables
from tests.traffic import TrafficBuilder

ORIGIN_DATE = day("2026-01-01")


def test_audit_reports_each_feature_and_label_finding(spark, data, out):
    sales = [
        ("A", "2025-11-01", 1),
        ("A", "2026-01-01", 5),
        ("A", "2026-01-08", 3),
        ("young", "2025-12-30", 2),
    ]
    lines = [
        ("1", sku, None, float(units), datetime.fromisoformat(date))
        for sku, date, units in sales
    ]
    skewed_features = '{"month": "1", "sales_lag_1": null, "daily_sold_units": 5, "daily_sold_units": 6, "Month": 9}'
    cases = {
        "confirmed": (
            "A",
            ORIGIN_DATE,
            '{"daily_sold_units": 5.0, "month": 1, "other": 3}',
            (192, 3.0),
        ),
        "wrong": ("A", ORIGIN_DATE, skewed_features, (500, 4.0)),
        "early": ("A", ORIGIN_DATE, None, (191.9, 3.0)),
        "young": ("young", ORIGIN_DATE, skewed_features, (192, 0.0)),
        "cut off": ("A", day("2026-01-02"), None, (500, 3.0)),
        "stranger": ("B", ORIGIN_DATE, None, None),
    }
    traffic = TrafficBuilder()
    receipts = [
        {"request_id": "both", "row_keys": [(sku, ORIGIN_DATE)]} for sku in "AB"
    ]
    for request_id, (sku, origin, features, label) in cases.items():
        traffic.line(request_id, features=features)
        receipts += [{"request_id": request_id, "row_keys": [(sku, origin)]}] * 2
        if label:
            traffic.label(request_id, *label)
    for request_id in ("both", "unmapped"):
        traffic.line(request_id)
    write_tables(
        data, **traffic.tables(), client_receipts=receipts, invoice_lines=lines
    )

    audit_df = logs.audit_traffic_against_sales(spark, data, out)
    assert collect_by_key(
        audit_df,
        "request_id",
        "coverage",
        "skewed_features",
        "expected_actual",
        "label_finding",
    ) == {
        "confirmed": ("ok", [], 3, "confirmed"),
        "wrong": (
            "ok",
            ["daily_sold_units", "month", "sales_lag_1"],
            3,
            "wrong_actual",
        ),
        "early": ("ok", [], 3, "week_not_over"),
        "young": ("short_history", None, 0, "confirmed"),
        "cut off": ("ok", [], None, "unverifiable"),
        "stranger": ("unknown_sku", None, None, "unlabelled"),
    }
    report_df = spark.read.json(f"{latest(spark, out).path}/report.jsonl")
    counts = collect_by_key(report_df, "finding", "row_count")
    assert (
        counts.items()
        >= {
            "mapped": 6,
            "ambiguous": 1,
            "unmapped": 1,
            "ok": 4,
            "month": 1,
            "confirmed": 2,
        }.items()
    )
