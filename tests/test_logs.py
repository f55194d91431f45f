import json
import math
from datetime import datetime, timedelta

import pytest

from shelfcast.errors import DataQualityError
from shelfcast.plans import logs
from shelfcast.settings import Settings
from shelfcast.sources.folders import Folder
from tests.support import collect_by_key, day, latest, write_tables
from tests.traffic import MODEL, START_TIME, TrafficBuilder

STRICT_SETTINGS = Settings(strict=True)


def read_appended_table(spark, path, table_name):
    return Folder(spark, str(path)).read_appended(table_name)


def collect_verdicts(df):
    return [row.verdict for row in sorted(df.collect())]


def test_ingestion_is_idempotent_and_invalid_lines_do_not_block_valid_ones(
    spark, data, out
):
    # The first four lines are intentionally invalid.
    traffic = TrafficBuilder()
    traffic.line("a", logged_at="2026-01-01T00:00:00")
    traffic.line("a", features="{}")
    traffic.line("a", features='{"lag": 1} trailing')
    traffic.line("a", prediction=math.inf)
    traffic.line("a", prediction=1.0)
    traffic.line("a", prediction=2.0, log_name="reference", model_version="2")
    traffic.line("A", prediction=3.0)
    write_tables(data, prediction_log=traffic.log[::-1])

    for _ in range(2):
        df = logs.ingest_prediction_log(spark, data, out)

    rejection_reasons = ["bad_time", "bad_features", "bad_features", "bad_prediction"]
    assert collect_verdicts(df) == [
        *rejection_reasons,
        "accepted",
        "duplicate",
        "accepted",
    ]
    assert collect_by_key(
        read_appended_table(spark, out, "observations"), "request_id", "prediction"
    ) == {"a": 1, "A": 3}
    assert latest(spark, out).read_table("quarantine").count() == 5
    with pytest.raises(DataQualityError, match="unusable"):
        logs.ingest_prediction_log(spark, data, out, STRICT_SETTINGS)
    with pytest.raises(DataQualityError, match="empty"):
        logs.ingest_prediction_log(
            spark, write_tables(data, prediction_log=[]), out, STRICT_SETTINGS
        )


def test_jsonl_and_csv_records_are_numbered_in_file_order(spark, data):
    traffic = TrafficBuilder()
    traffic.line("a", prediction=1.0)
    record = traffic.log[0] | {"features": {"z": 1, "a": 2}}
    record["timestamp"] = record.pop("logged_at")
    del record["line_no"], record["log_name"]
    # The second record is intentionally truncated.
    lines = [
        json.dumps(record),
        "",
        json.dumps(record)[:-9],
        " ",
        json.dumps(record | {"prediction": 2.0}),
    ]
    (data / "prediction_log.jsonl").write_text("\n".join(lines))

    assert collect_verdicts(logs.ingest_prediction_log(spark, data)) == [
        "accepted",
        "bad_time",
        "duplicate",
    ]
    assert logs.observation_identity(spark, data).first()[3:6] == ("z,a", 0, 1)
    assert collect_by_key(
        logs.join_delayed_labels(spark, data), "prediction", "actual"
    ) == {1: None}

    labels = [f"a,0,{actual},2026-01-09T00:00:00Z" for actual in ("many", 5, 6)]
    (data / "delayed_labels.csv").write_text(
        "\n".join(["request_id,row_index,actual,observed_at", *labels])
    )
    assert collect_by_key(
        logs.join_delayed_labels(spark, data), "prediction", "actual"
    ) == {1: 5}


def test_quoted_newline_does_not_split_csv_row(spark, data):
    (data / "delayed_labels.csv").write_text(
        'request_id,row_index,actual,observed_at\n"a\nb",0,5,soon\nc,1,6,late\n'
    )
    assert collect_by_key(
        logs.read_labels(spark, data), "line_no", "request_id", "actual"
    ) == {1: ("a\nb", 5), 2: ("c", 6)}


def test_keeps_first_mature_label_and_appends_late_arrivals(spark, data, out):
    traffic = TrafficBuilder()
    traffic.line("a")
    traffic.line("b")
    traffic.label(None, 200)
    traffic.label("a", 200, actual=-1.0)
    traffic.label("a", 200, observed_at="2026-02-01T00:00:00")
    traffic.label("stranger", 200)
    traffic.label("a", 167.999)
    traffic.label("a", 168, actual=2.5)
    traffic.label("a", 200, actual=9.0)
    df = logs.ingest_delayed_labels(spark, write_tables(data, **traffic.tables()), out)
    assert collect_verdicts(df) == [
        "bad_key",
        "bad_actual",
        "bad_time",
        "orphan",
        "premature",
        "accepted",
        "duplicate",
    ]
    with pytest.raises(DataQualityError):
        logs.ingest_delayed_labels(spark, data, out, STRICT_SETTINGS)

    traffic.label("b", 20_000, actual=4.0)
    logs.ingest_delayed_labels(
        spark, write_tables(data, delayed_labels=traffic.labels[-2:]), out
    )
    assert collect_by_key(
        read_appended_table(spark, out, "labels"), "request_id", "actual"
    ) == {"a": 2.5, "b": 4}


def make_receipt(request_id, **overrides):
    defaults = {
        "sent_records": ['{ "lag": 1.0 }'],
        "predictions": [0.000001],
        "model_version": "1",
    }
    return {
        "request_id": request_id,
        "model_name": MODEL["model_name"],
        **defaults,
        **overrides,
    }


def test_receipts_are_reconciled_with_the_raw_log(spark, data, out):
    traffic = TrafficBuilder()
    cases = {
        "matched": {},
        "missing": {},
        "duplicate_event": {},
        "duplicate_receipt": {},
        "identity_mismatch": {"model_version": "2"},
        "feature_mismatch": {"sent_records": []},
        "prediction_mismatch": {"predictions": [None]},
    }
    for request_id in [*cases.keys() - {"missing"}, "duplicate_event", "unrelated"]:
        traffic.line(request_id)
    receipts = [
        *(make_receipt(outcome, **overrides) for outcome, overrides in cases.items()),
        make_receipt("duplicate_receipt"),
    ]
    write_tables(data, prediction_log=traffic.log, client_receipts=receipts)

    outcomes = collect_by_key(
        logs.reconcile_receipts(spark, data, out), "request_id", "outcome"
    )
    assert outcomes == {name: name for name in cases}
    assert (
        latest(spark, out).read_document("counts").items()
        >= {"expected": 7, "matched": 1}.items()
    )
    with pytest.raises(DataQualityError):
        logs.reconcile_receipts(spark, data, out, STRICT_SETTINGS)


def test_backfill_only_labels_mature_unlabelled_predictions_with_known_keys(
    spark, data, out
):
    row_keys = {
        "due": [("A", "2026-01-02")],
        "reported": [("A", "2026-01-02")],
        "too recent": [("A", "2026-01-02")],
        "week not over": [("A", "2026-01-04")],
        "unknown": [("B", "2026-01-02")],
        "ambiguous": [("A", "2026-01-01"), ("A", "2026-01-02")],
    }
    traffic = TrafficBuilder()
    for request_id in row_keys:
        traffic.line(request_id, 1 if request_id == "too recent" else 0)
    traffic.label("reported", 168, actual=99.0)
    receipts = [
        make_receipt(name, row_keys=[(sku, day(origin))])
        for name, keys in row_keys.items()
        for sku, origin in keys
    ]
    sales = [("1", "A", None, float(n), datetime(2026, 1, n)) for n in (1, 2, 3, 9, 10)]
    write_tables(
        data, **traffic.tables(), client_receipts=2 * receipts, invoice_lines=sales
    )

    for _ in range(2):
        backfilled_df = logs.backfill_mature_labels(
            spark, data, out, Settings(run_time=START_TIME + timedelta(days=7))
        )

    assert collect_by_key(backfilled_df, "request_id", "actual") == {"due": 12}
    assert collect_by_key(
        read_appended_table(spark, out, "labels"), "request_id", "actual"
    ) == {"due": 12, "reported": 99}
