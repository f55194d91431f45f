import json
import math
from datetime import datetime, timedelta

import pytest
from shelfcast.operators import bundles
from shelfcast.settings import DEFAULTS
from tests.support import collect_by_key, day, frame, latest, write_tables
from tests.traffic import TrafficBuilder, bundle, make_feature_spec

PANEL_SPECS = [
    make_feature_spec(name, "integer", max_value=100.0)
    for name in DEFAULTS.features.names
]
ORIGIN_DATE = day("2020-02-01")


@pytest.fixture
def shop(data):
    """Write model bundles and sales by day offset from 2020-01-01. The forecast origin is day 31; sales end on day 45."""
    sales = {
        "A": {0: 1, 31: 5, 45: 1},
        "slow": {3: 2},
        "young": {4: 1},
        "vast": {0: 1, 30: 500},
        "later": {40: 1},
    }
    events = (
        (sku, units, datetime(2020, 1, 1) + timedelta(n))
        for sku in sales
        for n, units in sales[sku].items()
    )
    lines = [
        ("1", sku, None, float(units), timestamp) for sku, units, timestamp in events
    ]
    registry = [
        bundle("1", PANEL_SPECS, stage="production"),
        bundle("other", PANEL_SPECS[::-1]),
    ]
    return write_tables(data, invoice_lines=lines, model_bundles=registry)


def test_reports_violations_of_each_input_contract_rule(spark):
    cases = {
        "sound": (
            [
                make_feature_spec("a", min_value=1.0, max_value=1.0),
                make_feature_spec("A", "string", choices=[]),
            ],
            {},
            [],
        ),
        "": (
            [make_feature_spec("a")],
            {"max_batch_size": 10_001},
            ["bad_batch_size", "bad_identity"],
        ),
        "wide": (
            [make_feature_spec(str(n)) for n in range(201)],
            {},
            ["bad_feature_count"],
        ),
        "repeated": (
            [make_feature_spec("a"), make_feature_spec("a")],
            {},
            ["bad_name"],
        ),
        "unnamed": (
            [make_feature_spec("a"), make_feature_spec(None, "float")],
            {},
            ["bad_name", "bad_type"],
        ),
        "crossed": (
            [make_feature_spec("a", min_value=2.0, max_value=1.0)],
            {},
            ["bad_bounds"],
        ),
        "endless": (
            [make_feature_spec("a", max_value=math.inf, choices=[])],
            {},
            ["bad_bounds", "bad_choices"],
        ),
        "bounded text": (
            [make_feature_spec("a", "string", min_value=0.0)],
            {},
            ["bad_bounds"],
        ),
    }
    rows = [
        bundle(name, specs, **overrides)
        for name, (specs, overrides, _) in cases.items()
    ]
    registry_df = frame(spark, "model_bundles", rows)
    actual = collect_by_key(
        registry_df.withColumn("errors", bundles.contract_errors()),
        "model_version",
        "errors",
    )
    assert actual == {name: errors for name, (*_, errors) in cases.items()}
