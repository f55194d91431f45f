import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, struct, unix_micros

from shelfcast.functions import instants, json_values, numbers, text
from shelfcast.functions.metrics import demand_segment, error_metrics
from tests.support import frame


def apply_column_function(spark, function, data_type, values):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def check(spark, function, data_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_sku_normalisation_preserves_case_and_leading_zeros(spark):
    cases = {
        "10.0": "10",
        "  007.0\t": "007",
        "　m\u0085": "m",
        "10A.0": "10A.0",
        "1.0.0": "1.0.0",
        "10.00": "10.00",
        "١.0": "١.0",
        "​x": "​x",
        " \t": None,
        "": None,
        None: None,
    }
    check(spark, text.normalize_sku, "string", cases)


def test_request_id_validation(spark):
    cases = {
        "a.B_-9": True,
        "x" * 64: True,
        "x" * 65: False,
        "ok\n": False,
        "": False,
        "é": False,
        None: False,
    }
    check(spark, text.is_request_id, "string", cases)


def test_whole_number_accepts_only_int64_values(spark):
    cases = {
        3.0: 3,
        -0.0: 0,
        -(2.0**63): -(2**63),
        2.0**63: None,
        1.5: None,
        math.inf: None,
        math.nan: None,
    }
    check(spark, numbers.whole_number, "double", cases)


def test_plain_decimal_parsing(spark):
    cases = {
        "12": 12.0,
        "-1.5": -1.5,
        "1d": None,
        "1e3": None,
        "1,5": None,
        "NaN": None,
        "": None,
    }
    check(spark, numbers.plain_decimal, "string", cases)


@pytest.mark.parametrize("bad", [math.nan, -math.inf, None])
def test_clip_prediction_rejects_non_finite_values(spark, bad):
    check(spark, numbers.clip_prediction, "double", {-2.0: 0.0, 2.5: 2.5})
    with pytest.raises(PySparkException, match="not finite"):
        apply_column_function(spark, numbers.clip_prediction, "double", [bad])


def test_parse_instant_requires_valid_timestamp_with_utc_offset(spark):
    valid = [
        "2011-11-06T01:30:00Z",
        "2012-02-29T23:59:59.999999+05:30",
        "2011-10-09T00:00:00.5-08:00",
        "2011-10-09T00:00:00-00:30",
        "2011-10-09T00:00:00+23:59",
        "1500-03-01T00:00:00Z",
    ]
    invalid = [
        "2011-10-09T00:00:00",
        "2011-02-29T00:00:00Z",
        "2011-10-09T24:00:00Z",
        "2011-10-09T00:00:60Z",
        "2011-10-09 00:00:00Z",
        "2011-10-09T00:00:00.1234567Z",
        "2011-10-09T00:00:00+0100",
        "2011-10-09T00:00:00Z\n",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    cases = {
        value: (datetime.fromisoformat(value) - epoch) // timedelta(microseconds=1)
        for value in valid
    }
    check(
        spark,
        lambda value: unix_micros(instants.parse_instant(value)),
        "string",
        cases | dict.fromkeys(invalid),
    )


def test_date_serials_round_to_nearest_second(spark):
    cases = {
        40544.3798611111: datetime(2011, 1, 1, 9, 7),
        40544.999999: datetime(2011, 1, 2),
        1e30: None,
    }
    check(spark, instants.from_date_serial, "double", cases)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1.0, 2.0), (3.0, 1.0), (None, 9.0)], (1.5, math.sqrt(2.5), 75.0)),
        ([(0.0, 0.0), (0.0, 0.0)], (0.0, 0.0, 0.0)),
        ([(0.0, 1.0), (0.0, 0.0)], (0.5, math.sqrt(0.5), None)),
        ([], (None, None, None)),
    ],
)
def test_error_metrics(spark, rows, expected):
    assert (
        tuple(
            frame(spark, "actual double, prediction double", rows)
            .agg(*error_metrics())
            .first()
        )
        == expected
    )


def test_demand_segment_upper_bounds_are_inclusive(spark):
    cases = {
        0.0: "zero",
        0.5: "low_1_5",
        5.0: "low_1_5",
        100.0: "medium_6_to_p95",
        100.5: "high_above_p95",
    }
    check(spark, lambda actual: demand_segment(actual, lit(100)), "double", cases)


EDGE_CASE_TEXT = st.text(alphabet="ab'\"\\:,{}[] \n1é棚", max_size=6)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | EDGE_CASE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT, children, max_size=3),
    max_leaves=5,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(EDGE_CASE_TEXT, JSON_VALUES, max_size=4),
        min_size=15,
        max_size=20,
    )
)
def test_token_map_round_trip_preserves_values_and_types(spark, objects):
    def round_trip(value):
        return json_values.to_object_text(
            json_values.parse_token_map(value), json_values.key_names(value)
        )

    texts = [
        json.dumps(item, indent=index % 2 or None) for index, item in enumerate(objects)
    ]
    assert [
        repr(json.loads(result))
        for result in apply_column_function(spark, round_trip, "string", texts)
    ] == list(map(repr, objects))


def parses_as_json_object(candidate):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(candidate, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_is_object_matches_python_parser_on_malformed_json(spark):
    # All inputs are synthetic, and most are deliberately malformed.
    valid = '{"a": -1.5e3, "b": "x\\"y", "c": [true, {"seal": null}]}'
    rng = random.Random(1)
    texts = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"seal":"1"}]',
        '{"a":NaN}',
        "{'a':1}",
        '{"a":01}',
        "[{}]",
        "",
        " {} ",
    ]
    for _ in range(1500):
        pos = rng.randrange(len(valid) + 1)
        texts.append(
            valid[:pos]
            + rng.choice(["", *'"\\,:{}[] \t\v0e.+'])
            + valid[pos + rng.randrange(2) :]
        )
    check(
        spark,
        json_values.is_object,
        "string",
        {candidate: parses_as_json_object(candidate) for candidate in texts},
    )


def test_tokens_distinguish_integers_floats_and_non_numbers(spark):
    def parse_numeric_token(value):
        token = json_values.parse_token_map(value)["a"]
        return struct(json_values.number(token), json_values.is_integer(token))

    cases = {
        '{"a": 2}': (2.0, True),
        '{"a": 2.0}': (2.0, False),
        '{"a": 2E0}': (2.0, False),
        '{"a": -1e400}': (-math.inf, False),
        f'{{"a": {10**400}}}': (math.inf, True),
        '{"a": "2"}': (None, False),
        '{"a": "Infinity"}': (None, False),
        '{"a": true}': (None, False),
        '{"a": 1, "\\u0061": 3}': (3.0, True),
        '{"a": 1, "a": null}': (None, None),
    }
    check(spark, parse_numeric_token, "string", cases)


def test_objects_compare_by_content(spark):
    cases = {
        ('{"a": 5, "b": "é"}', '{"b":"\\u00e9","a":5.0}'): True,
        ('{"a": {"x": 1, "y": [2]}}', '{"a": {"y": [2.0], "x": 1}}'): True,
        ("{}", "{ }"): True,
        ('{"a": 5}', '{"a": "5"}'): False,
        ('{"a": 1}', '{"a": true}'): False,
        ('{"a": 9007199254740993}', '{"a": 9007199254740992}'): False,
        ('{"a": null}', '{"b": null}'): False,
        ('{"a": 5', '{"a": 5'): False,
        (None, None): False,
    }
    pairs_df = frame(spark, "one string, other string", list(cases))
    results = pairs_df.select(
        json_values.objects_equal(col("one"), col("other"))
    ).collect()
    assert [row[0] for row in results] == list(cases.values())
