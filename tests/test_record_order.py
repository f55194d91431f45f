"""The fast path for records with keys in contract order gives the same result as the general path."""

from pyspark.sql.functions import col

from shelfcast.functions import json_values
from tests.support import frame


def test_tokens_and_text_follow_requested_key_order_regardless_of_input_order(spark):
    json_strings = [
        '{"a":1,"b":"x"}',
        '{"b":"x","a":1}',
        '{"a":1}',
        '{"a":1,"b":"x","c":2}',
    ]
    cases = [
        *((text, ["a", "b"]) for text in json_strings),
        ('{"\\"a\\"":1,"b\\n":2}', ['"a"', "b\n"]),
    ]
    args = json_values.parse_token_map(col("text")), col("names")
    df = frame(spark, "text string, names array<string>", cases)
    actual = df.select(
        json_values.select_tokens(*args), json_values.to_object_text(*args)
    ).collect()

    full_row = ["1", "'x"], json_strings[0]
    assert actual == [
        full_row,
        full_row,
        (["1", None], '{"a":1,"b":null}'),
        full_row,
        (["1", "2"], cases[-1][0]),
    ]
