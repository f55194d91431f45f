"""Type-aware access to JSON objects whose keys are not known in advance.

Parsing JSON as a map of strings loses the difference between ``1`` and ``"1"``; parsing it as a variant
loses key order and duplicate keys. String values are therefore prefixed with an apostrophe, as in a
spreadsheet, before calling ``from_json``. An object then becomes a map from keys to *tokens*:

==============  =======================================================
JSON value      token
==============  =======================================================
null            SQL null
string          an apostrophe followed by the unescaped text
number          its digits, with a "." if it has a fraction or exponent
float overflow  Infinity or -Infinity, possibly in double quotes
anything else   compact JSON text
==============  =======================================================
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    forall,
    format_string,
    from_json,
    isnotnull,
    json_object_keys,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.functions.logic import bind, holds
from shelfcast.functions.numbers import is_finite

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": "100000",
}

_MAY_HOLD_STRING_VALUE = r':\s*+["\[]'
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_UP_TO_STRING_VALUE = rf'(?s)\G((?:[^"]++|"{_REST_OF_STRING}(?=\s*+:))*+")'
# Matches one lexeme of compact JSON: a string (plus its colon if it is a key), a number, or the text between them.
_LEXEME = rf'(?s)"{_REST_OF_STRING}:?|[-0-9][-+.0-9eE]*+|[^"\-0-9]++'


def is_object(text: Column) -> Column:
    """Check whether the entire text is a single strict JSON object. Never null.

    ``from_json`` ignores trailing content after the first value. To force a full parse, the text is
    wrapped in an array and followed by a sentinel that the text cannot contain.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    items = from_json(wrapped, "array<struct<seal:string>>", STRICT_JSON)
    return holds(
        text.rlike(r"\A\s*\{") & (F.slice(items, 2, 2)["seal"] == array(sentinel))
    )


def is_non_empty_object(text: Column) -> Column:
    """Check whether the entire text is a single strict JSON object with at least one key. Never null."""
    return is_object(text) & text.rlike(r'\A\s*\{\s*"')


def parse_token_map(text: Column) -> Column:
    """Parse a JSON object into a token map, preserving key order. Duplicate keys keep their last value."""
    marked = regexp_replace(text, f"{_UP_TO_STRING_VALUE}({_REST_OF_STRING})", "$1'$2")
    prepared = when(text.rlike(_MAY_HOLD_STRING_VALUE), marked).otherwise(text)
    return bind(
        from_json(prepared, "map<string,string>", STRICT_JSON), _deduplicate_keys
    )


def parse_object_array(token: Column) -> Column:
    """Parse an array-of-objects token into an array of token maps. Return null for any other token."""
    parsed = when(
        token.startswith("["),
        from_json(token, "array<map<string,string>>", STRICT_JSON),
    )
    return bind(
        parsed,
        lambda items: when(
            forall(items, isnotnull), transform(items, _deduplicate_keys)
        ),
    )


def _deduplicate_keys(entries: Column) -> Column:
    keys = map_keys(entries)
    values = map_values(entries)
    distinct = array_distinct(keys)
    last_values = transform(
        distinct, lambda key: reverse(values)[array_position(reverse(keys), key) - 1]
    )
    return when(size(distinct) == size(entries), entries).otherwise(
        map_from_arrays(distinct, last_values)
    )


def key_names(text: Column) -> Column:
    """Return the distinct top-level keys of a JSON object in their original order."""
    return array_distinct(json_object_keys(text))


def string(token: Column) -> Column:
    """Return the text of a string token, or null for other tokens."""
    return when(token.startswith("'"), substr(token, lit(2)))


def number(token: Column) -> Column:
    """Return a number token as a double, or null for other tokens. Out-of-range values overflow to infinity."""
    first_char = substring(token, 1, 1)
    return when(first_char.between("-", "9"), token.try_cast("double")).when(
        first_char.isin('"', "I"), btrim(token, lit('"')).try_cast("double")
    )


def finite_number(token: Column) -> Column:
    """Return the value of a number token if it is finite, otherwise null."""
    value = number(token)
    return when(is_finite(value), value)


def is_integer(token: Column) -> Column:
    """Check whether a token is a number with no fraction or exponent."""
    return token.rlike(r"\A-?[0-9]+\z")


def quote(text: Column) -> Column:
    """Serialize text as a JSON string, leaving non-ASCII characters unescaped."""
    return btrim(to_json(array(text)), lit("[]"))


def to_text(token: Column) -> Column:
    """Serialize a token as compact JSON."""
    unmarked = regexp_replace(
        token, f"{_UP_TO_STRING_VALUE}'?({_REST_OF_STRING})", "$1$2"
    )
    return (
        when(token.isNull(), "null")
        .when(token.startswith("'"), quote(string(token)))
        .when(_is_nested(token), unmarked)
        .when(token.startswith('"'), btrim(token, lit('"')))
        .when(token.contains("E"), _normalize_number_format(token))
        .otherwise(token)
    )


def canonical_text(token: Column) -> Column:
    """Serialize like ``to_text``, also sorting nested keys and normalizing nested numbers so equal values match."""
    return when(_is_nested(token), _canonicalize_nested(token)).otherwise(
        to_text(token)
    )


def _canonicalize_nested(token: Column) -> Column:
    """Sort keys via a variant round trip, masking numbers as #-prefixed strings so that 1.0 does not become 1."""

    def map_lexemes(text: Column, func: Callable[[Column], Column]) -> Column:
        return array_join(
            transform(regexp_extract_all(text, lit(_LEXEME), 0), func), ""
        )

    def mask_number(lexeme: Column) -> Column:
        normalized = when(
            lexeme.contains("E"), _normalize_number_format(lexeme)
        ).otherwise(lexeme)
        return when(
            lexeme.rlike(r"\A[-0-9]"), format_string('"#%s"', normalized)
        ).otherwise(lexeme)

    def strip_marker(lexeme: Column) -> Column:
        return regexp_replace(lexeme, r"""(?s)\A(?:"#(.*)"|(")'(.*"))\z""", "$1$2$3")

    ordered = bind(
        map_lexemes(token, mask_number),
        lambda text: coalesce(to_json(try_parse_json(text)), text),
    )
    return map_lexemes(ordered, strip_marker)


def _normalize_number_format(token: Column) -> Column:
    """Convert Java scientific notation to the usual JSON format, using plain decimals from 0.0001 up to 1e+16."""
    mantissa = substring_index(token, "E", 1)
    exponent = substring_index(token, "E", -1).try_cast("int")
    plain = regexp_replace(
        token.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*\z", "$1"
    )
    scientific = format_string(
        "%se%+03d", regexp_replace(mantissa, r"\.0\z", ""), exponent
    )
    return when(exponent.between(-4, 15), plain).otherwise(scientific)


def select_tokens(entries: Column, keys: Column) -> Column:
    """Return the tokens for the given keys, skipping the lookups if the map has exactly these keys in this order."""
    tokens = transform(keys, lambda key: entries[key])
    return when(map_keys(entries) == keys, map_values(entries)).otherwise(tokens)


def to_object_text(entries: Column, keys: Column) -> Column:
    """Serialize a token map as a JSON object with exactly the given keys, in the given order."""

    def format_member(key: Column, token: Column) -> Column:
        return concat(lit('"'), key, lit('":'), to_text(token))

    escaped_keys = transform(
        keys, lambda key: regexp_replace(quote(key), r'\A"|"\z', "")
    )
    json_keys = when(array_join(keys, "", "?").rlike(r"\A\w*+\z"), keys).otherwise(
        escaped_keys
    )
    members = zip_with(json_keys, select_tokens(entries, keys), format_member)
    return concat(lit("{"), array_join(members, ","), lit("}"))


def objects_equal(left: Column, right: Column) -> Column:
    """Check whether two strings are JSON objects with equal keys and values; 5 equals 5.0 but not "5"."""

    def entries_equal(pair: Column) -> Column:
        left_map = pair[0]
        right_map = pair[1]
        keys = map_keys(left_map)
        keys_equal = sort_array(keys) == sort_array(map_keys(right_map))
        return keys_equal & forall(
            keys, lambda key: _values_equal(left_map[key], right_map[key])
        )

    maps_equal = is_object(right) & bind(
        array(parse_token_map(left), parse_token_map(right)), entries_equal
    )
    return holds(is_object(left) & ((left == right) | maps_equal))


def _values_equal(left: Column, right: Column) -> Column:
    nested_equal = to_json(try_parse_json(left)) == to_json(try_parse_json(right))
    return holds(
        when(left.eqNullSafe(right), True)
        .when(is_integer(left) & is_integer(right), False)
        .when(_is_nested(left), nested_equal)
        .otherwise(number(left) == number(right))
    )


def _is_nested(token: Column) -> Column:
    return token.startswith("[") | token.startswith("{")
