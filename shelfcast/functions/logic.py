"""Helpers for evaluating named rules and avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, inline, struct, transform, when


def first_match(
    rules: Mapping[str, Column], default: str | Column | None = None
) -> Column:
    """Return the name of the first matching rule, or ``default`` if none matches."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr if default is None else case_expr.otherwise(default)


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules, in the order given."""
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_computed_columns(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, which repeats expensive parsing.
    Spark does not push filters on a generator's output below the generator, so it acts as a barrier.
    """
    passthrough_cols = [name for name in input_df.columns if name not in columns]
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return input_df.select(*passthrough_cols, inline(array(computed)))
