"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, regardless of how many times `body` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive `value` so that downstream filters reuse its result instead of recomputing it.

    Catalyst inlines a projected expression into every predicate it pushes down, but never pushes a
    predicate below the generator that produces its input.
    """
    return F.explode(F.array(value))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def not_null(*names: str) -> Column:
    return all_of(F.col(name).isNotNull() for name in names)


def is_null_or_empty(text: Column) -> Column:
    """Check whether `text` is null or empty. Whitespace-only strings are not considered empty."""
    return text.isNull() | (text == "")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
