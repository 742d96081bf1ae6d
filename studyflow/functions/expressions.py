"""Small combinators for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*names, F.lit(otherwise).cast("string"))


def lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null for unknown keys."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.map_from_arrays(F.lit([*mapping]), F.lit([*mapping.values()])), key
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative count and round up, using integer arithmetic."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
