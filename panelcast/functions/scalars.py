"""Column helpers shared by features, serving and search. Missing values are null, never NaN."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    bround,
    coalesce,
    col,
    concat_ws,
    contains,
    create_map,
    isnan,
    lit,
    lower,
    rint,
    size,
    sqrt,
    try_divide,
    try_element_at,
    when,
)


def to_minutes(seconds: Column) -> Column:
    """Convert seconds to fractional minutes."""
    return seconds / 60


def flag_in(value: Column, accepted_values: Iterable[str]) -> Column:
    """Return 1 if ``value`` is in ``accepted_values``, otherwise 0 (including for null)."""
    return when(value.isin(*accepted_values), 1).otherwise(0)


def flag_equals(value: Column, expected: str) -> Column:
    """Return 1 if ``value`` equals ``expected``, otherwise 0 (including for null)."""
    return flag_in(value, [expected])


def map_period_to_year(period: Column, year_by_period: Mapping[str, int]) -> Column:
    """Look up ``period`` in ``year_by_period``, returning null if it is not mapped."""
    entries = [lit(part) for entry in year_by_period.items() for part in entry]
    return try_element_at(create_map(*entries).cast("map<string, bigint>"), period)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so it does not propagate through sums."""
    return when(~isnan(value), value)


def per_game(total: Column, n_games: Column) -> Column:
    """Convert a total to a per-game rate, returning null for zero games."""
    return try_divide(nan_to_null(total), n_games)


def default_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the data type."""
    return coalesce(value, lit(0))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the first and last name with a space, skipping nulls."""
    return concat_ws(" ", first_name, last_name)


def name_matches(name: Column, query: Column) -> Column:
    """Check if ``query`` is a literal substring of ``name``, ignoring case but not accents."""
    return contains(lower(name), lower(query))


def round_prediction(value: Column) -> Column:
    """Round a prediction for publishing: two decimal places, half to even.

    ``bround`` converts through a decimal string, which is only necessary for values near a tie.
    """
    scaled = value * 100
    rounded = rint(scaled)
    use_fast_path = (value > 0) & (value < 1e6) & (F.abs(scaled - rounded) < 0.4999)
    return when(use_fast_path, rounded / 100).otherwise(bround(value, 2))


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = array_compact(values)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
    )


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Return an aggregate expression for the root mean squared error between two columns."""
    actual, predicted = (
        col(c) if isinstance(c, str) else c for c in (actual, predicted)
    )
    error = actual.cast("double") - predicted
    return sqrt(avg(error * error))
