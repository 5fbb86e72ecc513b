"""Exact medians of multiple columns, without collecting or sorting their values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    when,
)

_PERCENTILE_ACCURACY = 2000


def compute_lower_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact lower median of each column, or None for a column with no values.

    Nulls and non-finite values are ignored. Each iteration picks pivots around the median from a
    quantile sketch of the remaining candidates, then counts exactly how many lie below each pivot.
    Only a few in a thousand candidates remain, so ``df``, a stored table, is scanned a few times.
    """
    medians: dict[str, float | None] = {}
    ranges, ranks = dict.fromkeys(columns, (-math.inf, math.inf)), {}
    quantiles = dict.fromkeys(columns, 0.5)
    while ranges:
        values = {
            name: _strictly_between(name, *bounds) for name, bounds in ranges.items()
        }
        sketches = df.agg(
            *(_approx_pivots(values[name], quantiles[name]) for name in values)
        ).first()
        pivots = {
            name: col_pivots for name, col_pivots in zip(values, sketches) if col_pivots
        }
        medians |= dict.fromkeys(values.keys() - pivots.keys())
        pivot_counts = df.agg(
            lit(0), *(_count_by_pivots(values[c], pivots[c]) for c in pivots)
        ).first()[1:]

        next_ranges = {}
        for (name, col_pivots), (n_values, *counts) in zip(
            pivots.items(), pivot_counts
        ):
            rank = ranks.setdefault(name, (n_values + 1) // 2)
            (low, high), n_skipped, n_below_high = ranges[name], 0, n_values
            for pivot, n_below, n_at_or_below in zip(
                col_pivots, counts[::2], counts[1::2]
            ):
                if n_below < rank <= n_at_or_below:
                    medians[name] = pivot
                elif n_at_or_below < rank:
                    low, n_skipped = pivot, n_at_or_below
                elif pivot < high:
                    high, n_below_high = pivot, n_below
            if name not in medians:
                next_ranges[name], ranks[name] = (low, high), rank - n_skipped
                quantiles[name] = ranks[name] / (n_below_high - n_skipped)
        ranges = next_ranges
    return {name: medians[name] for name in columns}


def _strictly_between(col_name: str, low: float, high: float) -> Column:
    value = col(col_name).cast("double")
    return when((value > low) & (value < high), value)


def _approx_pivots(value: Column, quantile: float) -> Column:
    quantiles = [
        min(max(quantile + step / _PERCENTILE_ACCURACY, 0.0), 1.0)
        for step in (-2, 0, 2)
    ]
    return percentile_approx(value, quantiles, _PERCENTILE_ACCURACY)


def _count_by_pivots(value: Column, pivots: Sequence[float]) -> Column:
    """Return an array of the non-null count, then the ``<`` and ``<=`` counts for each pivot."""
    conditions = [
        condition for pivot in pivots for condition in (value < pivot, value <= pivot)
    ]
    return array(count(value), *map(count_if, conditions))
