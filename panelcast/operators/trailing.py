"""Exact trailing window functions that stay parallel when the data is skewed towards one key.

    with_trailing_measures(games, {
        HistorySpec("player_id", ("game_date",)): {
            "game_no": ROW_NUMBER,
            "form": preceding(F.avg("shots"), 5),
        },
    })

Each history costs one shuffle and one sort, regardless of how many measures it has. Regular keys
use a plain window; hot keys are first split into slices as described in ``slicing``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    row_number,
)

from panelcast.operators.slicing import (
    COPY_NO,
    OWN_SLICE,
    SLICE,
    SliceBoundaries,
    HistorySpec,
    find_cuts,
    number_duplicates,
)
from panelcast.session import SLICES_PER_TASK, run_concurrently, get_max_slice_rows
from panelcast.sources.storage import materialize

_TURN = "_turn"


@dataclass(frozen=True)
class WindowMeasure:
    """A window expression with a lookback of at most ``reach`` rows."""

    reach: int
    over: Callable[[WindowSpec], Column]


WindowMeasures = Mapping[str, WindowMeasure]

# The 1-based row number within a key's full history.
ROW_NUMBER = WindowMeasure(0, lambda window: row_number().over(window).cast("bigint"))


def preceding(aggregate: Column, rows: int) -> WindowMeasure:
    """Apply ``aggregate`` over up to ``rows`` preceding rows, excluding the current row."""
    return WindowMeasure(
        rows, lambda window: aggregate.over(window.rowsBetween(-rows, -1))
    )


def ending_here(aggregate: Column, rows: int) -> WindowMeasure:
    """Apply ``aggregate`` over up to ``rows`` rows, ending with and including the current row."""
    return WindowMeasure(
        rows - 1, lambda window: aggregate.over(window.rowsBetween(1 - rows, 0))
    )


def lag_measure(column: Column | str, rows: int) -> WindowMeasure:
    """Return a measure that lags ``column`` by ``rows`` rows."""
    return WindowMeasure(rows, lambda window: lag(column, rows).over(window))


def with_trailing_measures(
    rows: DataFrame, measures_by_history: Mapping[HistorySpec, WindowMeasures]
) -> DataFrame:
    """Add a column to ``rows`` for each measure in ``measures_by_history``.

    Ties in a history's sort order are broken by the other columns of ``rows``, left to right, so
    the result never depends on partitioning. Duplicate rows get consecutive positions, in the same
    order in every history. ``rows`` is read more than once and should be a table scan.
    """
    source_df, boundaries = _plan_slice_boundaries(rows, measures_by_history)
    result_df = source_df
    tie_breakers = source_df.columns
    for history, measures in measures_by_history.items():
        full_order = history.then_by(tie_breakers)
        if len(measures_by_history) > 1 and _TURN not in tie_breakers:
            measures = {**measures, _TURN: WindowMeasure(0, row_number().over)}
            tie_breakers = [*tie_breakers, _TURN]
        if boundaries.get(history):
            result_df = _compute_sliced_windows(
                result_df, full_order, measures, boundaries[history], source_df
            )
        else:
            window = Window.partitionBy(history.key).orderBy(*full_order.sort_order())
            result_df = result_df.withColumns(
                {name: m.over(window) for name, m in measures.items()}
            )
    return result_df.select(
        *rows.columns,
        *(name for names in measures_by_history.values() for name in names),
    )


def _plan_slice_boundaries(
    rows: DataFrame, measures_by_history: Mapping[HistorySpec, WindowMeasures]
) -> tuple[DataFrame, dict[HistorySpec, SliceBoundaries | None]]:
    """Find slice boundaries on each history's sort columns, or on all columns if too many rows tie.

    Input that fits in a single task needs no slicing and is not sampled.
    """
    row_count = rows.count()
    max_slice_rows = get_max_slice_rows(rows.sparkSession, row_count)
    if row_count <= SLICES_PER_TASK * max_slice_rows:
        return rows, {}
    lookbacks = [
        max(measure.reach for measure in measures.values())
        for measures in measures_by_history.values()
    ]

    def find_boundaries(
        df: DataFrame, histories: list[HistorySpec]
    ) -> dict[HistorySpec, SliceBoundaries | None]:
        jobs = (
            partial(find_cuts, df, *pair, max_slice_rows)
            for pair in zip(histories, lookbacks)
        )
        return dict(
            zip(measures_by_history, run_concurrently(rows.sparkSession, *jobs))
        )

    boundaries = find_boundaries(rows, list(measures_by_history))
    tie_conditions = [
        bounds.is_crowded()
        for bounds in boundaries.values()
        if bounds and bounds.crowded
    ]
    if not tie_conditions:
        return rows, boundaries
    in_large_tie_group = reduce(or_, tie_conditions)
    tied_df = materialize(
        number_duplicates(rows.filter(in_large_tie_group)), "numbered-copies"
    )
    numbered_df = (
        rows.filter(~in_large_tie_group)
        .withColumn(COPY_NO, lit(1))
        .unionByName(tied_df)
    )
    return numbered_df, find_boundaries(
        numbered_df,
        [history.then_by(numbered_df.columns) for history in measures_by_history],
    )


def _compute_sliced_windows(
    rows: DataFrame,
    history: HistorySpec,
    measures: WindowMeasures,
    boundaries: SliceBoundaries,
    source_df: DataFrame,
) -> DataFrame:
    """Evaluate the window per slice, drop the overlap rows and offset row numbers across slices."""
    window = Window.partitionBy(history.key, SLICE).orderBy(*history.sort_order())
    in_own_slice = col(SLICE) == col(OWN_SLICE)
    slice_row_number = count_if(in_own_slice).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    measure_exprs = {
        name: slice_row_number if m is ROW_NUMBER else m.over(window)
        for name, m in measures.items()
    }
    windowed_df = (
        boundaries.assign(rows).withColumns(measure_exprs).filter(in_own_slice)
    )

    row_number_columns = [
        name for name, measure in measures.items() if measure is ROW_NUMBER
    ]
    if row_number_columns:
        join_condition = [
            col(history.key).eqNullSafe(col("_hot_key")),
            col(SLICE) == col("_hot_slice"),
        ]
        windowed_df = windowed_df.join(
            broadcast(boundaries.rows_before(source_df)), join_condition, "left"
        )
        offset = coalesce("_before", lit(0))
        windowed_df = windowed_df.withColumns(
            {name: col(name) + offset for name in row_number_columns}
        )
    return windowed_df.select(*rows.columns, *measures)
