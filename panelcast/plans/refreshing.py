"""Incremental feature refresh: find the quarters a load invalidates and the inputs to rebuild them.

A game falls in the trailing window of the next ten rows in its player's and its opponent's history.
A quarter can therefore be computed from its own games plus the preceding *tails*: the last ten
games of every player and opponent. Quarters are numbered chronologically, and undated games form a
separate, final quarter.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    desc_nulls_first,
    explode,
    greatest,
    lit,
    make_date,
    rint,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import DoubleType

from panelcast.league import LONG_FORM
from panelcast.operators.joins import prefilter_by_keys
from panelcast.operators.layout import union_by_name
from panelcast.plans.features import BY_OPPONENT, BY_PLAYER, history_ends
from panelcast.session import run_concurrently

UNDATED_QUARTER = 2**31 - 1

_HISTORY_SPECS = (BY_PLAYER, BY_OPPONENT)


def list_quarters(games: DataFrame) -> list[int]:
    """Return the sorted quarters that have rows. The date range bounds the size of the collect."""
    quarter_index = coalesce(
        4 * F.year("game_date") + F.quarter("game_date") - 1, lit(UNDATED_QUARTER)
    )
    return sorted(
        quarter for (quarter,) in games.select(quarter_index).distinct().collect()
    )


def in_quarter_range(first: int | None, stop: int) -> Column:
    """Build a predicate for dated games from quarter ``first``, if given, to ``stop`` (exclusive).

    Uses plain bounds on ``game_date`` so that predicate pushdown can skip files and pages.
    """
    in_range = col("game_date").isNotNull() & lit(first != UNDATED_QUARTER)
    if first not in (None, UNDATED_QUARTER):
        in_range &= col("game_date") >= _quarter_start_date(first)
    return (
        in_range & (col("game_date") < _quarter_start_date(stop))
        if stop < UNDATED_QUARTER
        else in_range
    )


def get_history_tails(games: DataFrame) -> DataFrame:
    """Return the last rows of every player and opponent. A row in both tails is included once.

    Applying this to previous tails plus further games gives the same result as applying it to all
    games, so tails can be maintained incrementally.
    """
    candidates = {
        BY_PLAYER: games,
        BY_OPPONENT: _filter_to_tail_days(games, BY_OPPONENT.key),
    }
    tails = union_by_name(
        history_ends(candidates[spec], spec).withColumn("of", lit(spec.key))
        for spec in _HISTORY_SPECS
    )
    n_copies = greatest(
        *(count_if(col("of") == spec.key) for spec in _HISTORY_SPECS)
    ).alias("copies")
    row_counts = tails.groupBy(*games.columns).agg(n_copies)
    exploded = row_counts.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded.select(games.columns)


def find_affected_quarters(games: DataFrame, new: DataFrame) -> list[int]:
    """Return the quarters with a row that is ``new`` or may have one in its trailing window.

    ``games`` must contain the new games and all later ones.
    """
    tasks = (
        partial(_find_affected_days, games, new, spec.key) for spec in _HISTORY_SPECS
    )
    return list_quarters(union_by_name(run_concurrently(games.sparkSession, *tasks)))


def is_on_or_after_new_games(new: DataFrame) -> Column:
    """Build a predicate for rows on or after the earliest ``new`` game. Undated rows sort last."""
    first_day = new.agg(F.min(unix_date("game_date"))).first()[0]
    on_or_after = col("game_date") >= date_from_unix_date(lit(first_day).cast("int"))
    return on_or_after | col("game_date").isNull()


def row_changes(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each combination of ``columns`` whose row count changed, with its ``delta`` first.

    The comparison is null-safe. Doubles are compared to about seven digits, since floating-point
    sums can differ in their last bits depending on the order of addition.
    """
    versions = ((before, -1), (after, 1))
    signed_rows = union_by_name(
        df.select(lit(sign).alias("delta"), *columns) for df, sign in versions
    )
    double_columns = [
        name for name in columns if signed_rows.schema[name].dataType == DoubleType()
    ]
    rounded_doubles = [
        (rint(col(name) * 2**40) / 2**40).cast("float") for name in double_columns
    ]
    grouped = signed_rows.groupBy(
        *(name for name in columns if name not in double_columns), *rounded_doubles
    )
    deltas = grouped.agg(
        F.sum("delta").alias("delta"),
        *(F.min(name).alias(name) for name in double_columns),
    )
    return deltas.filter(col("delta") != 0).select("delta", *columns)


def _quarter_start_date(quarter: int) -> Column:
    year, quarter_offset = divmod(quarter, 4)
    return make_date(lit(year), lit(3 * quarter_offset + 1), lit(1))


def _filter_to_tail_days(games: DataFrame, key: str) -> DataFrame:
    """Drop days followed by at least ``LONG_FORM`` rows of the same key, to avoid sorting them."""
    newest_first_window = Window.partitionBy(key).orderBy(desc_nulls_first("game_date"))
    later_rows = F.sum("count").over(newest_first_window) - col("count")
    daily_counts = (
        games.groupBy(key, "game_date").count().withColumn("later_rows", later_rows)
    )
    return prefilter_by_keys(
        games, daily_counts.filter(col("later_rows") < LONG_FORM), [key, "game_date"]
    )


def _find_affected_days(games: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the dates whose features the ``new`` games may change for ``key``.

    The windows run over daily aggregates, so the date range bounds their size even for hot keys.
    """
    history = prefilter_by_keys(games, new, [key]).select(
        key, "game_date", lit(False).alias("mark")
    )
    new_markers = new.select(key, "game_date", lit(True))
    days = (
        history.filter(col(key).isNotNull())
        .union(new_markers)
        .groupBy(key, "game_date")
    )
    days = days.agg(
        count_if(~col("mark")).alias("n_rows"), bool_or("mark").alias("mark")
    )

    running_window = Window.partitionBy(key).orderBy(asc_nulls_last("game_date"))
    days = days.withColumn("rows_so_far", F.sum("n_rows").over(running_window))
    rows_at_last_marker = F.max(when(col("mark"), col("rows_so_far"))).over(
        running_window
    )
    is_affected = col("rows_so_far") - col("n_rows") - rows_at_last_marker < LONG_FORM
    return days.select("game_date", is_affected.alias("near")).filter("near")
