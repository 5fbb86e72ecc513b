"""As-of join between two tables at daily granularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct


def get_state_as_of(
    probes_df: DataFrame,
    states_df: DataFrame,
    key: str,
    day_col: str,
    then: Sequence[str] = (),
) -> DataFrame:
    """Return the latest earlier-day state for each distinct ``(key, day_col)`` in ``probes_df``.

    Probes with no earlier state are dropped, and ``then`` breaks ties within a day. Probes and
    states are unioned into one timeline per key rather than joined. Callers pass states already
    aggregated by day, so the number of days bounds each window partition, even for a hot key.
    """
    value_cols = [
        column for column in states_df.columns if column not in (key, day_col)
    ]
    probe_keys_df = probes_df.select(key, day_col).distinct()
    packed_df = states_df.select(
        key, day_col, *then, struct(*value_cols).alias("_state")
    )
    timeline_df = packed_df.unionByName(probe_keys_df, allowMissingColumns=True).dropna(
        subset=[key, day_col]
    )

    is_state = col("_state").isNotNull()
    window = Window.partitionBy(key).orderBy(day_col, is_state, *then)
    latest_state = last("_state", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = timeline_df.withColumn("_latest", latest_state)
    return filled_df.filter(~is_state & col("_latest").isNotNull()).select(
        key, day_col, "_latest.*"
    )
