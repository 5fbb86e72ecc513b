"""Globally ordered running totals that avoid shuffling all rows of a key to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    spark_partition_id,
    struct,
    zeroifnull,
)

from panelcast.sources.storage import Workspace


def with_prefix_sums(
    df: DataFrame,
    work: Workspace,
    keys: Sequence[str],
    order: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Add a column with the exclusive prefix sum of each of ``values``, grouped by ``keys``.

    Pass ``F.lit(1)`` for a zero-based row number. ``order`` should be unique within each key.

    Rows are range-partitioned, materialized so that a retry cannot reassign them, and summed within
    each partition. Only the first key of a partition can continue from earlier partitions, so the
    broadcast table of carry-over offsets has at most one row per partition.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = work.save(partitioned_df, "ranges")

    range_window = _preceding_rows(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            struct(*keys, "_range").alias("_continued"),
            count("*").over(range_window).alias("_ranges_before"),
            struct(
                *(F.sum(name).over(range_window).alias(name) for name in values)
            ).alias("_carried"),
        )
        .filter("_ranges_before > 0")
    )

    row_window = _preceding_rows(Window.partitionBy(*keys, "_range").orderBy(*order))
    prefix_sums = {
        name: zeroifnull(F.sum(value).over(row_window)) + zeroifnull(f"_carried.{name}")
        for name, value in values.items()
    }
    join_condition = struct(*keys, "_range") == col("_continued")
    result_df = partitioned_df.join(
        broadcast(offsets_df), join_condition, "left"
    ).withColumns(prefix_sums)
    return result_df.select(*df.columns, *values)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
