"""Operators that union, repartition or reshape rows without changing their values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    A scan that already uses every core is returned unchanged, so large inputs are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *partition_cols)
        if df.rdd.getNumPartitions() < cores
        else df
    )


def unpivot_cases(
    label_col: str, cases: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Build a generator expression with one row per case: its name in ``label_col``, then values.

    This lets many metrics be aggregated as columns in a single pass and then unpivoted to rows.
    """
    structs = [
        struct(
            lit(case).alias(label_col),
            *(col.alias(name) for name, col in columns.items()),
        )
        for case, columns in cases.items()
    ]
    return inline(array(*structs))
