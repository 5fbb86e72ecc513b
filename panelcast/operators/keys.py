"""Per-key row selection: deduplication, incremental deduplication and top N.

Each operator reduces rows map-side, so a hot key sends only a few rows per task through
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, to_json, when

_NULL_KEY_ID = "_keyless"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: str | None = None,
) -> DataFrame:
    """Keep the earliest row per key. ``count`` names an optional column for the key's row count.

    The ``order_by`` columns must uniquely identify a row. As with a SQL unique constraint, a row
    with a null in its key is never a duplicate and is always kept.
    """
    deduped_df = _first_per_key(df, keys, order_by)
    return deduped_df.select(
        *df.columns, *([col("_rows").alias(count)] if count else [])
    )


def deduplicate_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate ``incoming_df`` like ``deduplicate_by_key``, dropping keys in ``existing_df``.

    Both sides are grouped and joined on the same columns, so each is shuffled once. Those columns
    include a unique discriminator for rows with a null key, which spreads them evenly over tasks.
    """
    existing_keys_df = (
        existing_df.select(*keys, _null_key_discriminator(keys, keys))
        .dropna()
        .distinct()
    )
    new_df = _first_per_key(incoming_df, keys, order_by).join(
        existing_keys_df, [*keys, _NULL_KEY_ID], "left_anti"
    )
    return new_df.select(*incoming_df.columns)


def _null_key_discriminator(keys: Sequence[str], id_cols: Sequence[str]) -> Column:
    """Return a string unique to the row if any key column is null, or else an empty string."""
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    return (
        when(has_null_key, to_json(struct(*id_cols))).otherwise("").alias(_NULL_KEY_ID)
    )


def _first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    grouped_df = df.groupBy(*keys, _null_key_discriminator(keys, order_by)).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("_first"),
        F.count("*").alias("_rows"),
    )
    return grouped_df.select(*keys, _NULL_KEY_ID, "_first.*", "_rows")
