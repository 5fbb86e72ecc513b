"""Joins that check a side's size before broadcasting it, and salt hot keys if it is too large."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import BooleanType, DateType, IntegralType, NumericType

from panelcast.operators.salting import SaltPlan, key_hash
from panelcast.session import get_broadcast_limit
from panelcast.sources.storage import Workspace, materialize

_WORD_BYTES = 8
_MAX_COLLECT_ROWS = 2048

# Maximum number of range predicates per scan, and the gap that must be exceeded to split a range.
# More ranges make the scan's generated code slow to compile.
_MOST_RANGES, _LEAST_GAP = 8, 16


class LookupTable:
    """A table with one or a few rows per key, materialized and sized once for repeated joins.

    It is stored in ``work`` if given, and otherwise for the lifetime of the application. Set
    ``few`` when few rows are expected, such as one per club, to keep them in memory instead. If
    the rows turn out to be too many or too large, they are recomputed and stored.
    """

    def __init__(
        self,
        df: DataFrame,
        *keys: str,
        work: Workspace | None = None,
        few: bool = False,
    ):
        self.keys = list(keys)
        local_df = _collect_if_small(df) if few else None
        self.rows = local_df or (work.save if work else materialize)(df, "lookup")
        self.can_broadcast = (
            local_df is not None or _compute_size_stats(self.rows).can_broadcast
        )

    def join_to(
        self,
        facts_df: DataFrame,
        spread_by: Column | str,
        how: str = "left",
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup's columns to ``facts_df``. ``spread_by`` must vary within each key.

        ``how`` is ``left`` to keep unmatched facts, or ``inner`` to drop them. A large lookup is
        prefiltered and salted using the fact keys. These are read from ``keys_of`` if a stored
        table has them, and are otherwise materialized from ``facts_df`` in one pass.
        """
        if self.can_broadcast:
            return facts_df.join(broadcast(self.rows), self.keys, how)
        keys_of = keys_of or materialize(facts_df.select(*self.keys), "fact-keys")
        lookup_df = prefilter_by_keys(self.rows, keys_of, self.keys)
        plan = SaltPlan.find(keys_of, self.keys, "_salt")
        if plan:
            facts_df = plan.scatter(facts_df, spread_by)
            lookup_df = plan.replicate(lookup_df)
        join_keys = [*self.keys, plan.column] if plan else self.keys
        return facts_df.join(_disable_broadcast(lookup_df), join_keys, how).drop(
            "_salt"
        )


def skew_safe_left_join(
    facts_df: DataFrame,
    details_df: DataFrame,
    keys: Sequence[str],
    fact_keys_df: DataFrame,
) -> DataFrame:
    """Left join two tables, either of which may have any number of rows per key.

    ``fact_keys_df`` holds the keys of ``facts_df`` and should be cheap to scan. Hot keys are salted
    by partition ID, which also spreads duplicate rows. Without hot keys, the join is partitioned by
    the first key only, so facts already partitioned by it are not shuffled again.
    """
    stats = _compute_size_stats(details_df)
    if stats.can_broadcast:
        return facts_df.join(broadcast(details_df), list(keys), "left")

    fact_plan = SaltPlan.find(fact_keys_df, keys, "_fact_salt")
    detail_plan = SaltPlan.find(details_df, keys, "_detail_salt", stats.n_rows)
    if not fact_plan and not detail_plan:
        return _join_partitioned_by_first_key(facts_df, details_df, keys)

    partition_id = spark_partition_id()
    if fact_plan:
        facts_df = fact_plan.scatter(facts_df, partition_id)
        details_df = fact_plan.replicate(details_df)
    if detail_plan:
        facts_df = detail_plan.replicate(facts_df)
        details_df = detail_plan.scatter(details_df, partition_id)
    salt_cols = [plan.column for plan in (fact_plan, detail_plan) if plan]
    flagged_df = _disable_broadcast(details_df.withColumn("_matched", lit(True)))
    joined_df = facts_df.join(flagged_df, [*keys, *salt_cols], "left")
    if detail_plan:
        joined_df = joined_df.filter(
            col("_matched").isNotNull() | ~detail_plan.is_hot()
        )
    return joined_df.drop("_matched", *salt_cols)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], is_sorted: bool = False
) -> DataFrame:
    """Filter a large ``df`` at scan time, dropping rows whose keys cannot be in ``keys_df``.

    This is only an optimization ahead of an exact join. Range predicates on integer keys are pushed
    down so the scan can skip files and pages. If the distinct keys fit the broadcast limit, their
    hashes are also broadcast for a semi join, and if ``df`` is sorted by the first key
    (``is_sorted``), that key gets one range per cluster of values.
    """
    spark = df.sparkSession
    hash_expr = key_hash(df, keys)
    int_keys = [
        key for key in keys if isinstance(keys_df.schema[key].dataType, IntegralType)
    ]
    keys_df = keys_df.select(*keys)
    max_keys = get_broadcast_limit(spark) // (2 * _WORD_BYTES)
    key_table = (
        keys_df.distinct()
        .select(hash_expr.alias("_wanted"), *int_keys)
        .limit(max_keys + 1)
        .toArrow()
    )
    if len(key_table) > max_keys:
        if int_keys:
            key_bounds = keys_df.agg(
                *(array(F.min(key), F.max(key)) for key in int_keys)
            ).first()
            for key, bounds in zip(int_keys, key_bounds):
                df = df.filter(col(key).between(*bounds))
        return df

    key_table = key_table.drop_null()
    for key in int_keys:
        n_ranges = _MOST_RANGES if is_sorted and key == keys[0] else 1
        df = df.filter(
            _build_range_filter(key, np.unique(key_table[key].to_numpy()), n_ranges)
        )
    packed_df = spark.createDataFrame(
        pa.table({"all": [key_table["_wanted"].to_numpy()]})
    )
    hashes_df = packed_df.select(explode("all").alias("_wanted"))
    return df.join(broadcast(hashes_df), hash_expr == col("_wanted"), "left_semi")


def _build_range_filter(key: str, values: np.ndarray, n_ranges: int) -> Column:
    """Build a predicate on ``key`` that covers the sorted ``values`` but skips the widest gaps."""
    if not len(values):
        return lit(False)
    gaps = np.diff(values.astype(float))
    widest = np.sort(np.argsort(-gaps, kind="stable")[: n_ranges - 1])
    runs = np.split(values, widest[gaps[widest] > _LEAST_GAP] + 1)
    return expr(
        " OR ".join(f"`{key}` >= {run[0]} AND `{key}` <= {run[-1]}" for run in runs)
    )


def _join_partitioned_by_first_key(
    facts_df: DataFrame, details_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join, matching later keys as single-value ranges so Spark does not partition by them."""
    aliases = {key: f"_their_{key}" for key in keys}
    conditions = [col(keys[0]) == col(aliases[keys[0]])]
    conditions += [col(aliases[key]).between(col(key), col(key)) for key in keys[1:]]
    renamed_df = _disable_broadcast(details_df.withColumnsRenamed(aliases))
    return facts_df.join(renamed_df, conditions, "left").drop(*aliases.values())


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark uses compressed size and may broadcast oversized tables."""
    return df.hint("merge")


def _collect_if_small(df: DataFrame) -> DataFrame | None:
    """Return ``df`` in memory if it is small, else None. Oversized rows are never collected."""
    max_row_bytes = get_broadcast_limit(df.sparkSession) // (_MAX_COLLECT_ROWS + 1)
    if max_row_bytes < _WORD_BYTES:
        return None
    fits_sql = f"{_row_size_sql(df)} <= {max_row_bytes}"
    exprs = (f"if({fits_sql}, `{name}`, null) AS `{name}`" for name in df.columns)
    table = (
        df.selectExpr(f"{fits_sql} AS _short", *exprs)
        .limit(_MAX_COLLECT_ROWS + 1)
        .toArrow()
    )
    if len(table) > _MAX_COLLECT_ROWS or not all(table["_short"].to_pylist()):
        return None
    return df.sparkSession.createDataFrame(table.drop_columns("_short"), df.schema)


def _compute_size_stats(df: DataFrame) -> Row:
    """Return a row with the ``n_rows`` and ``can_broadcast`` statistics of ``df``."""
    fits_sql = f"zeroifnull(sum({_row_size_sql(df)})) <= {get_broadcast_limit(df.sparkSession)}"
    return df.selectExpr("count(*) AS n_rows", f"{fits_sql} AS can_broadcast").first()


def _row_size_sql(df: DataFrame) -> str:
    """Build SQL estimating row size: one word per value, plus variable-width values as strings."""
    fixed_types = (NumericType, DateType, BooleanType)
    varlen_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, fixed_types)
    ]
    terms = [f"{_WORD_BYTES * (len(df.columns) + 1)}L"]
    terms += [f"coalesce(octet_length(string(`{name}`)), 0)" for name in varlen_cols]
    return " + ".join(terms)
