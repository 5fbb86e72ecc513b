"""Key salting to spread the hot keys of a shuffle join across many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from panelcast.session import get_max_slice_rows

_SAMPLES_PER_SLICE = 100


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, cast to their types in ``df`` so that both sides of a join hash alike."""
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


@dataclass(frozen=True)
class SaltPlan:
    """The number of salts for each hot key on the skewed side of a join.

    Pass the skewed side through ``scatter`` and the other through ``replicate``, then add
    ``column`` to the join keys. Rows of all other keys get salt 0 and are not replicated.
    """

    key_hash: Column
    column: str
    per_key: DataFrame

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        salt_col: str,
        n_rows: int | None = None,
    ) -> SaltPlan | None:
        """Plan salts for ``df``, or return None if no key exceeds a slice. Pass ``n_rows`` if known.

        Keys are counted on a sample, which affects only load balance. ``get_max_slice_rows`` bounds
        the number of hot keys and each is stored as a hash, so the plan is small even for long keys.
        """
        n_rows = df.count() if n_rows is None else n_rows
        slice_size = get_max_slice_rows(df.sparkSession, n_rows)
        if n_rows <= slice_size:
            return None
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
        hash_expr = key_hash(df, keys)
        sample_df = df.select(hash_expr.alias("_key_hash")).sample(
            samples_per_slice / slice_size, seed=0
        )
        n_salts = ceil(count("*") / samples_per_slice).alias("_salts")
        hot_keys = (
            sample_df.groupBy("_key_hash")
            .agg(n_salts)
            .filter(col("_salts") > 1)
            .toArrow()
        )
        return (
            cls(hash_expr, salt_col, df.sparkSession.createDataFrame(hot_keys))
            if len(hot_keys)
            else None
        )

    def scatter(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Assign each row one of its key's salts. ``spread_by`` must be stable on task retry."""
        salt = pmod(xxhash64(spread_by), col("_salts")) + 1
        return self._salted(df, coalesce(salt, lit(0)))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        all_salts = sequence(lit(1), col("_salts"))
        return self._salted(df, explode(coalesce(all_salts, lit([0]))))

    def is_hot(self) -> Column:
        """Return whether a scattered or replicated row belongs to a hot key."""
        return col(self.column) > 0

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        join_condition = self.key_hash == col("_key_hash")
        joined_df = df.join(broadcast(self.per_key), join_condition, "left")
        return joined_df.select(*df.columns, salt.alias(self.column))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Left join a stored, possibly skewed ``df`` to ``lookup_df``, which has one row per key.

    ``spread_by`` must vary within each key. ``df`` is scanned to detect the hot keys.
    """
    plan = SaltPlan.find(df, keys, "_salt")
    if not plan:
        return df.join(lookup_df, list(keys), "left")
    salted_df = plan.scatter(df, spread_by)
    replicated_df = plan.replicate(lookup_df)
    return salted_df.join(replicated_df, [*keys, plan.column], "left").drop(plan.column)
