"""Bounded training samples that do not depend on how a table is partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list

from panelcast.sources.tables import create_local_dataframe


def sample_smallest_hashes(df: DataFrame, hash_col: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows of a materialized ``df`` with the smallest 64-bit ``hash_col``.

    Hashes are uniformly distributed, so a threshold filter leaves only about ``2 * limit`` rows to
    sort, regardless of how many tasks read the table. The threshold is raised if too few rows pass.
    """
    n_rows, target_rows = df.count(), 2 * limit + 1
    while target_rows < n_rows:
        candidates_df = df.filter(col(hash_col) <= _hash_threshold(target_rows, n_rows))
        if candidates_df.count() >= limit:
            return candidates_df.orderBy(hash_col).limit(limit)
        target_rows *= 4
    return df.orderBy(hash_col).limit(limit)


def balanced_sample(
    df: DataFrame, group_col: str, hash_col: str, limit: int
) -> dict[str, list[int]]:
    """Return the smallest ``hash_col`` values for each group, up to ``limit`` in total.

    Groups get equal quotas, and any quota a small group cannot fill is redistributed to larger ones.
    """
    sizes = dict(df.groupBy(group_col).count().take(limit + 1))
    if len(sizes) > limit:
        raise ValueError(
            f"{limit} sample rows are too few for all values of {group_col}"
        )
    quotas: dict[str, int] = {}
    for group in sorted(sizes, key=lambda group: (sizes[group], group)):
        quotas[group] = min(sizes[group], limit // (len(sizes) - len(quotas)))
        limit -= quotas[group]

    samples, oversampling = {group: [] for group in quotas}, 2
    while any(len(samples[group]) < quota for group, quota in quotas.items()):
        thresholds = [
            (group, _hash_threshold(oversampling * quota + 8, sizes[group]))
            for group, quota in quotas.items()
        ]
        thresholds = create_local_dataframe(
            df.sparkSession, thresholds, f"`{group_col}` string, _bound bigint"
        )
        candidates_df = df.join(broadcast(thresholds), group_col).filter(
            col(hash_col) <= col("_bound")
        )
        for group, hashes in (
            candidates_df.groupBy(group_col).agg(collect_list(hash_col)).collect()
        ):
            samples[group] = sorted(hashes)[: quotas[group]]
        oversampling *= 4
    return samples


def _hash_threshold(target_rows: int, n_rows: int) -> int:
    """Return the inclusive hash threshold expected to select ``target_rows`` out of ``n_rows``."""
    return min(target_rows * 2**64 // n_rows, 2**64 - 1) - 2**63
