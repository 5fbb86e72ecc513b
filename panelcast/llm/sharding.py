"""Split documents into shards of near-equal byte size, keeping each group in a single shard.

Groups are assigned by Karmarkar-Karp differencing (see ``differencing``) in size tiers, largest
first. Each tier is hash-partitioned into chunks that are balanced in parallel. Every chunk starts
from its proportional share of the current shard loads, so small groups even out the skew left by
large ones, and only one total per shard is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from panelcast.llm.differencing import partition_evenly
from panelcast.llm.running_totals import with_prefix_sums
from panelcast.llm.shipping import ship_library
from panelcast.operators.salting import salted_join
from panelcast.sources.storage import Workspace, materialize

# Sizes within a tier differ by at most a factor of 2 ** 6, so no group dominates a chunk's partitions.
_TIER_BITS = 6
_GROUPS_PER_PART = 512


@dataclass(frozen=True)
class _Tier:
    smallest: int
    largest: int
    n_groups: int
    n_bytes: int


def assign_shards(
    docs_df: DataFrame,
    shards: int,
    group_key: Column | None = None,
    carry: Sequence[Column] = (),
    groups_per_part: int = _GROUPS_PER_PART,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shard``, ``slot`` and ``carried`` for each row of ``docs_df``.

    ``size`` is the UTF-8 byte length of ``text`` plus 1. Rows with the same ``group_key`` (the text
    by default) share a shard and get adjacent slots. Slots are contiguous from 0 within each shard.
    ``carried`` is a struct of the ``carry`` pass-through columns, which should be small. Each chunk
    has ``groups_per_part`` groups per shard.

    Null text is treated as an empty string, including for grouping. A group larger than the average
    shard size gets a dedicated shard. Every row gets its own slot, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    with Workspace(docs_df.sparkSession, "sharding") as work:
        passthrough = struct("doc_id", *carry).alias("carried")
        row_id = monotonically_increasing_id().alias("row")
        df = work.save(
            docs_df.select(
                "doc_id", *_group_and_size_columns(group_key), passthrough, row_id
            ),
            "rows",
        )
        assignments_df = _assign_group_shards(df, shards, groups_per_part, work)
        df = work.save(
            salted_join(df, assignments_df, ["group"], spread_by="row"), "placed"
        )
        df = with_prefix_sums(
            df, work, ["shard"], ["group", "doc_id", "row"], slot=lit(1)
        )
        return materialize(
            df.select("doc_id", "size", "shard", "slot", "carried"), "shards"
        )


def write_shards(
    docs_df: DataFrame, path: str, shards: int, group_key: Column | None = None
) -> None:
    """Write full rows as Parquet partitioned into ``path/shard=N``, sharded as in ``assign_shards``.

    Underscores are appended to the partition column name if it collides with a ``docs_df`` column.
    """
    partition_col = "shard"
    while partition_col in (name.lower() for name in docs_df.columns):
        partition_col += "_"
    with Workspace(docs_df.sparkSession, "sharding") as work:
        df = docs_df.select(
            "doc_id", *_group_and_size_columns(group_key), struct("*").alias("whole")
        )
        assignments_df = _assign_group_shards(df, shards, _GROUPS_PER_PART, work)
        df = salted_join(df, assignments_df, ["group"], spread_by="doc_id").hint(
            "rebalance", "shard"
        )
        df.select("whole.*", col("shard").alias(partition_col)).write.partitionBy(
            partition_col
        ).parquet(path)


def _group_and_size_columns(group_key: Column | None) -> tuple[Column, Column]:
    text = coalesce(col("text").cast("string"), lit(""))
    size = octet_length(text).cast("bigint") + 1
    return xxhash64(text if group_key is None else group_key).alias(
        "group"
    ), size.alias("size")


def _assign_group_shards(
    df: DataFrame, shards: int, groups_per_part: int, work: Workspace
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    if shards < 1:
        raise ValueError("there must be a shard")
    ship_library(df.sparkSession)
    groups_df = work.save(
        df.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    groups_per_chunk = groups_per_part * shards
    loads, assignment_dfs = [0] * shards, [
        groups_df.withColumn("shard", lit(0)).limit(0)
    ]
    for tier in _build_size_tiers(groups_df, groups_per_chunk):
        assignment_dfs.append(
            work.save(
                _assign_tier_shards(groups_df, tier, loads, groups_per_chunk), "tier"
            )
        )
        tier_loads = dict(
            assignment_dfs[-1].groupBy("shard").agg(F.sum("size")).collect()
        )
        loads = [load + tier_loads.get(shard, 0) for shard, load in enumerate(loads)]
    return reduce(DataFrame.union, assignment_dfs).drop("size")


def _build_size_tiers(groups_df: DataFrame, groups_per_chunk: int) -> list[_Tier]:
    """Return up to 11 size tiers, largest first, merging adjacent tiers that fit in one chunk."""
    magnitude = floor(length(F.bin("size")) / _TIER_BITS).alias("magnitude")
    aggregates = F.min("size"), F.max("size"), count("*"), F.sum("size")
    tiers: list[_Tier] = []
    for _, *stats in sorted(
        groups_df.groupBy(magnitude).agg(*aggregates).collect(), reverse=True
    ):
        tier = _Tier(*stats)
        if tiers and tiers[-1].n_groups + tier.n_groups <= groups_per_chunk:
            prev_tier = tiers.pop()
            totals = (
                prev_tier.n_groups + tier.n_groups,
                prev_tier.n_bytes + tier.n_bytes,
            )
            tier = _Tier(tier.smallest, prev_tier.largest, *totals)
        tiers.append(tier)
    return tiers


def _assign_tier_shards(
    groups_df: DataFrame, tier: _Tier, loads: list[int], groups_per_chunk: int
) -> DataFrame:
    def assign_chunk_shards(chunk: pa.Table) -> pa.Table:
        chunk = chunk.select(["group", "size"]).sort_by("group")
        sizes = chunk["size"].to_pylist()
        tier_fraction = sum(sizes) / tier.n_bytes
        shard_ids = partition_evenly(sizes, [tier_fraction * load for load in loads])
        return chunk.append_column("shard", pa.array(shard_ids))

    chunk_id = pmod("group", lit(-(-tier.n_groups // groups_per_chunk)))
    tier_df = groups_df.filter(col("size").between(tier.smallest, tier.largest))
    by_chunk = tier_df.withColumn("chunk", chunk_id).groupBy("chunk")
    return by_chunk.applyInArrow(
        assign_chunk_shards, "group bigint, size bigint, shard int"
    )
