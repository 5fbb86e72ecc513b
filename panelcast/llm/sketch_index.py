"""Inverted index over sketch values, used to find candidate pairs of blocks.

A posting list can hold a third of the corpus, so lists are never expanded into pairs of sets. Sets
that are likely to be similar are grouped into blocks of bounded size, and the lists yield pairs of
blocks, or *tiles*, whose sets are then compared within one task. A list with very many blocks is
itself partitioned into grid cells, so that no single task generates all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_and,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.bottom_k import SimilarityConfig
from panelcast.llm.running_totals import with_prefix_sums
from panelcast.operators.joins import LookupTable
from panelcast.operators.salting import salted_join
from panelcast.sources.storage import Workspace

_SHINGLES_PER_SEAT = 2000
_BYTES_PER_SEAT = 32 << 10

# Approximate number of entries per join side in one grid cell of a long posting list.
_CELL_ENTRIES = 1024


def build_inverted_lists(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per posting: the sketch ``value``, the ``set_id`` and that set's ``anchor``.

    Uses prefix filtering: sketches that share ``t`` values still overlap after each drops its
    ``t - 1`` most frequent ones, so lists for common phrases are never built. The anchor (blocking
    key) is one of the most frequent remaining values, which similar sets tend to share.
    """
    overlap_by_size = similarity.least_overlaps.tolist()
    min_overlap = get(
        lit(overlap_by_size),
        least("n_shingles", lit(len(overlap_by_size) - 1)).cast("int"),
    )
    sketch_values = sets.select(
        "set_id", min_overlap.alias("needed"), explode("sketch").alias("value")
    )
    frequencies = (
        sketch_values.groupBy("value")
        .agg(count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    sorted_by_frequency = (
        salted_join(sketch_values, frequencies, ["value"], spread_by="set_id")
        .filter("n_sets is not null")
        .repartition("set_id")
        .groupBy("set_id", "needed")
        .agg(sort_array(collect_list(struct("n_sets", "value"))).alias("shared"))
    )

    slack = size("shared") - col("needed")
    prefix = F.slice("shared", 1, slack + similarity.least_shared_lists)
    frequent = F.filter(
        "listed", lambda v: 2 * v.n_sets >= element_at("listed", -1).n_sets
    )
    return (
        sorted_by_frequency.filter(slack >= 0)
        .withColumn("listed", prefix)
        .withColumn("anchor", array_min(frequent["value"]))
        .select(explode("listed.value").alias("value"), "set_id", "anchor")
    )


def assign_blocks(members: DataFrame, work: Workspace, block_sets: int) -> DataFrame:
    """Assign each set a ``block``: its ``anchor`` and a ``piece`` index within that anchor.

    A piece has at most ``block_sets`` sets, fewer if the sets or their texts are large: a
    repetitive text has many bytes but few shingles. Sets are sorted by ``component``, so most
    pieces of a large duplicate cluster need not be compared with each other. Sets larger than their
    ``widest`` candidate (see ``rare_shingles``) sort last, and their pieces can also skip this.
    """
    extra_weight = greatest(
        col("n_shingles") / _SHINGLES_PER_SEAT, col("n_bytes") / _BYTES_PER_SEAT
    )
    weight = 1 + floor(extra_weight)
    ranked = members.withColumn(
        "grade", when(_has_only_smaller_partners(), col("n_shingles")).otherwise(0)
    )
    sort_cols = ["grade", "component", "set_id"]
    with_offsets = with_prefix_sums(
        ranked, work, ["anchor"], sort_cols, seats_before=weight
    )
    block = _block_key(col("anchor"), floor(col("seats_before") / block_sets))
    return work.save(
        with_offsets.select(*members.columns, block.alias("block")), "blocks"
    )


def build_first_pass_tiles(
    inverted_lists: DataFrame,
    blocks: DataFrame,
    work: Workspace,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles for all overlapping first pieces, and chain each anchor's later pieces.

    Chaining consecutive pieces connects a large duplicate cluster at a cost linear in its size.
    """
    entries = work.save(
        _build_list_entries(inverted_lists, blocks.filter("block.piece = 0")), "entries"
    )
    later_blocks = blocks.filter("block.piece > 0").select("block").distinct()
    previous_block = _block_key(col("block.anchor"), col("block.piece") - 1)
    chain_tiles = later_blocks.select(explode(array(previous_block, "block")), "block")
    return _find_overlapping_blocks(
        entries, entries, expr("a.block <= b.block"), work, similarity
    ).union(chain_tiles)


def build_second_pass_tiles(
    inverted_lists: DataFrame,
    blocks: DataFrame,
    crowded: LookupTable,
    work: Workspace,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles for overlaps of the ``crowded`` anchors that could still merge two components.

    If two entries have different components, at least one is outside the list's most frequent
    component, so only those ``outsider`` entries are paired with the rest of their list. Two
    ``aloof`` entries (whose sets have only smaller candidates) never match, so an extra join key,
    ``lane``, pairs entries that have both flags only with entries that have neither.

    The lookup's columns are ``anchor`` and ``crowded``, which is always true.
    """
    values = (
        crowded.join_to(inverted_lists, "set_id", "inner", keys_of=inverted_lists)
        .select("value")
        .distinct()
    )
    postings = LookupTable(values, "value", work=work).join_to(
        inverted_lists, "set_id", "inner", keys_of=inverted_lists
    )
    base_entries = work.save(
        _build_list_entries(postings, blocks).select("*", "block.anchor"), "entries"
    )
    entries = crowded.join_to(
        _flag_outside_majority(base_entries), "block", keys_of=base_entries
    )
    entries = work.save(entries.drop("anchor").fillna({"crowded": False}), "entries")
    left = entries.filter("outsider").withColumn("lane", col("aloof"))
    right_keys = when(expr("outsider or aloof"), lit([False])).otherwise(
        lit([False, True])
    )
    dedup_condition = expr("a.block <= b.block or not b.outsider or b.aloof")
    join_condition = (
        expr("a.lane = b.lane and (a.crowded or b.crowded)") & dedup_condition
    )
    right = entries.withColumn("lane", explode(right_keys))
    return _find_overlapping_blocks(left, right, join_condition, work, similarity)


def build_pair_tiles(
    pairs: DataFrame, blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a tile for each pair of ``set_ids``, and the singleton blocks the tiles reference."""

    def singleton_block_key(set_id: Column) -> Column:
        return _block_key(set_id, lit(-1).cast("bigint"))

    low, high = (singleton_block_key(col("set_ids")[side]) for side in (0, 1))
    paired_sets = blocks.join(
        pairs.select(explode("set_ids").alias("set_id")), "set_id", "left_semi"
    )
    singleton_blocks = paired_sets.withColumn(
        "block", singleton_block_key(col("set_id"))
    )
    return pairs.select(low.alias("low"), high.alias("high")), singleton_blocks


def _has_only_smaller_partners() -> Column:
    """Check whether a set is larger than all candidates in its group. Two such sets never match."""
    return expr("(widest < n_shingles) is true")


def _block_key(anchor: Column, piece: Column) -> Column:
    return struct(anchor.alias("anchor"), piece.alias("piece"))


def _build_list_entries(inverted_lists: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate to one row per list and block, keeping ``component`` if all its sets share it."""
    shared_component = when(
        F.min("component") == F.max("component"), F.min("component")
    )
    postings = inverted_lists.select("value", "set_id").join(blocks, "set_id")
    return postings.groupBy("value", "block").agg(
        shared_component.alias("component"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.max("widest").alias("widest"),
        bool_and(_has_only_smaller_partners()).alias("aloof"),
    )


def _flag_outside_majority(entries: DataFrame) -> DataFrame:
    """Flag each materialized entry outside its list's most frequent component as ``outsider``."""
    component_counts = (
        entries.filter("component is not null").groupBy("value", "component").count()
    )
    top_component = F.min(struct(-col("count"), "component"))["component"]
    top_components = (
        component_counts.groupBy("value")
        .agg(top_component.alias("commonest"))
        .hint("merge")
    )
    is_outside_majority = expr("(component = commonest) is not true").alias("outsider")
    joined = salted_join(entries, top_components, ["value"], spread_by="block")
    return joined.select(*entries.columns, is_outside_majority)


def _assign_grid_cells(
    a: DataFrame, b: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Add ``row`` and ``column`` to both sides, so each pair in a list shares exactly one cell.

    An entry of ``a`` is hashed to a row of its list's grid and replicated across all columns, and
    vice versa for ``b``. A short list is a single cell, so its entries are not replicated.
    """
    both_sides = a.select("value", lit(True).alias("is_a")).union(
        b.select("value", lit(False))
    )
    grid_dimensions = (
        ceil(count_if(side) / _CELL_ENTRIES).alias(name)
        for name, side in (("n_rows", col("is_a")), ("n_columns", ~col("is_a")))
    )
    grids = (
        both_sides.groupBy("value")
        .agg(*grid_dimensions)
        .filter("n_rows > 1 or n_columns > 1")
    )
    grid_lookup = LookupTable(grids, "value", work=work, few=True)

    def assign_cells(
        entries: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        n_buckets, n_replicas = (
            greatest(f"n_{axis}s", lit(1)) for axis in (hash_axis, replica_axis)
        )
        return grid_lookup.join_to(entries, "block", keys_of=entries).select(
            *entries.columns,
            pmod(xxhash64("block"), n_buckets).alias(hash_axis),
            explode(sequence(lit(0), n_replicas - 1)).alias(replica_axis),
        )

    return assign_cells(a, "row", "column"), assign_cells(b, "column", "row")


def _find_overlapping_blocks(
    a: DataFrame,
    b: DataFrame,
    extra_condition: Column,
    work: Workspace,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find block pairs ``low <= high`` that share enough lists through sets not yet connected.

    The size ratio of two sets bounds their similarity, so only entries of compatible sizes count.
    """
    a, b = _assign_grid_cells(a, b, work)
    join_condition = expr("a.value = b.value and a.row = b.row and a.column = b.column")
    join_condition &= expr("(a.component = b.component) is not true")
    for side, other_side in ("ab", "ba"):
        min_size = floor(col(f"{other_side}.smallest") * similarity.threshold)
        join_condition &= col(f"{side}.largest") >= min_size
    is_unbounded = expr("a.widest is null or b.widest is null")
    join_condition &= is_unbounded | expr(
        "a.widest >= b.smallest and b.widest >= a.smallest"
    )
    low = least("a.block", "b.block")
    high = greatest("a.block", "b.block")
    return (
        a.alias("a")
        .join(b.hint("merge").alias("b"), join_condition & extra_condition)
        .groupBy(low.alias("low"), high.alias("high"))
        .count()
        .filter(col("count") >= similarity.least_shared_lists)
        .drop("count")
    )
