"""Near-duplicate document detection with bottom-k MinHash sketches.

1. Hash each text into a set of shingles with a single hash function. The smallest values form its
   sketch. Documents with identical sets are deduplicated to one representative.
2. Find overlapping sets through inverted lists of the retained values (``sketch_index``).
3. Filter candidate pairs by the similarity estimated from their union sketch (``bottom_k``).
4. Verify the remaining candidates on the full sets. Each task emits only enough links to connect
   its sets.

When many sets overlap without being linked, ``rare_shingles`` prunes their pairs before step 3.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from panelcast.llm import sketch_index
from panelcast.llm.bottom_k import SimilarityConfig
from panelcast.llm.components import LINK_SCHEMA, connected_components
from panelcast.llm.ragged import lengths_to_offsets
from panelcast.llm.rare_shingles import compute_partner_size_bounds
from panelcast.llm.shingles import shingle_sets
from panelcast.llm.shipping import ship_library
from panelcast.operators.joins import LookupTable, prefilter_by_keys
from panelcast.operators.salting import salted_join
from panelcast.sources.storage import Workspace, materialize

_SKETCH_SCHEMA = "doc_id bigint, n_bytes bigint, n_shingles bigint, fingerprint binary, sketch array<bigint>"
_CANDIDATE_SCHEMA = (
    "tile bigint, seat int, doc_id bigint, component bigint, partners binary"
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each connected component is identified by its smallest ``doc_id``, and that document is kept.
    ``block_sets`` bounds the work per block comparison and does not affect the result.

    Reads only ``doc_id`` and the full ``text``. A text that is null or has no words has no shingles
    and no links. A row with a null id has no links and a null component, and is kept. Rows sharing
    an id are treated as one document with all of their links. Empty input yields empty output.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        sketches = texts.mapInArrow(
            partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
        )
        sketches = work.save(sketches, "sketches")
        sets = work.save(_deduplicate_shingle_sets(sketches), "sets")
        near_links = _link_similar_sets(sets, texts, work, similarity, block_sets)

        representatives = sets.select("fingerprint", col("doc_id").alias("root"))
        members = sketches.select("fingerprint", col("doc_id").alias("node"))
        exact_links = salted_join(
            members, representatives, ["fingerprint"], spread_by="node"
        )
        exact_links = exact_links.filter("node != root").select("node", "root")

        result = _with_component(
            sketches, connected_components(near_links.union(exact_links), work)
        )
        is_kept = col("doc_id").eqNullSafe(col("component")).alias("kept")
        result = result.select(
            "doc_id", "n_shingles", col("component").alias("component_id"), is_kept
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).filter("not kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    shared_cols = (any_value(name).alias(name) for name in ("n_shingles", "sketch"))
    n_bytes = min_by("n_bytes", "doc_id").alias("n_bytes")
    return (
        sketches.filter("fingerprint is not null")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), n_bytes, *shared_cols)
        .withColumn("set_id", monotonically_increasing_id())
    )


def _link_similar_sets(
    sets: DataFrame,
    texts: DataFrame,
    work: Workspace,
    similarity: SimilarityConfig,
    block_sets: int,
) -> DataFrame:
    """Return links that connect all similar ``sets``. Skewed anchors require a second pass."""
    compare = partial(
        _compare, sets=sets, texts=texts, work=work, similarity=similarity
    )
    inverted_lists = work.save(
        sketch_index.build_inverted_lists(sets, similarity), "lists"
    )
    anchor_postings = inverted_lists.filter("value = anchor").drop("value")
    members = anchor_postings.join(sets.drop("sketch", "fingerprint"), "set_id")
    singletons = members.withColumns(
        {"component": col("doc_id"), "widest": expr("bigint(null)")}
    )
    blocks = sketch_index.assign_blocks(singletons, work, block_sets)
    links = compare(
        sketch_index.build_first_pass_tiles(inverted_lists, blocks, work, similarity),
        blocks,
    )
    skewed_anchors = blocks.filter("block.piece > 0").select("anchor").distinct()
    if skewed_anchors.isEmpty():
        return links

    components = connected_components(links, work)
    members = _with_component(blocks.drop("block", "component"), components)
    unresolved = (
        members.select("anchor", "component").distinct().groupBy("anchor").count()
    )
    unresolved = LookupTable(
        unresolved.filter(col("count") > block_sets), "anchor", work=work
    )
    exempt_pairs = None
    if not unresolved.rows.isEmpty():
        skewed_members = work.save(
            unresolved.join_to(members, "set_id", "inner", keys_of=blocks), "crowd"
        )
        skewed_sets = sets.select("set_id", "doc_id", "fingerprint").join(
            skewed_members, "set_id", "left_semi"
        )
        skewed_texts = _fetch(texts, skewed_sets, "doc_id", work)
        bounds, exempt_pairs = compute_partner_size_bounds(
            skewed_members, skewed_texts, work, similarity
        )
        members = members.drop("widest").join(bounds, "set_id", "left")

    blocks = sketch_index.assign_blocks(members, work, block_sets)
    anchor_lookup = LookupTable(
        skewed_anchors.withColumn("crowded", lit(True)), "anchor", work=work
    )
    tiles = sketch_index.build_second_pass_tiles(
        inverted_lists, blocks, anchor_lookup, work, similarity
    )
    if exempt_pairs is not None:
        pair_tiles, singleton_blocks = sketch_index.build_pair_tiles(
            exempt_pairs, blocks
        )
        tiles = tiles.union(pair_tiles)
        blocks = blocks.unionByName(singleton_blocks)
    return components.union(compare(tiles, blocks))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.toDF("doc_id", "root")
    component = coalesce("root", "doc_id").alias("component")
    return df.join(roots, "doc_id", "left").select(*df.columns, component)


def _compare(
    tiles: DataFrame,
    blocks: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    work: Workspace,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare the sets within each of ``tiles`` and return the verified links.

    Sketches are shuffled only for sets in a tile, and texts only for sets that pass the estimate.
    """
    sides = posexplode(array_distinct(array("low", "high"))).alias("side", "block")
    members = tiles.select("low", "high", sides).join(blocks, "block")
    members = members.drop("block", "anchor", "n_bytes", "widest")
    member_struct = struct("side", "doc_id", "component", "n_shingles", "sketch")
    tile_sketches = (
        _fetch(sets.select("set_id", "sketch"), members, "set_id", work)
        .groupBy("low", "high")
        .agg(collect_list(member_struct).alias("seats"))
        .select(monotonically_increasing_id().alias("tile"), "seats")
    )
    candidates = tile_sketches.mapInArrow(
        partial(_find_candidates, similarity=similarity), _CANDIDATE_SCHEMA
    )
    links = (
        _fetch(texts, candidates, "doc_id", work)
        .groupBy("tile")
        .agg(
            collect_set(struct("seat", "component", "partners", "text")).alias("seats")
        )
        .mapInArrow(partial(_verify_candidates, similarity=similarity), LINK_SCHEMA)
    )
    return work.save(links, "links")


def _fetch(bulky: DataFrame, seats: DataFrame, key: str, work: Workspace) -> DataFrame:
    """Join ``bulky`` to ``seats`` on ``key``, broadcasting small ``seats`` to avoid a shuffle."""
    lookup = LookupTable(seats, key, work=work)
    if lookup.can_broadcast:
        return bulky.join(broadcast(lookup.rows), key)
    return prefilter_by_keys(bulky, lookup.rows, [key]).join(
        lookup.rows.hint("merge"), key
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, fingerprints, sketches = [], [], []
        valid_id_mask = batch["doc_id"].is_valid().to_pylist()
        for has_id, shingles in zip(
            valid_id_mask, shingle_sets(batch["text"], similarity.shingle_words)
        ):
            sizes.append(len(shingles))
            fingerprints.append(
                xxhash.xxh3_128_digest(shingles) if has_id and sizes[-1] else None
            )
            sketches.append(shingles[: similarity.sketch_size].copy())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            }
        )


def _find_candidates(
    tiles: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the sets with candidate matches in their tile.

    ``seat`` is a set's index within the tile, and ``partners`` is a bitmap of its candidates.
    """
    for batch in tiles:
        members, offsets = batch["seats"].flatten(), _offsets(batch["seats"])
        side, component, size, sketch = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("side", "component", "n_shingles", "sketch")
        )
        partners = []
        for tile in map(slice, offsets[:-1], offsets[1:]):
            pair_mask = component[tile, None] < component[tile]
            if side[tile].any():
                pair_mask &= side[tile, None] != side[tile]
            is_candidate = np.zeros_like(pair_mask)
            for row, others in similarity.plausible_partners(
                sketch[tile], size[tile], pair_mask
            ):
                is_candidate[row, others] = is_candidate[others, row] = True
            bitmaps = np.packbits(is_candidate, axis=1)
            partners += [
                bitmap.tobytes() if bitmap.any() else None for bitmap in bitmaps
            ]

        tile_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        yield pa.record_batch(
            {
                "tile": batch["tile"].take(tile_idx),
                "seat": pa.array(
                    np.arange(len(members)) - offsets[tile_idx], pa.int32()
                ),
                "doc_id": members.field("doc_id"),
                "component": members.field("component"),
                "partners": pa.array(partners, pa.binary()),
            }
        ).drop_null()


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidates on their full shingle sets.

    Yields a link from each component in a tile to the smallest component it is connected to.
    """
    for batch in tiles:
        members, offsets = batch["seats"].flatten(), _offsets(batch["seats"])
        member_idx, component, partners = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("seat", "component", "partners")
        )
        all_sets = shingle_sets(members.field("text"), similarity.shingle_words)
        root = component.copy()
        for tile in map(slice, offsets[:-1], offsets[1:]):
            sets = [next(all_sets) for _ in member_idx[tile]]
            _union_linked_sets(
                root[tile], sets, member_idx[tile], partners[tile], similarity
            )
        yield pa.record_batch({"node": component, "root": root}).filter(
            component != root
        )


def _union_linked_sets(
    root: np.ndarray,
    sets: list[np.ndarray],
    seat: np.ndarray,
    partners: np.ndarray,
    similarity: SimilarityConfig,
) -> None:
    """Merge verified matches under their smallest ``root``, in place, skipping connected pairs."""
    sizes = np.array([len(shingles) for shingles in sets])
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(
        shingle_ids.astype(np.int32), lengths_to_offsets(sizes)[1:-1]
    )
    in_current_set = np.zeros(len(unique_shingles), bool)
    unvisited = sizes > 0
    for row, bitmap in enumerate(partners):
        unvisited[row] = False
        is_candidate = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)[seat]
        others = np.flatnonzero(is_candidate & unvisited & (root != root[row]))
        if not len(others):
            continue
        in_current_set[encoded_sets[row]] = True
        hits = in_current_set.take(
            np.concatenate([encoded_sets[other] for other in others])
        )
        in_current_set[encoded_sets[row]] = False
        n_common = np.add.reduceat(
            hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        linked = others[
            similarity.are_linked(n_common, sizes[row] + sizes[others] - n_common)
        ]
        merged_roots = root[[row, *linked]]
        root[np.isin(root, merged_roots)] = merged_roots.min()


def _offsets(list_array: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(list_array.value_lengths().to_numpy())
