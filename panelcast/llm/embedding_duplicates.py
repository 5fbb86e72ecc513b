"""Near-duplicate detection for embeddings that share a label, using cosine similarity.

Exact duplicates are first collapsed into equivalence classes. Each label's vectors are then
hash-partitioned into blocks, and each pair of blocks forms a tile. Tiles receive only int8 codes,
whose dot products give an upper bound on the cosine similarity (see ``quantized``). Full vectors
are joined back only for candidate pairs, which are verified in double precision. There are no false
negatives, and tiles emit link counts and a spanning forest rather than every pair. The number of
dot products is quadratic in the number of vectors per label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.components import connected_components
from panelcast.llm.quantized import QuantizedVectors, rescale_vectors
from panelcast.llm.ragged import to_binary_array, flatten_bytes, lengths_to_offsets
from panelcast.llm.shipping import ship_library
from panelcast.llm.vectors import as_matrix, is_finite
from panelcast.operators.joins import LookupTable
from panelcast.operators.salting import salted_join
from panelcast.session import get_shuffle_partitions
from panelcast.sources.schemas import column_names
from panelcast.sources.storage import Workspace, materialize

_TILE_KEYS = ["kind", "low", "high"]
_QUANTIZED_SCHEMA = "codes binary, scale double, error double"
_CANDIDATE_SCHEMA = (
    "kind bigint, low bigint, high bigint, block bigint, class_id bigint"
)
_LINKED_SCHEMA = "class_id bigint, node bigint, root bigint, n_links bigint"


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float, block_rows: int = 2048
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at
    least ``threshold``. Each connected component is identified by its smallest id, and that row is
    kept. ``block_rows`` limits the work per tile and does not affect the result.

    A row has no links if its id, label or vector is null, or if its vector is zero or contains a
    null or non-finite element. A row with a null id gets a null component and is kept. Vectors of
    different lengths are not compared. Rows with duplicate ids are linked normally and share one
    component. Other columns are ignored, and empty input produces empty output.
    """
    if not threshold <= 1:
        raise ValueError("no cosine is above 1")
    ship_library(embeddings.sparkSession)
    with Workspace(embeddings.sparkSession, "embedding-duplicates") as work:
        fingerprinted = _add_fingerprint(embeddings)
        members = work.save(fingerprinted.select("vec_id", "fingerprint"), "members")
        classes = work.save(_deduplicate_vectors(fingerprinted), "classes")
        candidates = work.save(
            _find_candidates(classes, threshold, block_rows), "suspects"
        )
        linked = work.save(_verify_candidates(candidates, classes, threshold), "linked")

        cross_class_links = linked.groupBy("class_id").agg(
            F.sum("n_links").alias("others")
        )
        link_counts = classes.join(cross_class_links, "class_id", "left").select(
            "fingerprint",
            "node",
            (zeroifnull("others") + col("copies") - 1).alias("n_links"),
        )
        members = work.save(
            salted_join(members, link_counts, ["fingerprint"], "vec_id"), "counted"
        )
        exact_match_edges = members.filter("vec_id != node").select("vec_id", "node")
        roots = connected_components(
            linked.select("node", "root").union(exact_match_edges), work
        )

        component_id = coalesce("root", "vec_id")
        result = members.join(roots.toDF("vec_id", "root"), "vec_id", "left").select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return materialize(result, "embedding-duplicates")


def _add_fingerprint(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the label and vector, or null for rows that cannot be linked."""
    df = embeddings.select(col("vec_id").cast("bigint"), "label", "embedding")
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid &= is_finite(col("embedding")) & exists("embedding", lambda x: x != 0)
    hashes = (
        xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in ("a", "b")
    )
    return df.withColumn("fingerprint", when(is_valid, struct(*hashes)))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    shared_columns = (any_value(name).alias(name) for name in ("label", "embedding"))
    return (
        df.filter("fingerprint is not null")
        .groupBy("fingerprint")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"), *shared_columns)
        .withColumns(
            {"length": size("embedding"), "class_id": monotonically_increasing_id()}
        )
    )


def _find_candidates(
    classes: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return, per tile, the classes in a pair whose similarity upper bound meets the threshold."""

    def filter_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        codes = (
            flatten_bytes(tile["codes"].combine_chunks())[0]
            .view(np.int8)
            .reshape(len(tile), -1)
        )
        quantized = QuantizedVectors(
            codes, tile["scale"].to_numpy(), tile["error"].to_numpy()
        )
        is_candidate = np.zeros(len(tile), bool)
        for row, neighbors in _iter_candidate_pairs(tile, quantized, threshold):
            is_candidate[row] = is_candidate[neighbors] = True
        return tile.select([*_TILE_KEYS, "block", "class_id"]).filter(is_candidate)

    n_blocks = ceil(count("*") / block_rows).alias("n_blocks")
    groups = classes.groupBy("label", "length").agg(
        F.min("class_id").alias("kind"), n_blocks
    )
    quantize_udf = arrow_udf(_quantize, _QUANTIZED_SCHEMA)
    encoded = (
        LookupTable(groups, "label", "length")
        .join_to(classes, spread_by="class_id")
        .select(
            "kind",
            "class_id",
            pmod("fingerprint.a", "n_blocks").alias("block"),
            quantize_udf("embedding").alias("quantized"),
            "n_blocks",
        )
    )
    other_block = explode(sequence(lit(0), col("n_blocks") - 1))
    replicated = encoded.withColumn("other", other_block).select(
        "kind",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        "block",
        "class_id",
        "quantized.*",
    )
    tiles = replicated.repartition(
        get_shuffle_partitions(classes.sparkSession), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(filter_tile, _CANDIDATE_SCHEMA)


def _verify_candidates(
    candidates: DataFrame, classes: DataFrame, threshold: float
) -> DataFrame:
    """By tile, each linked class with its number of linked rows and the smallest id it reaches."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        vectors = rescale_vectors(as_matrix(tile["embedding"]))
        norms = np.linalg.norm(vectors, axis=1)
        class_sizes = tile["copies"].to_numpy()
        roots = tile["node"].to_numpy().copy()
        n_links = np.zeros(len(tile), np.int64)
        for row, neighbors in _iter_candidate_pairs(
            tile, QuantizedVectors.of(vectors), threshold
        ):
            similarities = (
                vectors[neighbors] @ vectors[row] / (norms[neighbors] * norms[row])
            )
            matches = neighbors[similarities >= threshold]
            n_links[row] += class_sizes[matches].sum()
            n_links[matches] += class_sizes[row]
            if (roots[matches] != roots[row]).any():
                roots_to_merge = np.append(roots[matches], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        columns = [tile["class_id"], tile["node"], roots, n_links]
        return pa.table(columns, list(column_names(_LINKED_SCHEMA))).filter(n_links > 0)

    with_embeddings = candidates.join(
        classes.select("class_id", "node", "copies", "embedding"), "class_id"
    )
    return with_embeddings.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, _LINKED_SCHEMA
    )


def _iter_candidate_pairs(
    tile: pa.Table, quantized: QuantizedVectors, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over candidate pairs between a tile's two blocks. The tile must be sorted by block."""
    block_ids = tile["block"].to_numpy()
    rows, columns = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    return quantized.possible_partners(rows, columns, threshold)


def _quantize(vectors: pa.Array) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    codes, scale, error = QuantizedVectors.of(as_matrix(vectors))
    unpadded = to_binary_array(
        codes[np.arange(codes.shape[1]) < lengths[:, None]], lengths_to_offsets(lengths)
    )
    fields = [unpadded.cast(pa.binary()), pa.array(scale), pa.array(error)]
    return pa.StructArray.from_arrays(fields, QuantizedVectors._fields)
