"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

Query blocks are cross-joined with candidate blocks to form tiles, so each candidate block produces
one *list* of scores per query (Cao and Wang, "Efficient top-k query calculation in distributed
networks"). Lists are computed in single precision, with a proven error bound.

1. Each list emits only its top entries (one or a few) and an upper bound on its remaining scores.
2. The k-th best score emitted for a query is a lower bound on the true k-th score. It serves as the
   cutoff for all of that query's lists, and only lists whose upper bound reaches it are rescanned.
3. The rescan collects the entries that may reach the cutoff and computes their exact integer scores.

The more blocks there are, the smaller the fraction of lists that contain two of the top k entries
and need a rescan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.shipping import ship_library
from panelcast.llm.vectors import as_matrix, is_finite
from panelcast.operators.joins import LookupTable
from panelcast.operators.keys import top_n_per_key
from panelcast.sources.storage import Workspace, materialize

_SCORES_PER_BATCH = 1 << 19
_INT64_INFO = np.iinfo(np.int64)

# Scale vector components so that inner products of int64 vectors cannot overflow float32.
_SCALE = 2.0**-16

# ``beyond`` is a sort key for scores that overflow int64.
# ``rest`` is an upper bound on the scores that a list did not emit.
_ENTRY_SCHEMA = (
    "query_id bigint, list int, vec_id bigint, score bigint, beyond binary, rest double"
)


def to_integer_vectors(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows whose embedding is null, or has a null or non-finite component, are dropped.
    """
    vector = transform("embedding", lambda x: floor(x.cast("double") * float(scale)))
    return embeddings.filter(is_finite(col("embedding"))).select(
        "vec_id", vector.alias("vector")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Self-matches
    (same id) are excluded. Ranks start at 1 and ties are broken by the smaller id. A query with fewer
    than ``k`` candidates returns all of them. ``block_rows`` does not affect the result.

    Rows with a null id, vector or vector component are dropped. Rows are deduplicated by id, keeping
    the smallest vector. Shorter vectors are zero-padded. A score that overflows int64 is ranked by
    its exact value and clamped to the int64 range in the output. Empty input gives an empty result.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and block_rows must be positive")
    ship_library(queries.sparkSession)
    with Workspace(queries.sparkSession, "top-k") as work:
        queries = work.save(
            _deduplicate_by_id(queries).toDF("query_id", "query"), "queries"
        )
        candidates = work.save(_deduplicate_by_id(candidates), "candidates")
        n_lists = candidates.count() // block_rows + 1
        candidates = candidates.withColumn("list", pmod(F.hash("vec_id"), lit(n_lists)))

        all_lists_df = queries.withColumn(
            "list", explode(sequence(lit(0), lit(n_lists - 1)))
        )
        n_blocks = queries.count() // block_rows + 1
        top_n = min(k, -(-3 * k // n_lists))
        top_entries_df = work.save(
            _search_lists(all_lists_df, n_blocks, candidates, top_n), "heads"
        )

        rescan_lists_df = work.save(
            _find_lists_to_rescan(top_entries_df, k, work), "open-lists"
        )
        (max_queries,) = (
            rescan_lists_df.groupBy("list")
            .count()
            .agg(zeroifnull(F.max("count")))
            .first()
        )
        entries_df = top_entries_df.join(
            rescan_lists_df, ["query_id", "list"], "left_anti"
        )
        if max_queries:
            rescan_df = rescan_lists_df.join(queries, "query_id")
            entries_df = entries_df.unionByName(
                _search_lists(rescan_df, max_queries // block_rows + 1, candidates, k)
            )
        return materialize(
            _rank_top_k(entries_df, k).select("query_id", "rank", "vec_id", "score"),
            "top-k",
        )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite(col("vector")))
    vector = F.min(col("vector").cast("array<bigint>")).alias("vector")
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(vector)


def _rank_top_k(entries_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(
        entries_df, ["query_id"], [desc("score"), desc("beyond"), "vec_id"], k, "rank"
    )


def _find_lists_to_rescan(
    top_entries_df: DataFrame, k: int, work: Workspace
) -> DataFrame:
    """Return the lists that may have omitted a top-``k`` entry, with their query's ``cutoff``."""
    kth_df = _rank_top_k(top_entries_df, k).filter(
        (col("rank") == k) & (col("score") > _INT64_INFO.min)
    )
    cutoffs_df = kth_df.select("query_id", col("score").cast("double").alias("cutoff"))
    joined_df = LookupTable(cutoffs_df, "query_id", work=work).join_to(
        top_entries_df, "list", keys_of=top_entries_df
    )
    joined_df = joined_df.fillna({"cutoff": -np.finfo(float).max})
    return (
        joined_df.filter("rest >= cutoff")
        .select("query_id", "list", "cutoff")
        .distinct()
    )


def _search_lists(
    lists_df: DataFrame, n_blocks: int, candidates: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` entries of each list, pruned by its ``cutoff`` if it has one."""

    def search_tile(tile_lists: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_lists, tile_candidates, top_n)

    query_blocks_df = lists_df.withColumn(
        "block", pmod(xxhash64("query_id"), lit(n_blocks)).cast("int")
    )
    replicated_df = candidates.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    tiles = query_blocks_df.groupBy("block", "list").cogroup(
        replicated_df.groupBy("block", "list")
    )
    return tiles.applyInArrow(search_tile, _ENTRY_SCHEMA)


def _search_tile(lists: pa.Table, candidates: pa.Table, top_n: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    empty_chunk = (*np.zeros((3, 0), np.int64), np.zeros(0))
    chunks = (
        _iter_top_entries(lists, candidates, top_n)
        if len(lists) and len(candidates)
        else ()
    )
    query_idx, candidate_idx, scores, upper_bounds = map(
        np.concatenate, zip(empty_chunk, *chunks)
    )
    clamped_scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    overflow_keys = np.full(len(scores), None)
    for i in np.flatnonzero(
        (clamped_scores == _INT64_INFO.min) | (clamped_scores == _INT64_INFO.max)
    ):
        overflow_keys[i] = (int(scores[i]) + 2**191).to_bytes(24)
    entries = {
        "query_id": lists["query_id"].take(query_idx),
        "list": lists["list"].take(query_idx),
        "vec_id": candidates["vec_id"].take(candidate_idx),
        "score": clamped_scores,
    }
    return pa.table(
        {
            **entries,
            "beyond": pa.array(overflow_keys, pa.binary()),
            "rest": upper_bounds,
        }
    )


def _iter_top_entries(
    lists: pa.Table, candidates: pa.Table, top_n: int
) -> Iterator[tuple]:
    """Yield chunks of (query row indices, candidate row indices, exact scores, ``rest`` bounds)."""
    query_matrix = as_matrix(lists["query"])
    candidate_matrix = as_matrix(candidates["vector"])
    dim = min(query_matrix.shape[1], candidate_matrix.shape[1])
    query_matrix = query_matrix[:, :dim]
    candidate_matrix = candidate_matrix[:, :dim]
    query_ids = lists["query_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    has_cutoff = "cutoff" in lists.column_names
    cutoffs = lists["cutoff"].to_numpy() if has_cutoff else np.full(len(lists), -np.inf)

    # An inner product's rounding error is less than (dim + 2) half-ULPs of the product of the norms.
    score_bounds = (
        np.linalg.norm(query_matrix * 1.0, axis=1)
        * np.linalg.norm(candidate_matrix * 1.0, axis=1).max()
    )
    error_bounds = score_bounds * (dim + 2) * float(np.finfo(np.float32).eps)
    candidates_f32 = (candidate_matrix.T * _SCALE).astype(np.float32)

    chunk_size = max(_SCORES_PER_BATCH // len(vec_ids), 1)
    for start in range(0, len(lists), chunk_size):
        chunk = slice(start, start + chunk_size)
        approx_scores = np.full(
            (len(query_ids[chunk]), len(vec_ids) + top_n), -np.inf, np.float32
        )
        approx_scores[:, :-top_n] = (query_matrix[chunk] * _SCALE).astype(
            np.float32
        ) @ candidates_f32
        approx_scores[:, :-top_n][query_ids[chunk, None] == vec_ids] = -np.inf
        top_scores = (
            np.partition(approx_scores, -top_n - 1, axis=1)[:, -top_n - 1 :].astype(
                float
            )
            / _SCALE**2
        )
        min_emitted = top_scores[:, 1:].min(axis=1)
        max_omitted = top_scores[:, 0]

        thresholds = (
            np.maximum(min_emitted - error_bounds[chunk], cutoffs[chunk])
            - error_bounds[chunk]
        )
        query_idx, candidate_idx = np.nonzero(
            approx_scores >= np.nan_to_num(thresholds[:, None] * _SCALE**2)
        )
        scores = _compute_exact_scores(
            query_matrix[chunk],
            candidate_matrix,
            query_idx,
            candidate_idx,
            score_bounds.max(),
        )
        order = np.lexsort((-np.unique(scores, return_inverse=True)[1], query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < top_n
        ]
        upper_bounds = max_omitted + error_bounds[chunk]
        yield start + query_idx[top_idx], candidate_idx[top_idx], scores[
            top_idx
        ], upper_bounds[query_idx[top_idx]]


def _compute_exact_scores(
    query_matrix: np.ndarray,
    candidate_matrix: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    score_bound: float,
) -> np.ndarray:
    """Compute exact scores (phase 3), in float64 if lossless, else in arbitrary-precision integers."""
    dtype = np.float64 if score_bound < 2**50 else object
    unique_idx, inverse_idx = np.unique(candidate_idx, return_inverse=True)
    scores = (
        query_matrix.astype(dtype) @ candidate_matrix[unique_idx].T.astype(dtype)
    )[query_idx, inverse_idx]
    return scores if dtype is object else scores.astype(np.int64)
