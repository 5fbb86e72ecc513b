"""Exact candidate pruning for texts that share a template but are not near duplicates.

Sketches cannot distinguish such texts from true matches, so every pair would need verification.
However, shingles outside the template are *rare*: few other candidate sets contain them. Two sets
either share a rare shingle, and appear together in its short posting list, or overlap only in
frequent shingles, which bounds their similarity. This is prefix filtering on the full sets, in
ascending order of document frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    floor,
    least,
    sort_array,
    struct,
    zeroifnull,
)

from panelcast.llm.bottom_k import SimilarityConfig
from panelcast.llm.shingles import shingle_sets
from panelcast.operators.keys import top_n_per_key
from panelcast.sources.storage import Workspace

# A shingle is rare if at most this many sets contain it. Affects performance only, not results.
_MAX_DOCUMENT_FREQUENCY = 8


def compute_partner_size_bounds(
    candidates_df: DataFrame,
    texts: DataFrame,
    work: Workspace,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the maximum match size (``widest``) per ``set_id``, and the pairs exempt from it.

    A set cannot match any set in ``candidates_df`` with more than ``widest`` shingles, unless the
    two are listed in the ``set_ids`` column of the exempt pairs. ``texts`` holds the ``set_id``,
    ``fingerprint`` and ``text`` of each set, and may include other texts with the same document id.
    """
    build_postings = partial(_build_postings, width=similarity.shingle_words)
    postings_df = texts.mapInArrow(build_postings, "set_id bigint, shingle bigint")
    by_shingle = top_n_per_key(
        postings_df, ["shingle"], ["set_id"], _MAX_DOCUMENT_FREQUENCY + 1, "n"
    ).groupBy("shingle")
    posting_list = sort_array(collect_set("set_id")).alias("holders")
    inverted_index_df = by_shingle.agg(posting_list, F.max("n").alias("n"))
    rare_df = work.save(
        inverted_index_df.filter(col("n") <= _MAX_DOCUMENT_FREQUENCY)
        .groupBy("holders")
        .count(),
        "rare",
    )

    # Sets of sizes a and b with overlap c match at threshold t if c * (1 + t) >= t * (a + b).
    overlap_factor = float(1 + 1 / similarity.ratio) * (1 + 1e-12)
    rare_postings_df = rare_df.withColumn("set_id", explode("holders"))
    counts_df = candidates_df.join(
        rare_postings_df.groupBy("set_id").agg(F.sum("count").alias("rare")),
        "set_id",
        "left",
    )
    n_frequent = (col("n_shingles") - zeroifnull("rare")).alias("frequent")
    max_partner_size = (floor(n_frequent * overlap_factor) - col("n_shingles")).alias(
        "widest"
    )
    bounds_df = work.save(
        counts_df.select(
            "set_id", "component", "n_shingles", n_frequent, max_partner_size
        ),
        "sets",
    )

    pairs_df = rare_postings_df.withColumn("other", explode("holders")).filter(
        "set_id < other"
    )
    pairs_df = pairs_df.groupBy("set_id", "other").agg(F.sum("count").alias("shared"))
    for side, join_key in (("a", "set_id"), ("b", "other")):
        pairs_df = pairs_df.join(
            bounds_df.select(col("set_id").alias(join_key), struct("*").alias(side)),
            join_key,
        )
    max_overlap = col("shared") + least("a.frequent", "b.frequent")
    exempt_df = (
        pairs_df.filter("a.component != b.component")
        .filter(max_overlap * overlap_factor >= expr("a.n_shingles + b.n_shingles"))
        .filter("a.widest < b.n_shingles or b.widest < a.n_shingles")
    )
    pairs_df = work.save(
        exempt_df.select(array("set_id", "other").alias("set_ids")), "exempt-pairs"
    )
    return bounds_df.select("set_id", "widest"), pairs_df


def _build_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch["fingerprint"].to_pylist(), shingle_sets(batch["text"], width))
        sets = [
            (
                shingles
                if xxhash.xxh3_128_digest(shingles) == fingerprint
                else shingles[:0]
            )
            for fingerprint, shingles in rows
        ]
        set_ids = np.repeat(batch["set_id"].to_numpy(), list(map(len, sets)))
        yield pa.record_batch({"set_id": set_ids, "shingle": np.concatenate(sets)})
