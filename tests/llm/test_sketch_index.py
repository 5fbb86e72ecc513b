"""Test that partitioning long inverted lists into grid cells leaves the tiles unchanged."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode, lit

from panelcast.llm import sketch_index
from panelcast.llm.bottom_k import SimilarityConfig
from panelcast.operators.joins import LookupTable
from panelcast.sources.storage import Workspace
from tests.comparing import assert_same_rows

N_SETS = 60


@pytest.fixture
def work(spark, monkeypatch):
    monkeypatch.setattr(sketch_index, "_CELL_ENTRIES", 8)
    with Workspace(spark, "cells") as workspace:
        yield workspace


def test_grid_join_emits_each_pair_once_with_bounded_cell_size(spark, work):
    entries = spark.range(403).selectExpr("bigint(id < 400) AS value", "id AS block")
    left_df, right_df = sketch_index._assign_grid_cells(
        entries.where("block >= 300"), entries, work
    )
    join_keys = ["value", "row", "column"]

    pairs = left_df.join(
        right_df.withColumnRenamed("block", "other"), join_keys
    ).toPandas()
    assert (
        len(pairs)
        == len(pairs.drop_duplicates(["block", "other"]))
        == 100 * 400 + 3 * 3
    )
    assert pairs.groupby(join_keys).size().max() <= 20 * 20


def test_long_lists_produce_tiles_for_all_candidate_pairs(spark, as_if_huge, work):
    """Use one block per set, with all even sets in the same connected component.

    Every fifth set is one inverted list short of the shared-list threshold.
    """
    config = SimilarityConfig()
    sets = spark.range(N_SETS).toDF("set_id")
    n_lists = config.least_shared_lists
    inverted_lists = sets.select(
        "set_id", explode(lit(list(range(n_lists)))).alias("value")
    )
    inverted_lists = inverted_lists.where("value > 0 or set_id % 5 > 0").withColumn(
        "anchor", col("set_id")
    )
    blocks = sets.selectExpr(
        "set_id",
        "struct(set_id AS anchor, 0L AS piece) AS block",
        "set_id % 2 * set_id AS component",
        "100L AS n_shingles",
        "bigint(null) AS widest",
    )
    eligible_ids = [n for n in range(N_SETS) if n % 5]
    expected = [
        (low, high)
        for low, high in combinations(eligible_ids, 2)
        if low % 2 or high % 2
    ]

    tiles = sketch_index.build_first_pass_tiles(inverted_lists, blocks, work, config)
    assert_same_rows(
        tiles.selectExpr("low.anchor AS low", "high.anchor AS high"), expected
    )

    anchors = spark.range(10).selectExpr("id AS anchor", "true AS crowded")
    crowded_lookup = LookupTable(anchors, "anchor", work=work)
    tiles = sketch_index.build_second_pass_tiles(
        inverted_lists, blocks, crowded_lookup, work, config
    )
    expected_second_pass = [(low, high) for low, high in expected if low < 10]
    assert_same_rows(
        tiles.selectExpr("low.anchor AS low", "high.anchor AS high"),
        expected_second_pass,
    )
