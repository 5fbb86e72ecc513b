"""Test prefix sums and connected components against pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import chain, pairwise

import pytest
from pyspark.sql.functions import col

from panelcast.llm.components import LINK_SCHEMA, connected_components
from panelcast.llm.running_totals import with_prefix_sums
from panelcast.sources.storage import Workspace
from panelcast.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import reference_connected_components


@pytest.fixture
def work(spark):
    with Workspace(spark, "test") as workspace:
        yield workspace


@pytest.mark.parametrize("by", [[], ["key"]])
def test_prefix_sums_carry_across_range_partitions_with_skewed_and_null_keys(
    spark, work, configure, by
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 9}"]), n, n % 7) for n in range(400)
    ]
    df = create_local_dataframe(spark, rows, "key string, turn int, value int")

    totals, expected = Counter(), []
    for key, turn, value in rows:
        expected.append((key, turn, value, totals[key if by else "all"]))
        totals[key if by else "all"] += value
    assert_same_rows(
        with_prefix_sums(df, work, by, ["turn"], before=col("value")), expected
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(
    spark, work, configure, as_if_huge
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 300)
    edges = [*pairwise(nodes[:120]), *((999, node) for node in nodes[120:220])]
    edges += [(rng.choice(nodes[220:]), rng.choice(nodes[220:])) for _ in range(50)] * 2
    rng.shuffle(edges)

    result_df = connected_components(
        create_local_dataframe(spark, edges, LINK_SCHEMA), work, links_per_task=40
    )
    expected = reference_connected_components(set(chain(*edges)), edges)
    assert_same_rows(
        result_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )
