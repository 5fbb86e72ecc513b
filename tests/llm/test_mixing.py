"""Test source mixing against hand-computed targets, and the splitting tree's marginals and distribution."""

from __future__ import annotations

from collections import Counter
from math import comb, prod

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from panelcast.llm import mixing
from panelcast.llm.mixing import (
    SourceMix,
    MixConfig,
    named_weights,
    round_robin_weights,
)
from panelcast.llm.splitting_tree import (
    hypergeometric,
    multivariate_hypergeometric,
    split_quotas,
)
from panelcast.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, random_text


def long(value: int):
    return lit(value).cast("bigint")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = [3, 0, 5, 2, 4]
    n_draws = 6
    n_trials = 6000
    sample_col = multivariate_hypergeometric(
        array(*map(long, counts)), long(n_draws), col("id")
    )
    outcome_counts = Counter(
        tuple(row[0]) for row in spark.range(n_trials).select(sample_col).collect()
    )
    for outcome, observed in outcome_counts.items():
        expected = (
            n_trials * prod(map(comb, counts, outcome)) / comb(sum(counts), n_draws)
        )
        assert sum(outcome) == n_draws and expected > 0
        assert abs(observed - expected) < 4.5 * expected**0.5 + 1


def test_hypergeometric_mean_and_std_for_large_population(spark):
    sample_col = hypergeometric(long(30_000), long(70_000), long(50_000), col("id"))
    samples = np.array(spark.range(400).select(sample_col).collect())
    expected_std = (50_000 * 0.3 * 0.7 * 0.5) ** 0.5
    assert samples.mean() == pytest.approx(15_000, abs=expected_std / 5)
    assert samples.std() == pytest.approx(expected_std, rel=0.15)


@pytest.mark.parametrize("shards", [1, 7, 37])
def test_split_quotas_assigns_each_ticket_once_and_balances_shards(spark, shards):
    quotas = list(enumerate([300, 0, 1, 45, 20]))
    quotas_df = create_local_dataframe(
        spark, quotas, "source_rank bigint, quota bigint"
    )
    assignments = split_quotas(quotas_df, shards, seed=1).collect()
    expected_tickets = [
        (rank, ticket) for rank, quota in quotas for ticket in range(quota)
    ]
    assert_same_rows(
        [(row.source_rank, row.ticket) for row in assignments], expected_tickets
    )
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        set(shard_sizes) == set(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_sampled_sizes_approximate_capped_and_redistributed_targets(spark, as_if_huge):
    # In code point order the weights are 3, 1, 2 and 3. Of the 7,380-word budget, Z is capped at
    # 820, and the null source then hits its cap at 1,640. The other two split the remaining 4,920.
    targets = {"Z": 820, "a": 1640, "é": 3280, None: 1640}
    lengths = {"Z": [*range(1, 28), 32], "a": [*range(1, 41)] * 2, None: range(1, 41)}
    lengths["é"] = [*lengths["a"], *lengths["Z"]]
    doc_specs = [(source, length) for source in lengths for length in lengths[source]]
    rows = [
        (n, random_text(length, n), None, source)
        for n, (source, length) in enumerate(doc_specs)
    ]
    config = MixConfig(
        round_robin_weights(3, 1, 2), budget=1.5, block_documents=4, min_shards=5
    )
    mix = SourceMix.plan(documents(spark, rows), config)

    words_by_source = Counter()
    draws_by_doc = Counter()
    for row in mix.usage().collect():
        source, length = doc_specs[row.doc_id]
        assert (row.size, row.source_size) == (length, sum(lengths[source]))
        assert row.target == pytest.approx(targets[source]) and row.taken in (
            0,
            length,
            2 * length,
        )
        words_by_source[source] += row.taken
        draws_by_doc[row.doc_id] += row.taken // length
    assert all(
        abs(words_by_source[source] - target) <= 1 for source, target in targets.items()
    )

    mixed_df = mix.documents()
    assert mixed_df.columns == mix.docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == draws_by_doc
    assert_same_rows(mix.documents(gather=False), mixed_df)
    assert mix.draws.select("shard").distinct().count() == 5
    assert_same_rows(
        SourceMix.plan(documents(spark, rows[::-1]), config).draws, mix.draws
    )


def test_quotas_stay_exact_when_source_count_exceeds_tree_width(spark, monkeypatch):
    tree_widths = []

    def spy_split_quotas(quotas_df, shards, seed):
        tree_widths.append(quotas_df.count())
        return split_quotas(quotas_df, shards, seed)

    monkeypatch.setattr(mixing, "split_quotas", spy_split_quotas)
    rows = [(n, random_text(5, n), None, f"site-{n % 50}") for n in range(200)]
    config = MixConfig(
        round_robin_weights(1), budget=2, block_documents=2, min_shards=4, tree_width=3
    )
    draws = SourceMix.plan(documents(spark, rows), config).draws.collect()

    assert tree_widths == [3]
    assert Counter(row.identity.doc_id for row in draws) == dict.fromkeys(range(200), 2)
    assert Counter(row.shard for row in draws) == dict.fromkeys(range(4), 100)
    sources_per_shard = Counter(
        shard for shard, _ in {(row.shard, row.identity.doc_id % 50) for row in draws}
    )
    assert min(sources_per_shard.values()) > 25


def test_edge_case_rows_and_empty_or_unweighted_sources(spark):
    rows = [(doc_id, text, None, "all") for doc_id, text in make_edge_case_rows()]
    rows += [(20, " ", None, "wordless"), (21, "not wanted", None, None)]
    config = MixConfig(
        named_weights({"all": 1, "wordless": 1}), budget=10, max_epochs=3, min_shards=2
    )
    mix = SourceMix.plan(documents(spark, rows), config)

    sizes = [
        (doc_id, len((text or "").split()), source) for doc_id, text, _, source in rows
    ]
    expected = [
        (doc_id, size, 3 * size * (source == "all")) for doc_id, size, source in sizes
    ]
    assert_same_rows(mix.usage().select("doc_id", "size", "taken"), expected)
    assert_same_rows(
        mix.documents().select("doc_id", "text"), make_edge_case_rows() * 3
    )


def test_empty_input(spark):
    mix = SourceMix.plan(
        documents(spark, []), MixConfig(round_robin_weights(1), min_shards=2)
    )
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
