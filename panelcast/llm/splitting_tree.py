"""Assign each source's blocks to shards, distributed as in a uniform shuffle of all blocks.

Each tree node holds a range of shards and the number of blocks each source contributes to it. Its
lower half gets a multivariate hypergeometric sample of those blocks, and its upper half gets the
rest. This meets every source quota and shard size exactly, without a global shuffle.
Everything is a Spark SQL expression, with hashes as the source of randomness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

_LEVELS_PER_STAGE = 4


def split_quotas(quotas: DataFrame, n_total_shards: int, seed: int) -> DataFrame:
    """Return one row per block, with its ``shard``, ``source_rank`` and ``ticket``.

    ``quotas`` has one row per source: its ``source_rank``, contiguous from 0, and its ``quota`` of
    blocks. ``ticket`` is the block's index within its source; each of ``0..quota - 1`` appears
    once. Shard sizes differ by at most one block. A tree node is a single row with two numbers per
    source, so very large numbers of sources should be grouped first.
    """
    sorted_quotas = sort_array(collect_list(struct("source_rank", "quota")))
    nodes = quotas.agg(
        sorted_quotas["quota"].cast("array<bigint>").alias("counts")
    ).select(
        lit(0).cast("bigint").alias("shard"),
        lit(n_total_shards).cast("bigint").alias("n_shards"),
        transform("counts", lambda count: 0 * count).alias("tickets"),
        "counts",
    )

    n_lower_shards = shiftright("n_shards", 1)
    n_blocks = _array_sum(col("counts"))
    n_shards = col("n_shards")
    n_lower_blocks = call_function("div", n_blocks, n_shards) * n_lower_shards
    n_lower_blocks += call_function(
        "div", n_blocks % n_shards * n_lower_shards, n_shards
    )
    lower_counts = multivariate_hypergeometric(
        col("counts"), n_lower_blocks, xxhash64(lit(seed), "shard", "n_shards")
    )
    lower_child = _tree_node(col("shard"), n_lower_shards, col("tickets"), col("drawn"))
    upper_child = _tree_node(
        col("shard") + n_lower_shards,
        n_shards - n_lower_shards,
        zip_with("tickets", "drawn", lambda start, n_drawn: start + n_drawn),
        zip_with("counts", "drawn", lambda count, n_drawn: count - n_drawn),
    )
    for level in range(1, (n_total_shards - 1).bit_length() + 1):
        children = nodes.withColumn("drawn", lower_counts).select(
            inline(array(lower_child, upper_child))
        )
        nodes = children.filter("n_shards > 0")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(1 << min(level, 3 * _LEVELS_PER_STAGE), "shard")

    allocations = posexplode(arrays_zip("tickets", "counts")).alias(
        "source_rank", "owed"
    )
    block_indices = sequence(
        "owed.tickets", col("owed.tickets") + col("owed.counts") - 1
    )
    leaves = nodes.select("shard", allocations).filter("owed.counts > 0")
    return leaves.select("shard", "source_rank", explode(block_indices).alias("ticket"))


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample ``n_draws`` items without replacement from ``counts``; return the count per category.

    The categories are bisected recursively, and each half's number of draws is hypergeometric.
    """
    n_levels = length(F.bin(size(counts)))
    widths = transform(
        sequence(n_levels - 1, lit(0)), lambda n: F.pow(2, n).cast("int")
    )

    def split_level(level_draws: Column, width: Column) -> Column:
        def split_node(node_draws: Column, index: Column) -> Column:
            left_total, right_total = (
                _array_sum(F.slice(counts, (2 * index + half) * width + 1, width))
                for half in (0, 1)
            )
            sample = hypergeometric(
                left_total, right_total, node_draws, xxhash64(seed, width, index)
            )
            return _evaluate_once(
                sample, lambda left_draws: array(left_draws, node_draws - left_draws)
            )

        return flatten(transform(level_draws, split_node))

    return F.slice(aggregate(widths, array(n_draws), split_level), 1, size(counts))


def hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``n_draws`` without replacement. Inputs are ``bigint``.

    Uses the Gumbel-max trick: pick the outcome with the highest log-probability plus Gumbel noise.
    Tail outcomes, whose total probability is below 1e-21 by Hoeffding's bound, are skipped.
    """

    def sample(params: Column) -> Column:
        mean = params.draws * (params.good / greatest(params.good + params.bad, lit(1)))
        max_deviation = 5 * sqrt(least(params.good, params.bad, params.draws))
        min_outcome = greatest(
            floor(mean - max_deviation), params.draws - params.bad, lit(0)
        )
        max_outcome = least(ceil(mean + max_deviation), params.draws, params.good)

        def update_state(state: Column, outcome: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(params.seed, outcome), 12) + 0.5
            ) / 2.0**52
            log_numerator = log(
                (params.good - outcome) / (outcome + 1) * (params.draws - outcome)
            )
            log_denominator = log(params.bad - params.draws + outcome + 1)
            candidate = _scored_outcome(state.log_chance - log(-log(uniform)), outcome)
            return _search_state(
                state.log_chance + log_numerator - log_denominator,
                greatest(state.best, candidate),
            )

        initial_state = _search_state(
            lit(0.0), _scored_outcome(lit(float("-inf")), min_outcome)
        )
        return aggregate(
            sequence(min_outcome, max_outcome), initial_state, update_state
        ).best.outcome

    fields = {"good": n_good, "bad": n_bad, "draws": n_draws, "seed": seed}
    return _evaluate_once(
        struct(*(value.alias(name) for name, value in fields.items())), sample
    )


def _tree_node(
    shard: Column, n_shards: Column, start_indices: Column, counts: Column
) -> Column:
    """Build a node for ``n_shards`` from ``shard``, with each source's start index and count."""
    fields = {
        "shard": shard,
        "n_shards": n_shards,
        "tickets": start_indices,
        "counts": counts,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _search_state(log_prob: Column, best: Column) -> Column:
    return struct(log_prob.alias("log_chance"), best.alias("best"))


def _scored_outcome(score: Column, outcome: Column) -> Column:
    return struct(score.alias("score"), outcome.alias("outcome"))


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
