"""Weighted mixing of data sources, using only DataFrame operations.

1. A word budget is allocated to the sources by weight, capped at ``max_epochs`` epochs per source.
2. Each source's documents are permuted once. All of them are sampled for each full epoch, followed
   by a partial epoch that brings the source closest to its target. These samples (draws) are
   grouped into blocks, and the number of blocks is the source's exact quota.
3. A splitting tree divides the quotas among the shards (see ``splitting_tree``). Each shard's
   tickets index into a permutation of the blocks, so shards receive disjoint blocks.
4. Each shard is shuffled independently.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.running_totals import with_prefix_sums
from panelcast.llm.splitting_tree import split_quotas
from panelcast.operators.joins import LookupTable
from panelcast.sources.storage import Workspace, materialize


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted and null sources."""
    weight_map = create_map(
        *chain(*((lit(name), lit(float(w))) for name, w in weights.items()))
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(default))


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    index = (col("source_rank") % len(weights)).cast("int")
    return get(lit([float(weight) for weight in weights]), index)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix. ``weight`` is an expression over ``source`` and ``source_rank``.

    The mix contains ``budget`` times the corpus word count, subject to the ``max_epochs`` cap.
    Blocks of ``block_documents`` documents are assigned to at least ``min_shards`` shards, each
    holding up to roughly ``shard_words`` words.

    Each splitting tree node tracks at most ``tree_width`` quotas. Sources beyond that limit pool
    their blocks with earlier sources, which can change a block's shard but never what is sampled.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: int = 2
    block_documents: int = 16
    shard_words: int = 2_000_000
    min_shards: int = 64
    seed: int = 0
    tree_width: int = 1024


@dataclass(frozen=True)
class SourceMix:
    """A deterministic plan of which documents are sampled, how often, and into which shards.

    Only ``doc_id``, ``source`` and ``text`` are read. A null source is treated as a separate
    source, and null text has zero words. Sources with no words or no positive weight contribute
    nothing. Rows that match on all three columns, including null ids, are all counted and are
    sampled together. Documents are never split, so a source misses its target by at most half a
    document. Empty input produces empty output.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: LookupTable
    draws: DataFrame

    @classmethod
    def plan(cls, docs: DataFrame, config: MixConfig) -> SourceMix:
        word_count = regexp_count(col("text").cast("string"), lit(r"[^\x20\x09-\x0D]+"))
        size = zeroifnull(word_count).cast("bigint").alias("size")
        sizes = materialize(
            docs.select(_document_identity(), _source_key(), size), "sizes"
        )
        with Workspace(docs.sparkSession, "mixing") as work:
            unique_docs = sizes.groupBy("identity", "source_key").agg(
                F.sum("size").alias("words")
            )
            unique_docs = work.save(unique_docs, "units")
            sources = LookupTable(
                _compute_source_targets(unique_docs, config, work), "source_key"
            )
            draws = work.save(
                _sample_documents(unique_docs, sources, config, work), "draws"
            )
            sharded_draws = materialize(
                _assign_draws_to_shards(draws, sources, config, work), "draws"
            )
        return cls(docs, sizes, sources, sharded_draws)

    def usage(self) -> DataFrame:
        """Return each row's ``size``, sampled word count (``taken``), ``source_size`` and ``target``.

        ``shards`` lists the shard assigned to each of the row's draws.
        """
        shard_list = sort_array(collect_list("shard")).alias("shards")
        shards_by_doc = self.draws.groupBy("identity").agg(shard_list)
        shards = coalesce("shards", array())
        sizes_with_targets = self.sources.join_to(self.sizes, spread_by="identity")
        return sizes_with_targets.join(shards_by_doc, "identity", "left").select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * F.size(shards)).alias("taken"),
            shards.alias("shards"),
        )

    def documents(self, gather: bool = True) -> DataFrame:
        """Return one full input row per draw, grouped by shard and randomly ordered within each.

        ``gather`` repartitions by shard, which costs a second shuffle. Without it, each shard is
        spread across partitions, which is sufficient if the next step sorts the rows again.
        """
        keyed_docs = self.docs.select(_document_identity(), struct("*").alias("row"))
        sampled = keyed_docs.join(self.draws, "identity").select(
            "shard", "place", "row"
        )
        partitioned = sampled.repartition("shard") if gather else sampled
        return partitioned.sortWithinPartitions("shard", "place").select("row.*")


def _document_identity() -> Column:
    content_hash = xxhash64(_source_key(), col("text").cast("string"))
    return struct(col("doc_id").alias("doc_id"), content_hash.alias("content")).alias(
        "identity"
    )


def _source_key() -> Column:
    """Build a non-null join key that sorts the null source last."""
    source = col("source").cast("string")
    return struct(source.isNull().alias("missing"), source.alias("source")).alias(
        "source_key"
    )


def _compute_source_targets(
    unique_docs: DataFrame, config: MixConfig, work: Workspace
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and a remainder, ``rest``."""
    sources = unique_docs.groupBy("source_key").agg(
        F.sum("words").alias("source_size"), count("*").alias("n_units")
    )
    sources = with_prefix_sums(sources, work, [], ["source_key"], source_rank=lit(1))
    weight = greatest(config.weight.cast("double"), lit(0.0))
    sources = sources.withColumn("source", col("source_key.source")).withColumn(
        "weight", weight
    )
    sources = work.save(sources.drop("source"), "sources")

    max_words = col("source_size").cast("double") * config.max_epochs
    target = least(
        max_words,
        col("weight") * _solve_words_per_weight(sources, max_words, config.budget),
    )
    epochs = zeroifnull(floor(try_divide(target, col("source_size"))))
    remainder = target - epochs * col("source_size")
    return sources.withColumns({"target": target, "epochs": epochs, "rest": remainder})


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Find the words per unit weight that exhaust the budget.

    Uses water-filling: budget that capped sources cannot use is redistributed to the others.
    """
    level = 0.0
    while True:
        is_capped = col("weight") * level >= max_words
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _sample_documents(
    unique_docs: DataFrame, sources: LookupTable, config: MixConfig, work: Workspace
) -> DataFrame:
    """Return one row per draw of a document, with its ``position`` among its source's draws.

    The final, partial epoch takes documents in order while they fit. It then adds the remaining
    document that brings the total closest to the target, if any reduces the error.
    """
    unique_docs = unique_docs.withColumn("lot", xxhash64("identity", lit(config.seed)))
    prefix_sums = {"rank": lit(1), "words_before": col("words")}
    ordered = with_prefix_sums(
        unique_docs, work, ["source_key"], ["lot", "identity"], **prefix_sums
    )
    ordered = work.save(sources.join_to(ordered, spread_by="lot"), "ordered")

    words_left = col("rest") - col("words_before")
    cutoffs = ordered.filter((words_left > 0) & (words_left <= col("words")))
    cutoffs = cutoffs.select(
        "source_rank", col("rank").alias("stop"), words_left.alias("gap")
    )
    error = F.abs(col("words") - col("gap"))
    best_fit = F.min(when(error < col("gap"), struct(error.alias("miss"), "rank")))
    partial_epochs = (
        LookupTable(cutoffs, "source_rank", work=work)
        .join_to(ordered, spread_by="lot", how="inner")
        .filter("rank >= stop")
        .groupBy("source_rank", "stop")
        .agg(best_fit["rank"].alias("closer"))
    )

    in_last_epoch = expr("(rank < stop or rank = closer) is true").cast("int")
    n_draws = (col("epochs") + in_last_epoch).cast("int")
    rank = when(expr("epoch < epochs"), col("rank")).otherwise(least("rank", "stop"))
    position = col("epoch") * col("n_units") + rank
    return (
        LookupTable(partial_epochs, "source_rank", work=work)
        .join_to(ordered, spread_by="lot")
        .filter(n_draws > 0)
        .withColumn("epoch", explode(sequence(lit(0), n_draws - 1)))
        .select("identity", "source_rank", "words", "epoch", position.alias("position"))
    )


def _assign_draws_to_shards(
    draws: DataFrame, sources: LookupTable, config: MixConfig, work: Workspace
) -> DataFrame:
    """Assign each draw a ``shard`` and a pseudorandom sort key within that shard, ``place``."""
    draws = draws.withColumn("block", expr(f"position div {config.block_documents}"))
    pool = (col("source_rank") % config.tree_width).alias("pool")
    block_hash = xxhash64("source_rank", "block", lit(config.seed)).alias("lot")
    blocks = work.save(
        draws.select("source_rank", "block", pool, block_hash).distinct(), "blocks"
    )
    block_counts = blocks.groupBy("pool").agg(count("*").alias("quota"))
    quotas = (
        sources.rows.select(pool)
        .distinct()
        .join(block_counts, "pool", "left")
        .fillna(0)
    )

    (total_words,) = draws.agg(zeroifnull(F.sum("words"))).first()
    n_shards = max(config.min_shards, ceil(total_words / config.shard_words))
    tickets = split_quotas(quotas.toDF("source_rank", "quota"), n_shards, config.seed)
    tickets = work.save(tickets.withColumnRenamed("source_rank", "pool"), "tickets")
    sort_columns = ["lot", "source_rank", "block"]
    permuted = with_prefix_sums(blocks, work, ["pool"], sort_columns, ticket=lit(1))
    sharded_blocks = permuted.join(tickets, ["pool", "ticket"])

    sort_key = xxhash64("identity", "epoch", "shard", lit(config.seed)).alias("place")
    return draws.join(sharded_blocks, ["source_rank", "block"]).select(
        "identity", "epoch", "shard", sort_key
    )
