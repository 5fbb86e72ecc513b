"""Group the spelling variants of a corpus under their more frequent canonical forms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.part_enum import SMALL_GROUP_SIZE, PartEnum, find_one_edit_pairs
from panelcast.llm.shipping import ship_library
from panelcast.operators.joins import LookupTable
from panelcast.operators.salting import salted_join
from panelcast.session import get_shuffle_partitions
from panelcast.sources.storage import Workspace, materialize

LATIN_LETTERS = "A-Za-z\u00c0-\u00ff"

_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``min_length`` or more ``letters``.

    Only A to Z are lowercased. A null or empty text yields no words, duplicate rows yield
    duplicate words, and other columns are ignored.
    """

    @arrow_udf("string")
    def ascii_lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    text = ascii_lower(col("text").cast("string"))
    words = regexp_extract_all(text, lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0)
    return docs.select("doc_id", explode(words).alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_count_ratio: float = 2,
    scheme: PartEnum = PartEnum(),
    chars_per_task: int = 1 << 21,
) -> DataFrame:
    """Return one row per distinct ``word`` that meets ``min_length`` and ``min_count``.

    Length and edit distance are measured in code points, and words are neighbours if their
    Levenshtein distance is exactly 1. ``n`` counts a word's occurrences and ``n_near`` its
    neighbours. ``form`` is its most frequent neighbour, with ties broken by code-point order, if
    that is at least ``min_count_ratio`` times as frequent; otherwise ``form`` and its count
    ``form_n`` are null. ``root`` is the last word in the chain of forms.

    Null words are ignored, and empty input returns no rows. No pair is missed, however many words
    share the same characters, and each task joins about ``chars_per_task`` characters.
    """
    if min_count_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    ship_library(occurrences.sparkSession)
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    eligible_words = word_counts.filter(
        (col("n") >= min_count) & (F.length("word") >= min_length)
    )
    with Workspace(occurrences.sparkSession, "spelling") as work:
        words = work.save(eligible_words, "words")
        pairs = find_near_pairs(words, work, scheme, chars_per_task)
        forms = work.save(
            _choose_canonical_forms(words, pairs, min_count_ratio), "forms"
        )
        with_roots = forms.join(
            _resolve_roots(forms, work).hint("merge"), "word", "left"
        )
        root = coalesce("root", "word").alias("root")
        return materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n"), "variants"
        )


def find_near_pairs(
    words: DataFrame,
    work: Workspace,
    scheme: PartEnum = PartEnum(),
    chars_per_task: int = 1 << 21,
) -> DataFrame:
    """Return each pair of the distinct ``words`` at edit distance 1, once, with both counts ``n``.

    Words are partitioned by signature, then joined and verified within each task.
    """
    members = work.save(_explode_signatures(words, scheme), "members")
    members = _split_hot_signatures(members, chars_per_task, work)
    n_chars = members.agg(zeroifnull(F.sum("length"))).first()[0]
    n_tasks = max(
        n_chars // chars_per_task + 1, get_shuffle_partitions(words.sparkSession)
    )
    bucketed = members.withColumn("task", pmod("signature", lit(n_tasks)))
    return (
        bucketed.repartition(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(_join_near_words, _PAIR_SCHEMA)
        .distinct()
    )


def _explode_signatures(words: DataFrame, scheme: PartEnum) -> DataFrame:
    """Emit one row per word and signature, for pairs of the word's ``length`` and of one less."""

    @arrow_udf("array<bigint>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        matrix = scheme.signatures(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    word_length = F.length("word")
    key_specs = [(word_length, choice) for choice in range(len(scheme.choices))]
    key_specs += [(word_length - 1, choice) for choice in scheme.choices_for_insertions]
    keys = [
        struct(
            xxhash64(length, col("all")[choice]).alias("signature"),
            length.alias("length"),
        )
        for length, choice in key_specs
    ]
    with_signatures = words.withColumn("all", compute_signatures("word"))
    exploded = with_signatures.select("word", "n", inline(array(*keys)))
    return exploded.filter("length >= 0").withColumns(
        {"start": lit(0), "stop": col("length")}
    )


def _split_hot_signatures(
    members: DataFrame, chars_per_task: int, work: Workspace
) -> DataFrame:
    """Bisect signature groups too large for one task by edit position, as each task later does."""
    finished = members.limit(0)
    while True:
        groups = members.filter(col("stop") - col("start") > 1).groupBy("signature")
        is_hot = (F.sum("length") > chars_per_task) & (count("*") > SMALL_GROUP_SIZE)
        hot_keys = LookupTable(
            groups.agg(is_hot.alias("hot")).filter("hot"),
            "signature",
            work=work,
            few=True,
        )
        if hot_keys.rows.isEmpty():
            return finished.union(members)
        flagged = hot_keys.join_to(members, "word", keys_of=members)
        finished = finished.union(
            flagged.filter("hot is null").select(*members.columns)
        )
        members = work.save(
            _bisect_signatures(flagged.filter("hot")).select(*members.columns),
            "members",
        )


def _bisect_signatures(members: DataFrame) -> DataFrame:
    midpoint = shiftright(col("start") + col("stop"), 1)
    half = explode(array(array("start", midpoint), array(midpoint, "stop")))
    bisected = members.withColumn("half", half)
    bisected = bisected.withColumns({"start": col("half")[0], "stop": col("half")[1]})
    prefix_and_suffix = F.left("word", "start"), F.right(
        "word", col("length") - col("stop")
    )
    return bisected.withColumn(
        "signature", xxhash64("signature", "start", *prefix_and_suffix)
    )


def _join_near_words(members: pa.Table) -> pa.Table:
    left, right = (
        members.select(["word", "n"]).take(indices)
        for indices in find_one_edit_pairs(members)
    )
    needs_swap = pc.greater(left["word"], right["word"])
    ordered_columns = [
        pc.if_else(needs_swap, if_true[name], if_false[name])
        for if_true, if_false in ((right, left), (left, right))
        for name in ("word", "n")
    ]
    return pa.table(ordered_columns, ["word", "n", "other", "other_n"])


def _choose_canonical_forms(
    words: DataFrame, pairs: DataFrame, min_count_ratio: float
) -> DataFrame:
    def directed_edge(
        word_col: str, neighbour_col: str, neighbour_count_col: str
    ) -> Column:
        sort_key = struct(
            (-col(neighbour_count_col)).alias("rarity"),
            col(neighbour_col).alias("form"),
        )
        return struct(col(word_col).alias("word"), sort_key.alias("near"))

    edges = array(
        directed_edge("word", "other", "other_n"), directed_edge("other", "word", "n")
    )
    neighbours = pairs.select(inline(edges)).groupBy("word")
    neighbours = neighbours.agg(count("*").alias("n_near"), F.min("near").alias("best"))
    form_n = -col("best.rarity")
    meets_ratio = form_n >= col("n") * min_count_ratio
    return words.join(neighbours.hint("merge"), "word", "left").select(
        "word",
        when(meets_ratio, col("best.form")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(meets_ratio, form_n).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops per step."""
    roots = forms.filter("form is not null").select("word", col("form").alias("root"))
    while True:
        next_hops = roots.toDF("root", "further").hint("merge")
        joined = work.save(
            salted_join(roots, next_hops, ["root"], spread_by="word"), "roots"
        )
        roots = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.filter("further is not null").isEmpty():
            return roots
