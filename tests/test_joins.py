"""Tests for broadcast, salted and as-of joins, key prefiltering and deduplication."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from panelcast.operators.as_of import get_state_as_of
from panelcast.operators.joins import (
    LookupTable,
    skew_safe_left_join,
    prefilter_by_keys,
)
from panelcast.operators.keys import deduplicate_new_rows, deduplicate_by_key
from panelcast.operators.salting import SaltPlan
from panelcast.session import BROADCAST_BYTES, MIN_SLICE_ROWS
from panelcast.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows


def make_keyed_df(spark, n_rows: int, hot_key: int | None, id_col: str):
    """Build rows over 200 join keys (one null), skewing a third of them to ``hot_key`` if given."""
    key = nullif(col("id") % 200, lit(7))
    if hot_key is not None:
        key = when(col("id") % 3 == 0, hot_key).otherwise(key)
    df = spark.range(n_rows, numPartitions=6)
    return df.select(key.alias("a"), (key % 2).alias("b"), col("id").alias(id_col))


def test_lookup_is_broadcast_only_below_size_threshold(spark, configure):
    configure(BROADCAST_BYTES, 10_000)
    df = spark.range(10)
    assert LookupTable(df.withColumn("text", lit("x")), "id").can_broadcast
    assert not LookupTable(df.withColumn("text", lit("x" * 2000)), "id").can_broadcast
    assert LookupTable(df.filter("id < 0"), "id").can_broadcast


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (1, ["a", None], 0.5), (1, [], None)]]
)
def test_small_lookup_is_not_written_to_disk(spark, rows):
    df = create_local_dataframe(
        spark, rows, "id int, names array<string>, share double"
    )
    lookup = LookupTable(df, "id", few=True)
    assert lookup.can_broadcast and not lookup.rows.inputFiles()
    assert lookup.rows.schema == df.schema
    assert_same_rows(lookup.rows, rows)


@pytest.mark.parametrize(("n_rows", "length"), [(3000, 1), (3, 20_000)])
def test_unexpectedly_large_lookup_is_fully_written_to_disk(spark, n_rows, length):
    df = spark.range(n_rows).withColumn("text", lit("x" * length))
    lookup = LookupTable(df, "id", few=True)
    assert lookup.rows.inputFiles()
    assert_same_rows(lookup.rows, df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(spark, as_if_huge, how):
    facts_df = make_keyed_df(spark, 3000, 5, "fact")
    names_df = make_keyed_df(spark, 150, None, "name")
    joined_df = LookupTable(names_df, "a", "b").join_to(facts_df, "fact", how)
    assert_same_rows(joined_df, facts_df.join(names_df, ["a", "b"], how))


@pytest.mark.parametrize(
    ("hot_fact", "hot_detail"), [(None, None), (5, None), (5, 6), (5, 5)]
)
def test_skew_safe_left_join_matches_plain_left_join(
    spark, as_if_huge, hot_fact, hot_detail
):
    facts_df = make_keyed_df(spark, 900, hot_fact, "fact")
    details_df = make_keyed_df(spark, 450, hot_detail, "detail").filter(
        "a < 150 OR a IS NULL"
    )
    joined_df = skew_safe_left_join(facts_df, details_df, ["a", "b"], facts_df).select(
        "a", "b", "fact", "detail"
    )
    assert_same_rows(joined_df, facts_df.join(details_df, ["a", "b"], "left"))


def test_salting_splits_hot_key_into_small_groups(spark, as_if_huge):
    facts_df = make_keyed_df(spark, 96_000, 5, "fact")
    salted_df = SaltPlan.find(facts_df, ["a"], "salt").scatter(facts_df, "fact")
    assert salted_df.groupBy("a", "salt").count().agg(F.max("count")).first()[0] < 4_000


def test_prefilter_falls_back_to_range_filter_for_too_many_keys(spark, configure):
    df = spark.range(100)
    keys_df = spark.range(20, 40, 2)
    assert_same_rows(prefilter_by_keys(df, keys_df, ["id"]), keys_df)
    assert prefilter_by_keys(df, keys_df.limit(0), ["id"]).isEmpty()
    configure(BROADCAST_BYTES, 100)
    assert_same_rows(prefilter_by_keys(df, keys_df, ["id"]), spark.range(20, 39))


def test_prefilter_threshold_applies_to_distinct_keys_not_rows(spark, configure):
    configure(BROADCAST_BYTES, 100)
    keys_df = spark.range(5000).select((col("id") % 2 * 5).alias("id"))
    assert_same_rows(prefilter_by_keys(spark.range(100), keys_df, ["id"]), [(0,), (5,)])


def test_prefilter_keeps_sparse_and_extreme_keys(spark):
    keys = [(-(2**63),), (2**63 - 1,), *((n**3,) for n in range(200))]
    df = create_local_dataframe(spark, [*keys, (5,), (None,)], "id bigint")
    keys_df = create_local_dataframe(spark, [*keys, (None,)], "id bigint")
    assert_same_rows(prefilter_by_keys(df, keys_df, ["id"]), keys)


def test_int_and_bigint_join_keys_match(spark, configure):
    facts_df = make_keyed_df(spark, 3000, 5, "fact")
    names_df = make_keyed_df(spark, 150, None, "name").select(
        col("a").cast("int"), "name"
    )
    assert prefilter_by_keys(names_df, facts_df, ["a"]).dropna().count() == 149

    configure(MIN_SLICE_ROWS, 1)
    configure(BROADCAST_BYTES, 0)
    assert_same_rows(
        LookupTable(names_df, "a").join_to(facts_df, "fact"),
        facts_df.join(names_df, "a", "left"),
    )


def test_as_of_join_uses_only_states_from_earlier_days(spark):
    states = [
        ("a", 1, 1, "old"),
        ("a", 3, 2, "noon"),
        ("a", 3, 3, None),
        ("b", None, 1, "undated"),
    ]
    probes = [("a", 1), ("a", 3), ("a", 3), ("a", 9), ("a", None), ("b", 5), (None, 5)]
    result_df = get_state_as_of(
        create_local_dataframe(spark, probes, "who string, day int"),
        create_local_dataframe(
            spark, states, "who string, day int, turn int, label string"
        ),
        "who",
        "day",
        then=["turn"],
    )
    assert_same_rows(result_df, [("a", 3, 1, "old"), ("a", 9, 3, None)])


CANDIDATE_ROWS = [
    (3, 1, 1, 9),
    (1, 1, 1, None),
    (2, 1, 2, 5),
    (4, 1, None, 6),
    (5, 1, None, 6),
]
CANDIDATE_SCHEMA = "turn int, a int, b int, value int"


def test_deduplication_keeps_entire_first_row_and_treats_null_keys_as_distinct(spark):
    deduplicated_df = deduplicate_by_key(
        create_local_dataframe(spark, CANDIDATE_ROWS, CANDIDATE_SCHEMA),
        ["a", "b"],
        ["turn"],
        count="n",
    )
    assert_same_rows(
        deduplicated_df,
        [(*CANDIDATE_ROWS[1], 2), *((*row, 1) for row in CANDIDATE_ROWS[2:])],
    )


def test_deduplicate_new_rows_excludes_existing_keys(spark):
    existing_df = create_local_dataframe(
        spark, [(1, 2), (1, 2), (1, None)], "a int, b int"
    )
    new_df = deduplicate_new_rows(
        create_local_dataframe(spark, CANDIDATE_ROWS, CANDIDATE_SCHEMA),
        existing_df,
        ["a", "b"],
        ["turn"],
    )
    assert_same_rows(new_df, [CANDIDATE_ROWS[1], CANDIDATE_ROWS[3], CANDIDATE_ROWS[4]])
