"""Tests that sliced windows match a brute-force reference and that slicing balances skewed keys."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, when, xxhash64

from panelcast.operators.slicing import (
    COPY_NO,
    SLICE,
    HistorySpec,
    find_cuts,
    number_duplicates,
)
from panelcast.operators.trailing import (
    ROW_NUMBER,
    ending_here,
    lag_measure,
    preceding,
    with_trailing_measures,
)
from panelcast.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows

SCHEMA = "who string, versus string, day int, value bigint"


def compute_trailing_aggregates(spark, rows: list[tuple], nulls_last: bool = True):
    return with_trailing_measures(
        create_local_dataframe(spark, rows, SCHEMA),
        {
            HistorySpec("versus", ("day", "who"), nulls_last): {
                "faced": preceding(F.sum("value"), 4)
            },
            HistorySpec("who", ("day",), nulls_last): {
                "position": ROW_NUMBER,
                "with_this": ending_here(F.sum("value"), 3),
                "two_back": lag_measure("value", 2),
            },
        },
    )


def reference_trailing_aggregates(
    rows: list[tuple], nulls_last: bool = True
) -> list[tuple]:
    def iter_histories(key_index: int, order_indices: list[int]):
        def sort_key(i: int):
            return [
                ((rows[i][c] is None) == nulls_last, rows[i][c]) for c in order_indices
            ]

        values_by_key: dict = {}
        for i in sorted(range(len(rows)), key=sort_key):
            values_by_key.setdefault(rows[i][key_index], []).append(rows[i][3])
            yield i, values_by_key[rows[i][key_index]]

    def sum_non_null(values: list):
        non_null = [value for value in values if value is not None]
        return sum(non_null) if non_null else None

    opponent_sums = {
        i: sum_non_null(values[-5:-1]) for i, values in iter_histories(1, [2, 0, 3])
    }
    return [
        (
            *rows[i],
            opponent_sums[i],
            len(values),
            sum_non_null(values[-3:]),
            values[-3] if values[2:] else None,
        )
        for i, values in iter_histories(0, [2, 1, 3])
    ]


def make_skewed_rows(days: int, copies: int) -> list[tuple]:
    rng = random.Random(days)
    rows = [
        (
            rng.choice(["star", "star", None, f"p{rng.randrange(100)}"]),
            rng.choice(["big", "big", "É", "z", None]),
            rng.choice([*range(days), None]),
            rng.choice([*range(50), None]),
        )
        for _ in range(3000)
    ]
    return rows + [("star", "big", 0, 7)] * copies


@pytest.mark.parametrize(
    ("days", "copies", "nulls_last"),
    [(400, 0, True), (400, 0, False), (1, 0, True), (400, 1500, True)],
    ids=["hot keys", "nulls first", "one hot day", "identical rows"],
)
def test_sliced_windows_match_reference(spark, as_if_huge, days, copies, nulls_last):
    rows = make_skewed_rows(days, copies)
    assert_same_rows(
        compute_trailing_aggregates(spark, rows, nulls_last),
        reference_trailing_aggregates(rows, nulls_last),
    )


def test_unsliced_windows_match_reference(spark):
    rows = make_skewed_rows(days=30, copies=20)
    assert_same_rows(
        compute_trailing_aggregates(spark, rows), reference_trailing_aggregates(rows)
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            *[st.sampled_from(["a", "b", None])] * 2,
            *[st.none() | st.integers(0, 2)] * 2,
        ),
        max_size=80,
    )
)
def test_slices_shorter_than_window_frame_match_reference(spark, as_if_huge, rows):
    assert_same_rows(
        compute_trailing_aggregates(spark, rows), reference_trailing_aggregates(rows)
    )


def test_hot_key_is_split_evenly_with_little_overlap(spark):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("who")
    df = spark.range(300_000).select(skewed_key, xxhash64("id").alias("day"))

    boundaries = find_cuts(
        df, HistorySpec("who", ("day",)), reach=10, slice_size=10_000
    )
    slice_sizes = [
        row["count"]
        for row in boundaries.assign(df).groupBy("who", SLICE).count().collect()
    ]

    assert boundaries.per_key.count() == 1 and not boundaries.crowded
    assert max(slice_sizes) < 15_000
    assert sum(slice_sizes) < 1.03 * 300_000


def test_unskewed_keys_are_not_split(spark):
    df = spark.range(100_000).select(
        (col("id") % 500).alias("who"), col("id").alias("day")
    )
    assert (
        find_cuts(df, HistorySpec("who", ("day",)), reach=10, slice_size=5_000) is None
    )


def test_duplicates_are_numbered_across_multiple_partitions(spark):
    numbered_df = number_duplicates(
        spark.range(85_000).select(least("id", lit(2)).alias("value"))
    )
    rows = numbered_df.select("value", COPY_NO, spark_partition_id()).collect()

    assert sorted(copy_no for value, copy_no, _ in rows if value == 2) == list(
        range(1, 84_999)
    )
    assert len(rows) == 85_000
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 85_000 / 2
