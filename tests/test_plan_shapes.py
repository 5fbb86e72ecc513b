"""Test the physical plan properties that determine whether the queries scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from panelcast.jobs.features import bucket_by_player
from panelcast.operators.joins import prefilter_by_keys
from panelcast.plans.form import compute_current_form, get_player_history
from panelcast.plans.replay import join_request_outcomes
from panelcast.queries import features, feeds, serving
from panelcast.queries.common import build_feature_rows, inputs
from panelcast.session import BROADCAST_BYTES
from panelcast.sources.schemas import GAME_KEY, GAME_LOGS, SEASON_TOTALS


def plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partitioning keys of each shuffle, from last to first."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan(df))
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


@pytest.fixture
def nothing_broadcast(configure):
    configure(BROADCAST_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_non_broadcast_totals_join_does_not_reshuffle_games(
    spark, small_data, nothing_broadcast
):
    games_shuffle_keys = ["player_id", "opponent_abbrev"]
    totals_shuffle_keys = ["_their_player_id"]
    assert (
        get_shuffle_keys(build_feature_rows(spark, small_data))
        == games_shuffle_keys + totals_shuffle_keys
    )


def test_rolling_features_share_one_window_per_partition_key(spark, small_data):
    assert plan(build_feature_rows(spark, small_data)).count("Window [") == 2


def test_slicing_skewed_opponent_adds_no_shuffle(spark, small_data, as_if_huge):
    rolling_df = features.opponent_rolling_rows(spark, small_data)
    assert get_shuffle_keys(rolling_df) == ["opponent_abbrev, _slice"]


def test_incoming_game_id_range_is_pushed_down_to_scan(spark, small_data):
    arrivals_df, games_df = inputs(spark, small_data, "game_log_arrivals", "game_logs")
    assert "GreaterThanOrEqual(game_id," in plan(
        prefilter_by_keys(games_df, arrivals_df, ["game_id"])
    )


def test_recent_games_are_limited_before_shuffle(spark, small_data):
    form_df = serving.current_form(spark, small_data)
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan(form_df))


def test_player_history_filter_is_pushed_down_to_scan(spark, small_data):
    (games_df,) = inputs(spark, small_data, "game_logs")
    assert "EqualTo(player_id,7)" in plan(get_player_history(games_df, 7))


@pytest.mark.parametrize(
    "query",
    [
        feeds.flatten_game_log_docs,
        feeds.game_logs_to_refetch,
        feeds.roster_coverage,
        features.training_rows,
        serving.search_with_form,
        serving.serving_features_as_of,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_data, as_if_huge, query
):
    physical_plan = plan(query(spark, small_data))
    assert not re.search(r"Python|Cartesian|NestedLoop|SinglePartition", physical_plan)
