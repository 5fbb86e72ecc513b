"""Test predictions, request replay and player search on small handwritten datasets."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from panelcast.models.linear import LinearModel
from panelcast.plans import form, replay, search
from panelcast.plans.features import build_features
from panelcast.plans.matchups import predict_matchups
from panelcast.sources import schemas
from tests.building import make_game, make_response, make_request, table
from tests.comparing import assert_same_rows

# The weights differ in magnitude so that each feature's contribution is visible in a prediction.
WEIGHTS = {"shots_rolling_5": 1.0, "is_home": 10.0, "opponent_shots_allowed_10": 100.0}
MODEL = LinearModel(0.125, WEIGHTS)


@pytest.fixture(scope="module")
def games(spark):
    rows = [make_game(1, n, n) for n in range(12)]
    rows += [make_game(1, 50, 99, game_date=None, opponent_abbrev=None)]
    rows += [make_game(2, 5, 3, opponent_abbrev="CCC", season="20252026")]
    return table(spark, schemas.GAME_LOGS, rows)


def test_matchups_cover_active_players_against_every_team(spark, games):
    teams_df = table(spark, schemas.TEAMS, [{"abbrev": "BBB"}, {"abbrev": "NEW"}])
    matchups_df = predict_matchups(games, teams_df, MODEL)
    assert_same_rows(
        matchups_df.select(
            "player_id", "opponent_abbrev", "home_road_flag", "predicted_shots"
        ),
        [
            (2, "BBB", "H", 563.12),
            (2, "BBB", "R", 553.12),
            (2, "NEW", "H", 13.12),
            (2, "NEW", "R", 3.12),
        ],
    )


def test_player_history_is_sorted_newest_first(games):
    assert [row.shots for row in form.get_player_history(games, 1).collect()] == list(
        range(11, 1, -1)
    )
    assert form.get_player_history(games, 99).isEmpty()


def test_replay_uses_only_earlier_days_regardless_of_session_time_zone(
    spark, games, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    requests = [
        make_request(1, "1", flag="R", at=datetime(2024, 10, 4, 23, 59)),
        make_request(2, "1", at=datetime(2024, 10, 1, 23, 59)),
        make_request(3, "1", "CCC", at=datetime(2024, 10, 4)),
        make_request(4, "1", at=datetime(2024, 10, 13)),
    ]
    outcomes_df = replay.join_request_outcomes(
        table(spark, schemas.REQUESTS, requests), games, MODEL
    )
    assert_same_rows(outcomes_df, [(1, 1, 3, date(2024, 10, 4), 3, 101.12)])


def test_search_returns_first_five_matches_in_feed_order(spark):
    names = [("Ann", f"Leeson-{n}") for n in (9, 3, 8, 1, 7, 2, 6)] + [
        (None, "Öst"),
        (None, None),
    ]
    players = [
        {
            "id": n,
            "firstName": {"default": first_name},
            "lastName": {"default": last_name},
        }
        for n, (first_name, last_name) in enumerate(names)
    ]
    docs = [
        make_response(1, json.dumps({"goals": players}), season="20242025", game_type=2)
    ]
    query_texts = [
        "N LEE",
        "ann leeson-6",
        "ann leeson-66",
        "ÖST",
        "ost",
        " öst",
        "%",
        "",
        None,
    ]
    queries = [
        {"query_id": n, "query_text": text} for n, text in enumerate(query_texts)
    ]

    leaders_df = search.get_current_leaders(table(spark, schemas.LEADERS_DOCS, docs))
    matches_df = search.search_players(
        table(spark, schemas.SEARCH_QUERIES, queries), leaders_df
    )

    first_five_matches = [(0, n + 1, n) for n in range(5)]
    expected = [*first_five_matches, (1, 1, 6), (3, 1, 7)]
    assert_same_rows(matches_df.select("query_id", "match_no", "player_id"), expected)
