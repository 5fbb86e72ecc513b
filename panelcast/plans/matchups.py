"""Precomputed predictions for every combination of player, opponent and venue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit

from panelcast.functions.scalars import round_prediction
from panelcast.league import CURRENT_SEASON, HOME, ROAD
from panelcast.models.predictor import Predictor
from panelcast.operators.joins import LookupTable
from panelcast.operators.keys import top_n_per_key
from panelcast.plans.form import compute_latest_form
from panelcast.plans.serving import opponent_means, with_model_inputs


def predict_matchups(
    games: DataFrame, teams: DataFrame, model: Predictor, season: str = CURRENT_SEASON
) -> DataFrame:
    """Compute the serving prediction for each player in ``season``, opponent and venue.

    The cross join is intentional: the result has one row per player and fixture. The fixtures,
    two per team, are broadcast if their measured size is small enough.
    """
    active_players = (
        games.filter(col("season") == season).select("player_id").distinct()
    )
    player_form = compute_latest_form(games).join(
        active_players, "player_id", "left_semi"
    )

    venue = explode(lit([HOME, ROAD])).alias("home_road_flag")
    opponent_venues = teams.select(col("abbrev").alias("opponent_abbrev"), venue)
    fixtures = LookupTable(
        opponent_venues.join(opponent_means(games), "opponent_abbrev", "left"), few=True
    )
    join_hint = "broadcast" if fixtures.can_broadcast else "shuffle_replicate_nl"
    matchups = player_form.crossJoin(fixtures.rows.hint(join_hint))
    return with_model_inputs(matchups).select(
        "player_id",
        "opponent_abbrev",
        "home_road_flag",
        "shots_rolling_10",
        "opponent_shots_allowed_10",
        round_prediction(model.prediction()).alias("predicted_shots"),
    )


def rank_predicted_shooters(matchups: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` players by predicted shots for each opponent and venue."""
    fixture_keys = ["opponent_abbrev", "home_road_flag"]
    top_players = top_n_per_key(
        matchups, fixture_keys, [desc("predicted_shots"), "player_id"], top_n, "place"
    )
    return top_players.select(*fixture_keys, "place", "player_id", "predicted_shots")
