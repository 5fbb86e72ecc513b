"""Replay past requests with point-in-time features and join them to actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_add,
    explode,
    lead,
    sequence,
    to_date,
)

from panelcast.functions.scalars import round_prediction
from panelcast.models.predictor import Predictor
from panelcast.operators.as_of import get_state_as_of
from panelcast.operators.joins import LookupTable, prefilter_by_keys
from panelcast.operators.keys import top_n_per_key
from panelcast.operators.slicing import HistorySpec
from panelcast.operators.trailing import (
    ROW_NUMBER,
    WindowMeasure,
    ending_here,
    with_trailing_measures,
)
from panelcast.plans.features import FORM_COLUMNS, shot_form_measures
from panelcast.plans.form import (
    RECENCY_ORDER,
    mean_shots_against,
    aggregate_shots_against,
)
from panelcast.plans.requests import accepted_requests
from panelcast.plans.serving import with_model_inputs
from panelcast.session import run_concurrently
from panelcast.sources.storage import materialize

# A request matches a game on the request date or at most this many days later.
OUTCOME_HORIZON_DAYS = 3


def build_inputs_as_of(requests: DataFrame, games: DataFrame) -> DataFrame:
    """Return valid requests with model inputs computed from the games before their ``day``.

    Requests for players with no prior game are dropped. Requests are first deduplicated to distinct
    days per player and per opponent, so a frequently requested player is computed once per day.
    """
    valid_requests = accepted_requests(requests).withColumn(
        "day", to_date("requested_at")
    )
    valid_requests = materialize(valid_requests, "asked")
    dated_games = games.filter(col("game_date").isNotNull())

    def build_as_of_lookup(
        states: DataFrame, key: str, *tiebreakers: str
    ) -> LookupTable:
        return LookupTable(
            get_state_as_of(valid_requests, states, key, "day", tiebreakers), key, "day"
        )

    def build_form_lookup() -> LookupTable:
        histories = prefilter_by_keys(
            dated_games, valid_requests, ["player_id"]
        ).select("player_id", *RECENCY_ORDER)
        return build_as_of_lookup(
            _form_by_day(materialize(histories, "histories")), "player_id", "n_games"
        )

    player_lookup, opponent_lookup = run_concurrently(
        games.sparkSession,
        build_form_lookup,
        lambda: build_as_of_lookup(
            _opponent_mean_by_day(dated_games), "opponent_abbrev"
        ),
    )
    with_opponent_mean = opponent_lookup.join_to(
        valid_requests, "request_id", keys_of=valid_requests
    )
    return with_model_inputs(
        player_lookup.join_to(
            with_opponent_mean, "request_id", "inner", keys_of=valid_requests
        )
    )


def join_request_outcomes(
    requests: DataFrame,
    games: DataFrame,
    model: Predictor,
    days_ahead: int = OUTCOME_HORIZON_DAYS,
) -> DataFrame:
    """Join each replayed prediction to the first matching game within ``days_ahead`` days."""
    request_keys = ["player_id", "opponent_abbrev", "day"]
    replayed = materialize(build_inputs_as_of(requests, games), "replayed")

    candidate_dates = explode(sequence("day", date_add("day", days_ahead)))
    candidates = (
        replayed.select(*request_keys)
        .distinct()
        .withColumn("game_date", candidate_dates)
    )
    game_keys = ["player_id", "opponent_abbrev", "game_date"]
    deduped_games = _get_earliest_game(
        games.select(*game_keys, "game_id", "shots"), game_keys
    )
    outcomes = LookupTable(
        _get_earliest_game(candidates.join(deduped_games, game_keys), request_keys),
        *request_keys,
    )

    return outcomes.join_to(replayed, "request_id", "inner", keys_of=replayed).select(
        "request_id",
        "player_id",
        "game_id",
        "game_date",
        col("shots").alias("actual_shots"),
        round_prediction(model.prediction()).alias("predicted_shots"),
    )


def _get_earliest_game(games: DataFrame, keys: list[str]) -> DataFrame:
    oldest_first = [asc_nulls_last(column) for column in RECENCY_ORDER]
    return top_n_per_key(games, keys, oldest_first, 1, "turn").drop("turn")


def _form_by_day(games: DataFrame) -> DataFrame:
    """Compute each player's form features at the end of every day on which they played.

    Ascending with nulls first exactly reverses the sort order of ``get_recent_games``. A day that
    spans several slices yields one row per slice, and the highest ``n_games`` marks the final one.
    """
    history_spec = HistorySpec("player_id", ("game_date", "game_id"), nulls_last=False)
    measures = {
        "n_games": ROW_NUMBER,
        "next_date": WindowMeasure(0, lead("game_date").over),
        **shot_form_measures(ending_here),
    }
    with_measures = with_trailing_measures(
        games.select("player_id", *RECENCY_ORDER), {history_spec: measures}
    )
    end_of_day_rows = with_measures.filter(
        ~col("next_date").eqNullSafe(col("game_date"))
    )
    return end_of_day_rows.select(
        "player_id", col("game_date").alias("day"), "n_games", *FORM_COLUMNS
    )


def _opponent_mean_by_day(games: DataFrame) -> DataFrame:
    """Compute each opponent's cumulative mean shots allowed at the end of every day it played."""
    running_window = Window.partitionBy("opponent_abbrev").orderBy("game_date")
    running_totals = aggregate_shots_against(games, "game_date").withColumns(
        {
            column: F.sum(column).over(running_window)
            for column in ("n_values", "total_shots")
        }
    )
    return running_totals.select(
        "opponent_abbrev",
        col("game_date").alias("day"),
        mean_shots_against().alias("opponent_mean"),
    )
