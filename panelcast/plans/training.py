"""Select and split the rows used for model training and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from panelcast.league import CURRENT_SEASON, LABEL, MODEL_INPUTS
from panelcast.plans.features import FORM_COLUMNS

TRAIN, TEST = "train", "test"
ROW_ID_COLUMNS = ("player_id", "game_id", "game_date")


def any_null(columns: Sequence[str]) -> Column:
    """Build a predicate that is true when any of ``columns`` is null."""
    return reduce(or_, (col(column).isNull() for column in columns))


def build_training_rows(
    features: DataFrame, holdout_season: str = CURRENT_SEASON, also: Sequence[str] = ()
) -> DataFrame:
    """Select rows with all model inputs and a non-negative label; ``also`` names extra columns.

    ``split`` is ``test`` for ``holdout_season`` and ``train`` for all others, including later ones.
    """
    complete_rows = features.filter(~any_null(MODEL_INPUTS) & (col(LABEL) >= 0))
    split = (
        when(col("season_x") == holdout_season, TEST).otherwise(TRAIN).alias("split")
    )
    return complete_rows.select(
        split, "season_x", *ROW_ID_COLUMNS, LABEL, *MODEL_INPUTS, *also
    )


def holdout_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``build_training_rows`` into train and test sets."""
    return rows.filter(col("split") == TRAIN), rows.filter(col("split") == TEST)


def trial_split(rows: DataFrame, first_trial_date: date) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``build_training_rows`` into retraining and evaluation sets.

    Test rows on or after ``first_trial_date`` form the evaluation set, and earlier ones are added
    to the train rows. Undated test rows could belong to either set and are dropped.
    """
    is_train = col("split") == TRAIN
    in_trial_period = col("game_date") >= first_trial_date
    return rows.filter(is_train | ~in_trial_period), rows.filter(
        ~is_train & in_trial_period
    )


def summarize_dropped_rows(features: DataFrame) -> DataFrame:
    """Count kept and dropped feature rows per season, using the first drop reason that applies."""
    status_conditions = {
        "bad_label": col(LABEL).isNull() | (col(LABEL) < 0),
        "short_history": any_null(FORM_COLUMNS),
        "no_opponent_value": any_null(["opponent_shots_allowed_10"]),
        "no_prior_season": any_null(["playerid"]),
        "no_prior_rate": any_null(["prev_shots_per_game", "prev_high_danger_per_game"]),
        "kept": lit(True),
    }
    status = coalesce(
        *(when(condition, name) for name, condition in status_conditions.items())
    )
    per_season = features.withColumn("fate", status).groupBy("season_x")
    return per_season.agg(
        count("*").alias("n_rows"),
        *(count_if(col("fate") == name).alias(name) for name in status_conditions),
    )
