"""Linear model diagnostics, computed in one or two aggregations of ``build_training_rows`` output."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id, trunc

from panelcast.functions.scalars import rmse
from panelcast.league import LABEL, MODEL_INPUTS, UNUSED_FEATURES
from panelcast.models.linear import LinearModel, Moments, compute_moments_by_group
from panelcast.operators.joins import LookupTable
from panelcast.operators.layout import unpivot_cases
from panelcast.plans.serving import opponent_means, stand_ins
from panelcast.plans.training import TEST, TRAIN, holdout_split
from panelcast.sources.tables import create_local_dataframe

MODEL_COLUMNS = (*MODEL_INPUTS, LABEL)
ERRORS_SCHEMA = (
    "train_rows bigint, test_rows bigint, rmse_mean double, rmse_linear double"
)
_UNCERTAINTY_SCHEMA = (
    "term string, weight double, std_error double, player_std_error double, "
    "variance_inflation double"
)

# Features that can be used directly as a baseline forecast of shots.
NAIVE_PREDICTORS = ("shots_rolling_5", "shots_rolling_10", "prev_shots_per_game")


def fit_linear(dataset: DataFrame) -> LinearModel | None:
    """Fit least squares on the training split. Return None if the split is empty."""
    return compute_moments_by_group(holdout_split(dataset)[0], "split", MODEL_COLUMNS)[
        TRAIN
    ].fit(MODEL_INPUTS, LABEL)


def compute_weight_uncertainty(dataset: DataFrame) -> DataFrame:
    """Return each ``fit_linear`` weight with two standard errors and its variance inflation factor.

    ``std_error`` assumes all games are independent. ``player_std_error`` is cluster-robust by
    player (Liang and Zeger, 1986), without a small-sample correction. ``variance_inflation``
    measures how much collinearity with the other inputs inflates both. The result is empty if the
    weights are not identifiable: with constant or collinear inputs, or no more games than weights.

    ``dataset`` is read twice. Only the per-player sums are shuffled.
    """
    train_df = holdout_split(dataset)[0]
    inputs = list(MODEL_INPUTS)
    moments = compute_moments_by_group(train_df, "split", MODEL_COLUMNS)[TRAIN]
    degrees_of_freedom = moments.n_rows - len(inputs) - 1
    if degrees_of_freedom < 1 or moments.independent(inputs) != inputs:
        return create_local_dataframe(dataset.sparkSession, [], _UNCERTAINTY_SCHEMA)

    weights = moments.fit(inputs, LABEL).weights
    centred_df = train_df.withColumns(
        {name: col(name) - moments.mean(name) for name in MODEL_COLUMNS}
    )
    residuals_df = centred_df.withColumn(
        "residual", col(LABEL) - LinearModel(0.0, weights).prediction()
    )
    score_sums = [
        F.sum(col("residual") * col(name)).alias(name) for name in (*inputs, "residual")
    ]
    player_scores = residuals_df.groupBy("player_id").agg(*score_sums)
    score_moments = compute_moments_by_group(
        player_scores, lit("all"), [*inputs, "residual"]
    )["all"]

    inverse_scatter = moments.inverse_scatter(inputs)
    score_products = (
        score_moments.scatter
        + score_moments.n_rows * np.outer(score_moments.means, score_moments.means)
    )[:-1, :-1]
    residual_variance = (
        score_moments.n_rows * score_moments.mean("residual") / degrees_of_freedom
    )
    metrics = (
        np.sqrt(residual_variance * inverse_scatter.diagonal()),
        np.sqrt(
            (inverse_scatter @ score_products @ inverse_scatter).diagonal().clip(0)
        ),
        inverse_scatter.diagonal() * moments.scatter.diagonal()[: len(inputs)],
    )
    return create_local_dataframe(
        dataset.sparkSession,
        zip(inputs, weights.values(), *metrics),
        _UNCERTAINTY_SCHEMA,
    )


def evaluate_mean_and_linear(train: Moments, test: Moments) -> tuple:
    """Return the train and test row counts, then the test RMSE of the mean and linear models."""
    errors = (
        test.rmse(train.fit(inputs, LABEL), LABEL) for inputs in ((), MODEL_INPUTS)
    )
    return train.n_rows, test.n_rows, *errors


def compute_baseline_errors(dataset: DataFrame) -> DataFrame:
    """Compute the test RMSE of the baselines: the training mean and each naive predictor."""
    moments_by_split = compute_moments_by_group(
        dataset, "split", (*NAIVE_PREDICTORS, LABEL)
    )
    train = moments_by_split[TRAIN]
    test = moments_by_split[TEST]
    baselines = {
        "train_mean": (train.fit((), LABEL), train.mean(LABEL) if test.n_rows else None)
    }
    for name in NAIVE_PREDICTORS:
        baselines[name] = (LinearModel(0.0, {name: 1.0}), test.mean(name))
    results = [
        (name, test.n_rows, mean, test.rmse(model, LABEL))
        for name, (model, mean) in baselines.items()
    ]
    schema = "predictor string, test_rows bigint, mean_prediction double, rmse double"
    return create_local_dataframe(dataset.sparkSession, results, schema)


def cross_validate_by_season(dataset: DataFrame) -> DataFrame:
    """Run leave-one-season-out cross-validation and return the errors for each fold."""
    moments_by_season = compute_moments_by_group(dataset, "season_x", MODEL_COLUMNS)
    folds = []
    for held_out, test in moments_by_season.items():
        other_seasons = (
            moments
            for season, moments in moments_by_season.items()
            if season != held_out
        )
        train = sum(other_seasons, Moments.empty(MODEL_COLUMNS))
        folds.append((held_out, *evaluate_mean_and_linear(train, test)))
    return create_local_dataframe(
        dataset.sparkSession, folds, f"held_out string, {ERRORS_SCHEMA}"
    )


def run_walk_forward_backtest(
    dataset: DataFrame, min_train_rows: int = 100
) -> DataFrame:
    """Compute each month's errors when training only on earlier games, as in production."""
    dated_df = dataset.filter(col("game_date").isNotNull())
    moments_by_month = compute_moments_by_group(
        dated_df, trunc("game_date", "month"), MODEL_COLUMNS
    )
    train, folds = Moments.empty(MODEL_COLUMNS), []
    for month in sorted(moments_by_month):
        if train.n_rows >= min_train_rows:
            folds.append(
                (month, *evaluate_mean_and_linear(train, moments_by_month[month]))
            )
        train += moments_by_month[month]
    return create_local_dataframe(
        dataset.sparkSession, folds, f"month_start date, {ERRORS_SCHEMA}"
    )


def run_feature_ablation(dataset: DataFrame) -> DataFrame:
    """Compute the RMSE with each input dropped and each unused feature added, on the same rows."""
    variants = {"base": MODEL_INPUTS}
    for name in MODEL_INPUTS:
        variants[f"without_{name}"] = tuple(
            other for other in MODEL_INPUTS if other != name
        )
    for name in UNUSED_FEATURES:
        variants[f"with_{name}"] = (*MODEL_INPUTS, name)

    moments_by_split = compute_moments_by_group(
        dataset.dropna(subset=UNUSED_FEATURES),
        "split",
        (*MODEL_COLUMNS, *UNUSED_FEATURES),
    )
    train = moments_by_split[TRAIN]
    test = moments_by_split[TEST]
    results = []
    if train.n_rows and test.n_rows:
        for variant, inputs in variants.items():
            model = train.fit(inputs, LABEL)
            results.append((variant, train.rmse(model, LABEL), test.rmse(model, LABEL)))
    schema = "variant string, train_rmse double, test_rmse double"
    return create_local_dataframe(dataset.sparkSession, results, schema)


def compare_opponent_features(
    dataset: DataFrame, opponent_games: DataFrame
) -> DataFrame:
    """Compare models fitted with the row-based and the leak-free, game-based opponent feature.

    ``opponent_games`` comes from ``opponent_rolling_games``. Both fits use only the rows that have
    both features.
    """
    row_feature = "opponent_shots_allowed_10"
    game_feature = "shots_allowed_10_games"
    join_keys = ("opponent_abbrev", "game_id")
    leak_free_lookup = LookupTable(
        opponent_games.select(*join_keys, game_feature).dropna(), *join_keys
    )
    joined_df = leak_free_lookup.join_to(dataset, spark_partition_id(), "inner")

    moments_by_split = compute_moments_by_group(
        joined_df, "split", (*MODEL_COLUMNS, game_feature)
    )
    train = moments_by_split[TRAIN]
    test = moments_by_split[TEST]
    results = []
    if train.n_rows and test.n_rows:
        for variant, feature in {
            "player_rows": row_feature,
            "whole_games": game_feature,
        }.items():
            model = train.fit(
                [feature if c == row_feature else c for c in MODEL_INPUTS], LABEL
            )
            weight = model.weights[feature]
            error = test.rmse(model, LABEL)
            results.append((variant, train.n_rows, test.n_rows, weight, error))
    return create_local_dataframe(
        dataset.sparkSession,
        results,
        "variant string, train_rows bigint, test_rows bigint, opponent_weight double, "
        "test_rmse double",
    )


def measure_train_serve_skew(dataset: DataFrame, games: DataFrame) -> DataFrame:
    """Compare each serving-time proxy with its training value and compute the test RMSE with it."""
    model = fit_linear(dataset)
    test_df = holdout_split(dataset)[1].filter(lit(model is not None))
    opponent_lookup = LookupTable(opponent_means(games), "opponent_abbrev", few=True)
    serving_df = opponent_lookup.join_to(test_df, spark_partition_id())

    model = model or LinearModel(0.0, {})
    skew_metrics = {
        name: {
            "mean_training": avg(name),
            "mean_serving": avg(serving_value),
            "mean_abs_gap": avg(F.abs(serving_value - col(name))),
            "rmse_swapped": rmse(LABEL, model.prediction({name: serving_value})),
        }
        for name, serving_value in stand_ins(col("opponent_mean")).items()
    }
    return (
        serving_df.groupBy("split")
        .agg(unpivot_cases("feature", skew_metrics))
        .drop("split")
    )
