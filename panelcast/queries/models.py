"""Queries that train and evaluate the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.jobs import answers, loading, promotion
from panelcast.jobs import training as training_job
from panelcast.league import TEST_START_DATE, LABEL, MODEL_INPUTS, UNUSED_FEATURES
from panelcast.models import boosting
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.linear import build_weights_table
from panelcast.models.poisson import fit_log_linear
from panelcast.models.predictor import UNFITTED, Predictor
from panelcast.plans import evaluation, linear_studies
from panelcast.plans.features import opponent_rolling_games
from panelcast.plans.training import holdout_split
from panelcast.queries.common import (
    copy_game_table,
    write_feature_table,
    build_model_rows,
    materialize_model_rows,
)
from panelcast.queries.saved_model import (
    features_and_model_dir,
    saved_model,
    train_and_save,
)
from panelcast.sources.schemas import column_names
from panelcast.sources.storage import new_scratch_location
from panelcast.sources.tables import get_input_path, read_input, create_local_dataframe


def train_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three predictors, save the boosted model, and report their holdout errors."""
    schema = f"{linear_studies.ERRORS_SCHEMA}, rmse_boosted double"
    comparison = train_and_save(spark, data_dir)
    return create_local_dataframe(
        spark, [[getattr(comparison, c) for c in column_names(schema)]], schema
    )


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for the training-mean baseline and three single-feature baselines."""
    return linear_studies.compute_baseline_errors(build_model_rows(spark, data_dir))


def linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model and return its intercept and weights."""
    return build_weights_table(
        spark, linear_studies.fit_linear(build_model_rows(spark, data_dir))
    )


def linear_weight_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each linear weight's uncertainty, accounting for correlated games and collinear features."""
    return linear_studies.compute_weight_uncertainty(
        materialize_model_rows(spark, data_dir)
    )


def linear_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with the linear model."""
    model_rows = materialize_model_rows(spark, data_dir)
    model = linear_studies.fit_linear(model_rows) or UNFITTED
    return evaluation.predict_holdout(model_rows, model).drop(*MODEL_INPUTS)


def poisson_regression_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear Poisson model and return its intercept and weights."""
    train_df, _ = holdout_split(materialize_model_rows(spark, data_dir))
    return build_weights_table(spark, fit_log_linear(train_df, MODEL_INPUTS, LABEL))


def season_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model with the mean baseline using leave-one-season-out cross-validation."""
    return linear_studies.cross_validate_by_season(build_model_rows(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model against the mean baseline, refitting monthly on all earlier games."""
    return linear_studies.run_walk_forward_backtest(build_model_rows(spark, data_dir))


def linear_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ablation study on the linear model, covering both its inputs and the unused features."""
    return linear_studies.run_feature_ablation(
        build_model_rows(spark, data_dir, UNUSED_FEATURES)
    )


def opponent_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear models fitted with the row-based and the leakage-free opponent feature."""
    model_rows = materialize_model_rows(spark, data_dir, ["opponent_abbrev"])
    game_level_features = opponent_rolling_games(
        read_input(spark, data_dir, "game_logs")
    )
    return linear_studies.compare_opponent_features(model_rows, game_level_features)


def train_serve_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training-serving skew of the proxy features and its effect on prediction error."""
    model_rows = materialize_model_rows(spark, data_dir, ["opponent_abbrev"])
    return linear_studies.measure_train_serve_skew(
        model_rows, read_input(spark, data_dir, "game_logs")
    )


def boosted_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new boosted model and score the holdout set."""
    model_rows = materialize_model_rows(spark, data_dir)
    return evaluation.predict_holdout(model_rows, _fit_boosted(model_rows) or UNFITTED)


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new boosted model and return the training loss and holdout error after each round."""
    model_rows = materialize_model_rows(spark, data_dir)
    return evaluation.compute_learning_curve(model_rows, _fit_boosted(model_rows))


def boosting_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop training halfway, resume it in a second run, and report each evaluated run."""
    paths = (
        write_feature_table(spark, data_dir),
        new_scratch_location(spark, "model").path,
    )
    halfway = boosting.BoostingParams().n_trees // 2
    runs = [
        training_job.train_and_compare(spark, *paths, stop_after=n)
        for n in (halfway, None)
    ]
    evaluated_runs = [run for run in runs if run.rmse_boosted is not None]
    return create_local_dataframe(
        spark,
        [
            (run.n_trees, run.trees_fitted, run.train_rows, run.rmse_boosted)
            for run in evaluated_runs
        ],
        "n_trees int, rounds_fitted int, train_rows bigint, test_rmse double",
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the arrivals, retrain, and evaluate the new model for promotion over a copy of the saved one."""
    games_path = copy_game_table(spark, data_dir)
    model_dir = new_scratch_location(spark, "model").path
    loading.append_new_games(
        spark, get_input_path(data_dir, "game_log_arrivals"), games_path
    )
    if current_model := saved_model(spark, data_dir):
        current_model.save(spark, model_dir)
    else:
        BoostedModel.withdraw(spark, model_dir, "there were no rows to train on")
    totals_path = get_input_path(data_dir, "skaters_season")
    outcome = promotion.retrain_and_promote(
        spark, games_path, totals_path, TEST_START_DATE, model_dir
    )
    return outcome.drop("version")


def boosting_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over tree depth and learning rate on a validation season."""
    return evaluation.run_grid_search(materialize_model_rows(spark, data_dir))


def boosted_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's holdout predictions with actual shots in ten calibration bins."""
    model = _load_saved_predictor(spark, data_dir)
    model_rows = build_model_rows(spark, data_dir)
    return evaluation.compute_calibration(evaluation.predict_holdout(model_rows, model))


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the saved model."""
    model = _load_saved_predictor(spark, data_dir)
    return evaluation.compute_feature_importance(
        materialize_model_rows(spark, data_dir), model
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three predictors' holdout errors by opponent, venue, position and month."""
    model_rows = materialize_model_rows(spark, data_dir, ["opponent_abbrev"])
    return evaluation.compute_errors_by_segment(
        model_rows, _load_saved_predictor(spark, data_dir)
    )


def shot_threshold_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's probabilities for shot thresholds one to five with holdout outcomes."""
    artifact_paths = features_and_model_dir(spark, data_dir)
    output_path = new_scratch_location(spark, "chances").path
    return answers.predict_shot_chances(spark, *artifact_paths, output_path)


def _load_saved_predictor(spark: SparkSession, data_dir: str) -> Predictor:
    return saved_model(spark, data_dir) or UNFITTED


def _fit_boosted(model_rows: DataFrame) -> BoostedModel | None:
    train_df, _ = holdout_split(model_rows)
    return (
        None
        if train_df.isEmpty()
        else boosting.train(train_df, MODEL_INPUTS, LABEL).model
    )
