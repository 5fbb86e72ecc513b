"""Evaluate the boosted model on ``build_training_rows`` output and compare it with baselines."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, date_format, lit

from panelcast.functions.scalars import rmse
from panelcast.league import LABEL, MODEL_INPUTS
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.boosting import BoostingParams, train_grid
from panelcast.models.linear import compute_moments_by_group
from panelcast.models.predictor import UNFITTED, Constant, Predictor
from panelcast.operators.layout import unpivot_cases
from panelcast.operators.slicing import HistorySpec
from panelcast.operators.trailing import ROW_NUMBER, with_trailing_measures
from panelcast.plans.linear_studies import MODEL_COLUMNS
from panelcast.plans.training import ROW_ID_COLUMNS, TRAIN, any_null, holdout_split
from panelcast.sources.storage import materialize
from panelcast.sources.tables import create_local_dataframe

SEARCH_GRID = tuple(
    BoostingParams(n_trees=50, max_depth=depth, learning_rate=rate)
    for depth in (3, 5)
    for rate in (0.05, 0.2)
)


def predict_holdout(dataset: DataFrame, model: Predictor) -> DataFrame:
    """Return each test row with its model inputs and unrounded ``predicted_shots``."""
    prediction = model.prediction().alias("predicted_shots")
    return holdout_split(dataset)[1].select(
        *ROW_ID_COLUMNS, LABEL, *MODEL_INPUTS, prediction
    )


def backfill_predictions(features: DataFrame, model: Predictor) -> DataFrame:
    """Score every feature row; ``complete`` flags the rows with no null model inputs."""
    return features.select(
        "season_x",
        *ROW_ID_COLUMNS,
        LABEL,
        (~any_null(MODEL_INPUTS)).alias("complete"),
        model.prediction().alias("predicted_shots"),
    )


def compute_errors_by_segment(
    dataset: DataFrame, boosted_model: Predictor
) -> DataFrame:
    """Compute the mean, linear and boosted test RMSE by opponent, venue, position and month."""
    train_df, test_df = holdout_split(dataset)
    moments = compute_moments_by_group(train_df, "split", MODEL_COLUMNS)[TRAIN]
    predictors = {
        "mean": Constant(moments.mean(LABEL)),
        "linear": moments.fit(MODEL_INPUTS, LABEL) or UNFITTED,
        "boosted": boosted_model,
    }
    segments = {
        "opponent": col("opponent_abbrev"),
        "is_home": col("is_home").cast("string"),
        "is_forward": col("is_forward").cast("string"),
        "month": coalesce(date_format("game_date", "yyyy-MM"), lit("unknown")),
    }
    scored_df = test_df.withColumns(
        {name: model.prediction() for name, model in predictors.items()}
    )
    unpivoted_segments = unpivot_cases(
        "dimension", {name: {"segment": s} for name, s in segments.items()}
    )
    by_segment = scored_df.select(LABEL, *predictors, unpivoted_segments).groupBy(
        "dimension", "segment"
    )
    errors = (rmse(LABEL, name).alias(f"rmse_{name}") for name in predictors)
    return by_segment.agg(count("*").alias("n_rows"), *errors)


def compute_calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute mean predicted and actual shots in equal-sized bins of ascending prediction.

    Equivalent to ``ntile`` without its single-partition bottleneck: all rows share a constant key
    and are ranked in slices.
    """
    keyed_df = predictions.select(lit(0).alias("all"), "predicted_shots", LABEL)
    scored_df = materialize(keyed_df, "scored")
    ranked_df = with_trailing_measures(
        scored_df, {HistorySpec("all", ("predicted_shots",)): {"rank": ROW_NUMBER}}
    )

    bin_size, remainder = divmod(scored_df.count(), n_bins)
    upper_bounds = accumulate(bin_size + (i < remainder) for i in range(n_bins))
    decile = sum(((col("rank") > bound).cast("int") for bound in upper_bounds), lit(1))
    return ranked_df.groupBy(decile.alias("decile")).agg(
        count("*").alias("n_rows"),
        avg("predicted_shots").alias("mean_predicted"),
        avg(LABEL).alias("mean_actual"),
    )


def compute_feature_importance(dataset: DataFrame, model: Predictor) -> DataFrame:
    """Compute the increase in test RMSE when each feature is replaced by its training mean."""
    train_df, test_df = holdout_split(dataset)
    means = dict(zip(MODEL_INPUTS, train_df.agg(*map(avg, MODEL_INPUTS)).first()))

    def masked_metrics(name: str) -> dict[str, Column]:
        mean = lit(means[name]).cast("double")
        error = rmse(LABEL, model.prediction({name: mean}))
        increase = error - rmse(LABEL, "unmasked")
        return {"train_mean": mean, "rmse_masked": error, "rmse_increase": increase}

    by_split = test_df.withColumn("unmasked", model.prediction()).groupBy("split")
    importance = by_split.agg(
        unpivot_cases("feature", {name: masked_metrics(name) for name in MODEL_INPUTS})
    )
    return importance.drop("split").filter(col("train_mean").isNotNull())


def compute_learning_curve(dataset: DataFrame, model: BoostedModel | None) -> DataFrame:
    """Compute the training deviance and test RMSE after each boosting iteration."""
    if model is None:
        schema = "n_trees int, train_deviance double, test_rmse double"
        return create_local_dataframe(dataset.sparkSession, [], schema)
    train_losses, test_losses = (
        model.losses_by_size(split_df, LABEL) for split_df in holdout_split(dataset)
    )
    return train_losses.select("n_trees", col("deviance").alias("train_deviance")).join(
        test_losses.select("n_trees", col("rmse").alias("test_rmse")), "n_trees"
    )


def run_grid_search(
    dataset: DataFrame,
    train_season: str = "20232024",
    validation_season: str = "20242025",
    grid: Sequence[BoostingParams] = SEARCH_GRID,
) -> DataFrame:
    """Rank the hyperparameters in ``grid`` by RMSE on a validation season, not the holdout."""
    train_df, validation_df = (
        dataset.filter(col("season_x") == s) for s in (train_season, validation_season)
    )
    row_counts = (train_df.count(), validation_df.count())
    ranked_results = []
    if all(row_counts):
        models = train_grid(train_df, MODEL_INPUTS, LABEL, grid)
        errors = validation_df.agg(
            *(rmse(LABEL, model.prediction()) for model in models)
        ).first()
        results = sorted(
            (e, p.max_depth, p.learning_rate) for e, p in zip(errors, grid)
        )
        for rank, (error, depth, rate) in enumerate(results, start=1):
            ranked_results.append((depth, rate, *row_counts, error, rank))
    return create_local_dataframe(
        dataset.sparkSession,
        ranked_results,
        "max_depth int, learning_rate double, fit_rows bigint, validation_rows bigint, "
        "rmse double, place int",
    )
