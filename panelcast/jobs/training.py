"""Training job that fits and compares three models and saves the boosted one."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from panelcast.functions.scalars import rmse
from panelcast.jobs.features import read_features
from panelcast.league import CURRENT_SEASON, LABEL, MODEL_INPUTS
from panelcast.models import boosting
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.boosting import BoostingParams
from panelcast.models.linear import LinearModel, compute_moments_by_group
from panelcast.plans.linear_studies import MODEL_COLUMNS, evaluate_mean_and_linear
from panelcast.plans.training import TEST, TRAIN, holdout_split, build_training_rows
from panelcast.sources.storage import Location
from panelcast.sources.tables import archive_version, get_work_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Metrics from a training run. RMSE values are None if the train or test set is empty."""

    train_rows: int
    test_rows: int
    rmse_mean: float | None
    rmse_linear: float | None
    rmse_boosted: float | None = None
    linear_model: LinearModel | None = None
    n_trees: int = 0
    trees_fitted: int = 0

    def __str__(self) -> str:
        metrics = {
            "RMSE of the training mean": self.rmse_mean,
            "RMSE of the linear model": self.rmse_linear,
            f"RMSE of {self.n_trees} boosted trees": self.rmse_boosted,
        }
        if self.linear_model:
            metrics |= {
                f"weight of {name}": w for name, w in self.linear_model.weights.items()
            }
        lines = [
            f"{label:<40}{x:8.3f}" for label, x in metrics.items() if x is not None
        ]
        return "\n".join(
            [f"{self.train_rows} train rows, {self.test_rows} test rows", *lines]
        )


def train_and_compare(
    spark: SparkSession,
    features: str,
    model_dir: str,
    holdout: str = CURRENT_SEASON,
    params: BoostingParams = BoostingParams(),
    stop_after: int | None = None,
) -> TrainingResult:
    """Fit mean, linear and boosted models on FEATURES, and save the boosted one to MODEL_DIR.

    All three are evaluated on the HOLDOUT season, and the boosted model is saved regardless of its
    error. Progress is checkpointed next to MODEL_DIR, so if a run fails or stops at STOP_AFTER
    trees, the next run resumes it. The saved model is replaced only once all trees are fitted. If
    there are no training rows, no model is produced and the reason is recorded in MODEL_DIR.
    """
    model_location = Location(spark, model_dir)
    dataset_df = build_training_rows(read_features(spark, features), holdout)
    moments = compute_moments_by_group(dataset_df, "split", MODEL_COLUMNS)
    baseline_metrics = evaluate_mean_and_linear(moments[TRAIN], moments[TEST])
    linear_model = moments[TRAIN].fit(MODEL_INPUTS, LABEL)
    if linear_model is None:
        reason = f"{features} has no complete rows outside season {holdout} to train on"
        log.warning(reason)
        BoostedModel.withdraw(spark, model_dir, reason)
        return TrainingResult(*baseline_metrics)

    train_df, test_df = holdout_split(dataset_df)
    checkpoint_dir = get_work_folder(model_location) / "progress"
    boosting_run = boosting.train(
        train_df, MODEL_INPUTS, LABEL, params, checkpoint_dir, stop_after
    )
    model = boosting_run.model
    if len(model.trees) == params.n_trees:
        model.save(spark, model_dir)
        archive_version(checkpoint_dir, model_location)

    test_rmse = test_df.agg(rmse(LABEL, model.prediction())).first()[0]
    result = TrainingResult(
        *baseline_metrics,
        test_rmse,
        linear_model,
        len(model.trees),
        boosting_run.trees_fitted,
    )
    log.info("%s", result)
    return result
