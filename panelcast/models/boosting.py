"""Gradient-boosted trees with Poisson loss, which Spark ML does not support.

Uses histogram-based Newton boosting (Friedman, 2001; Chen and Guestrin, 2016). Executors aggregate
observed and expected counts by leaf, feature and bin over all rows, and choose the splits from
those histograms. Only the splits and their leaf sums are collected to the driver.

Growing one level per pass would take ``n_trees * max_depth`` passes. Instead, consecutive trees are
pipelined: each pass adds a level to up to ``max_depth`` partial trees and completes the oldest.
A tree's upper splits are therefore chosen before the preceding few trees are final, while its
deepest splits and leaf values account for all of them. The training loss still never increases,
and 300 trees of depth 5 take 304 passes instead of 1,500.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, xxhash64

from panelcast.models.binning import compute_bin_edges
from panelcast.models.boosted_model import BoostedModel
from panelcast.models.training_set import TrainingSet
from panelcast.models.trees import MAX_BINS, MAX_DEPTH, NO_SPLIT
from panelcast.session import run_concurrently
from panelcast.sources.storage import Location

# Lower bound on the mean label, so that predictions stay positive when the mean is 0.
MIN_MEAN = 1e-9

_MIN_SPLIT_GAIN = 1e-6
_TREES_PER_CHECKPOINT = 50

# Pickle this module by value so executors can find splits without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. There is no row or feature sampling; ``seed`` breaks split ties.

    Each leaf takes a Newton step with the Hessian scaled by ``exp(max_step)``, clipped to
    ``max_step``: the usual safeguard for Poisson loss. Each side of a split needs a Hessian sum of
    at least ``min_curvature``. If ``overlap`` is False, each tree is finished before the next starts.
    """

    n_trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 5
    seed: int = 42
    max_bins: int = 256
    l2_penalty: float = 1.0
    min_curvature: float = 1.0
    max_step: float = 0.7
    overlap: bool = True

    def __post_init__(self) -> None:
        if not (1 <= self.max_depth <= MAX_DEPTH and 2 <= self.max_bins <= MAX_BINS):
            raise ValueError(
                f"max_depth must be 1 to {MAX_DEPTH} and max_bins 2 to {MAX_BINS}"
            )
        if not (0 < self.learning_rate <= 1 and self.l2_penalty > 0):
            raise ValueError("learning_rate must be in (0, 1] and l2_penalty above 0")


@dataclass(frozen=True)
class TrainingState:
    """Resumable training state: the completed trees and the splits of the partial trees."""

    model: BoostedModel
    growing: tuple[np.ndarray, ...] = ()
    resumed_from: int = 0

    @property
    def trees_fitted(self) -> int:
        """Number of trees completed in this run, excluding those restored from a checkpoint."""
        return len(self.model.trees) - self.resumed_from

    def store(self, folder: Location) -> None:
        state = {
            "model": self.model.to_json(),
            "growing": [s.tolist() for s in self.growing],
        }
        (folder / f"trees-{len(self.model.trees):08d}.json").write_json(state)

    @classmethod
    def latest(cls, folder: Location) -> TrainingState | None:
        """Load the latest checkpoint in ``folder``, or return None if there is none."""
        checkpoints = folder.children("trees-")
        if not checkpoints:
            return None
        state = checkpoints[-1].read_json()
        model = BoostedModel.from_json(state["model"])
        return cls(model, tuple(map(np.array, state["growing"])), len(model.trees))


def train(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    params: BoostingParams = BoostingParams(),
    checkpoint_dir: Location | None = None,
    stop_after: int | None = None,
) -> TrainingState:
    """Fit boosted trees to all rows of ``df``, which is read three times and should be a table scan.

    If ``checkpoint_dir`` is set, the state is checkpointed periodically and at ``stop_after`` trees.
    A later call with the same data and parameters resumes from there and produces an identical model.
    """
    summary = _summarize_training_data(df, feature_cols, label_col)
    state = None
    if checkpoint_dir is not None:
        run_key = repr(
            (tuple(feature_cols), label_col, params, summary.n_rows, summary.checksum)
        )
        checkpoint_dir = (
            checkpoint_dir / hashlib.sha256(run_key.encode()).hexdigest()[:16]
        )
        state = TrainingState.latest(checkpoint_dir)
    state = state or TrainingState(
        _init_model(df, feature_cols, summary, params.max_bins)
    )

    target_trees = (
        params.n_trees if stop_after is None else min(stop_after, params.n_trees)
    )
    training_set = TrainingSet(df, summary.n_rows, label_col, state.model)
    for state in _grow_trees(state, training_set, params, target_trees):
        n_trees = len(state.model.trees)
        if checkpoint_dir is not None and (
            n_trees % _TREES_PER_CHECKPOINT == 0 or n_trees == target_trees
        ):
            state.store(checkpoint_dir)
    return state


def train_grid(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    param_grid: Sequence[BoostingParams],
) -> list[BoostedModel]:
    """Fit one model per entry of ``param_grid`` concurrently, computing the bin edges only once."""
    if len({params.max_bins for params in param_grid}) != 1:
        raise ValueError("all entries of a grid must have the same max_bins")
    summary = _summarize_training_data(df, feature_cols, label_col)
    initial_state = TrainingState(
        _init_model(df, feature_cols, summary, param_grid[0].max_bins)
    )

    def fit(params: BoostingParams) -> BoostedModel:
        training_set = TrainingSet(df, summary.n_rows, label_col, initial_state.model)
        *_, final_state = initial_state, *_grow_trees(
            initial_state, training_set, params, params.n_trees
        )
        return final_state.model

    return run_concurrently(
        df.sparkSession, *(partial(fit, params) for params in param_grid)
    )


def _summarize_training_data(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Row:
    """Return the row count, mean label and checksum. Raise if ``df`` is empty or has invalid rows."""
    finite_checks = [
        F.abs(col(name).cast("double")) < math.inf
        for name in (*feature_cols, label_col)
    ]
    is_valid = col(label_col) >= 0
    for condition in finite_checks:
        is_valid &= condition
    summary = df.agg(
        count("*").alias("n_rows"),
        count_if(is_valid).alias("n_usable"),
        avg(label_col).alias("mean"),
        F.sum(xxhash64(*feature_cols, label_col).cast("decimal(20, 0)")).alias(
            "checksum"
        ),
    ).first()
    if summary.n_rows == 0 or summary.n_usable < summary.n_rows:
        raise ValueError(
            "boosting needs rows, all with finite inputs and a label of 0 or more"
        )
    return summary


def _init_model(
    df: DataFrame, feature_cols: Sequence[str], summary: Row, max_bins: int
) -> BoostedModel:
    mean = max(summary.mean, MIN_MEAN)
    return BoostedModel(
        tuple(feature_cols),
        compute_bin_edges(df, feature_cols, max_bins),
        mean,
        n_rows=summary.n_rows,
    )


def _grow_trees(
    state: TrainingState,
    training_set: TrainingSet,
    params: BoostingParams,
    target_trees: int,
) -> Iterator[TrainingState]:
    """Grow trees until ``target_trees`` are complete, yielding the state after each completed tree."""
    model, partial_trees = state.model, list(state.growing)
    with training_set:
        while len(model.trees) < target_trees:
            if len(model.trees) + len(partial_trees) < params.n_trees and (
                params.overlap or not partial_trees
            ):
                partial_trees.append(np.empty((0, len(NO_SPLIT)), int))
            levels = training_set.next_levels(
                model.trees, partial_trees, partial(_find_best_splits, params=params)
            )
            partial_trees = [
                np.vstack([upper_splits, splits])
                for upper_splits, (splits, _) in zip(partial_trees, levels)
            ]
            if len(partial_trees[0]) + 1 == 2**params.max_depth:
                tree = (
                    partial_trees.pop(0),
                    _compute_leaf_factors(levels[0][1], params),
                )
                model = replace(model, trees=(*model.trees, tree))
                yield replace(state, model=model, growing=tuple(partial_trees))


def _find_best_splits(
    histogram: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split for each leaf, and the observed and expected sums of the child leaves."""
    _, n_leaves, n_features, n_bins = histogram.shape
    feature_order = np.random.default_rng(params.seed).permutation(n_features)
    left = histogram[:, :, feature_order].cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left

    def score(sums: np.ndarray) -> np.ndarray:
        return (sums[0] - sums[1]) ** 2 / (
            _compute_hessian(sums, params) + params.l2_penalty
        )

    is_valid_split = (
        _compute_hessian(np.minimum(left, right), params) >= params.min_curvature
    )
    gains = np.where(
        is_valid_split, score(left) + score(right) - score(total), 0
    ).reshape(n_leaves, -1)
    should_split = gains.max(axis=1) > _MIN_SPLIT_GAIN
    feature_idx, split_bin = np.divmod(
        np.where(should_split, gains.argmax(axis=1), n_bins - 1), n_bins
    )

    left_sums, right_sums = (
        side[:, np.arange(n_leaves), feature_idx, split_bin] for side in (left, right)
    )
    splits = np.column_stack(
        [feature_order[feature_idx], split_bin, right_sums[1] > left_sums[1]]
    )
    splits[~should_split] = NO_SPLIT
    return splits, np.stack([left_sums, right_sums], axis=-1).reshape(2, -1)


def _compute_leaf_factors(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    step = (sums[0] - sums[1]) / (_compute_hessian(sums, params) + params.l2_penalty)
    return np.exp(
        params.learning_rate * np.clip(step, -params.max_step, params.max_step)
    )


def _compute_hessian(sums: np.ndarray, params: BoostingParams) -> np.ndarray:
    return sums[1] * math.exp(params.max_step)
