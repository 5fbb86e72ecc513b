"""Scoring and persistence for a fitted ensemble of Poisson trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf, sqrt, struct

from panelcast.models.shapley import ShapleyExplainer
from panelcast.models.trees import (
    Tree,
    deduplicate_splits,
    compute_ensemble_factors,
    build_leaf_masks,
    compute_staged_losses,
    iter_tree_factors,
)
from panelcast.sources.storage import Location
from panelcast.sources.tables import (
    resolve_current_version,
    new_staging_location,
    swap_in,
)

_MODEL_FILE = "model.json"
_NO_MODEL_FILE = "no-model.json"


@dataclass(frozen=True)
class BoostedModel:
    """Tree ensemble that predicts ``mean`` multiplied by one leaf factor from each tree.

    ``mean`` is the mean label of the ``n_rows`` training rows. Predictions are always positive.
    Missing feature values follow the branch that received the larger share of the training data.
    """

    inputs: tuple[str, ...]
    edges: list[list[float]]
    mean: float
    trees: tuple[Tree, ...] = ()
    n_rows: int | None = None

    @property
    def bins_per_input(self) -> list[int]:
        return [len(edges) + 1 for edges in self.edges]

    def prediction(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the expected count for each row, substituting any features in ``overrides``."""
        overrides = overrides or {}
        features = (
            overrides.get(name, col(name)).cast("double") for name in self.inputs
        )
        return self._overall_factor(*features) * self.mean

    def expected_at(self, features: Mapping[str, float]) -> float:
        """Return the expected count for a single set of feature values."""
        record = np.array([[features[name]] for name in self.inputs], float)
        ((_, factors),) = iter_tree_factors(record, *self._scoring_tables)
        return float(factors.prod() * self.mean)

    def effects(self, baseline: Mapping[str, float]) -> Column:
        """Return per-feature Shapley values of each row's log prediction, relative to ``baseline``."""
        tables = self._scoring_tables
        baseline_values = [baseline[name] for name in self.inputs]

        @pandas_udf("array<double>")
        def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            explainer = ShapleyExplainer(*tables, baseline_values)
            for batch in batches:
                yield pd.Series(list(explainer.effects(batch.to_numpy(float).T)))

        return explain(
            struct(*(col(name).cast("double").alias(name) for name in self.inputs))
        )

    def losses_by_size(self, df: DataFrame, label_col: str) -> DataFrame:
        """Compute mean Poisson ``deviance`` and ``rmse`` of the first ``n_trees`` trees, in one pass."""
        feature_cols = list(self.inputs)
        mean = self.mean
        tables = self._scoring_tables
        ensemble_sizes = np.arange(len(self.trees) + 1)

        def sum_losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            n_rows, loss_sums = 0, 0.0
            for batch in batches:
                features = batch[feature_cols].to_numpy(float).T
                labels = batch[label_col].to_numpy(float)
                n_rows += len(labels)
                loss_sums += compute_staged_losses(features, labels, mean, *tables)
            if n_rows:
                losses = {"deviance": loss_sums[0], "squared_error": loss_sums[1]}
                yield pd.DataFrame(
                    {"n_trees": ensemble_sizes, "n_rows": n_rows, **losses}
                )

        partial_sums_df = df.select(*feature_cols, label_col).mapInPandas(
            sum_losses,
            "n_trees int, n_rows bigint, deviance double, squared_error double",
        )
        return partial_sums_df.groupBy("n_trees").agg(
            (F.sum("deviance") / F.sum("n_rows")).alias("deviance"),
            sqrt(F.sum("squared_error") / F.sum("n_rows")).alias("rmse"),
        )

    def to_json(self) -> dict:
        """Serialize the model to a dict that round-trips through JSON without loss."""
        trees = [
            {"splits": s.tolist(), "factors": factors.tolist()}
            for s, factors in self.trees
        ]
        fields = {"edges": self.edges, "mean": self.mean, "n_rows": self.n_rows}
        return {"inputs": list(self.inputs), **fields, "trees": trees}

    @classmethod
    def from_json(cls, data: dict) -> BoostedModel:
        trees = tuple(
            (np.array(t["splits"]), np.array(t["factors"])) for t in data["trees"]
        )
        return cls(
            tuple(data["inputs"]),
            data["edges"],
            data["mean"],
            trees,
            data.get("n_rows"),
        )

    def save(
        self,
        spark: SparkSession,
        folder: str,
        extra_files: Mapping[str, object] | None = None,
    ) -> None:
        """Save the model and any JSON ``extra_files``, atomically replacing the previous version."""
        _publish_files(
            Location(spark, folder),
            {_MODEL_FILE: self.to_json(), **(extra_files or {})},
        )

    @staticmethod
    def withdraw(spark: SparkSession, folder: str, reason: str) -> None:
        """Publish a marker that training produced no model, so a stale one does not stay in use."""
        _publish_files(Location(spark, folder), {_NO_MODEL_FILE: {"reason": reason}})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModel | None:
        """Load the saved model, or return None if it was withdrawn. Runs no code from the file."""
        version_dir = resolve_current_version(Location(spark, folder))
        if (version_dir / _NO_MODEL_FILE).exists():
            return None
        return cls.from_json((version_dir / _MODEL_FILE).read_json())

    @cached_property
    def _scoring_tables(self) -> tuple:
        masks = build_leaf_masks(self.trees, len(self.inputs), max(self.bins_per_input))
        return self.edges, masks, np.array([factors for _, factors in self.trees])

    @cached_property
    def _overall_factor(self) -> Callable[..., Column]:
        """Pandas UDF that scores Arrow batches, as thousands of branches exceed codegen limits."""
        factors = np.array([factors for _, factors in self.trees])
        tables = (self.edges, *deduplicate_splits(self.trees), factors)

        @pandas_udf("double")
        def overall_factor(*columns: pd.Series) -> pd.Series:
            return pd.Series(
                compute_ensemble_factors(np.array(columns, float), *tables)
            )

        return overall_factor


def _publish_files(folder: Location, files: Mapping[str, object]) -> None:
    staging_dir = new_staging_location(folder)
    for name, content in files.items():
        (staging_dir / name).write_json(content)
    swap_in(staging_dir, folder)
