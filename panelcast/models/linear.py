"""Least-squares regression from centered moments.

The means and scatter matrix of the features and label are sufficient statistics for both a
least-squares fit and the error of any linear model. Moments of two groups of rows merge without
catastrophic cancellation (Chan, Golub and LeVeque, 1979), so a large feature offset loses no precision.

A single grouped aggregation therefore covers every fold, month or feature subset, whereas refitting
would rescan the table each time. Each fit then solves a linear system with one equation per feature.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panelcast.sources.tables import create_local_dataframe

_EPSILON = np.finfo(float).eps

# Pickle this module by value so executors can compute moments without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one weight per unscaled feature column."""

    intercept: float
    weights: Mapping[str, float]

    def prediction(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Return the linear predictor for each row, substituting any features in ``overrides``."""
        overrides = overrides or {}
        terms = (overrides.get(name, col(name)) * w for name, w in self.weights.items())
        return sum(terms, lit(self.intercept))


def build_weights_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return the model's intercept and weights as a DataFrame, which is empty if ``model`` is None."""
    terms = [("intercept", model.intercept), *model.weights.items()] if model else []
    return create_local_dataframe(spark, terms, "term string, weight double")


@dataclass(frozen=True)
class Moments:
    """The ``means`` and centered ``scatter`` matrix of ``columns`` over a set of rows.

    ``lowest`` and ``highest`` hold each column's min and max. Unlike floating-point sums, they
    detect constant columns exactly.
    """

    columns: tuple[str, ...]
    n_rows: int
    means: np.ndarray
    scatter: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Moments:
        n = len(columns)
        infinities = np.full(len(columns), math.inf)
        return cls(
            tuple(columns), 0, np.zeros(n), np.zeros((n, n)), infinities, -infinities
        )

    def __add__(self, other: Moments) -> Moments:
        if not (self.n_rows and other.n_rows):
            return self if self.n_rows else other
        n_rows = self.n_rows + other.n_rows
        with np.errstate(invalid="ignore"):
            delta = other.means - self.means
            weight = other.n_rows / n_rows
            means = self.means + weight * delta
            scatter = (
                self.scatter
                + other.scatter
                + self.n_rows * weight * np.outer(delta, delta)
            )
        min_max = np.minimum(self.lowest, other.lowest), np.maximum(
            self.highest, other.highest
        )
        return Moments(self.columns, n_rows, means, scatter, *min_max)

    def mean(self, column: str) -> float | None:
        """Return the column's mean, or None if there are no rows."""
        return float(self.means[self._index(column)]) if self.n_rows else None

    def fit(self, feature_cols: Sequence[str], label_col: str) -> LinearModel | None:
        """Fit ordinary least squares with an intercept, or return None if there are no rows.

        With no features, the model predicts the mean label. Features that are collinear to machine
        precision share their weight. Infinite or NaN values raise ValueError.
        """
        if not self.n_rows:
            return None
        self._require_finite([*feature_cols, label_col])
        correlation, scales = self._standardised([*feature_cols, label_col])
        scaled_weights = np.linalg.lstsq(correlation[:-1, :-1], correlation[:-1, -1])[0]
        weights = dict(
            zip(feature_cols, (scaled_weights * scales[-1] / scales[:-1]).tolist())
        )
        mean_contribution = sum(
            weight * self.mean(name) for name, weight in weights.items()
        )
        return LinearModel(self.mean(label_col) - mean_contribution, weights)

    def rmse(self, model: LinearModel | None, label_col: str) -> float | None:
        """Return the model's RMSE on these rows, or None if there is no model or no rows."""
        if model is None or not self.n_rows:
            return None
        indices = [self._index(name) for name in (*model.weights, label_col)]
        weights = np.array([*model.weights.values(), -1.0])
        bias = model.intercept + weights @ self.means[indices]
        variance = (
            weights @ self.scatter[np.ix_(indices, indices)] @ weights / self.n_rows
        )
        return math.sqrt(max(variance, 0.0) + bias**2)

    def inverse_scatter(self, feature_cols: Sequence[str]) -> np.ndarray:
        """Return the inverse scatter matrix of ``feature_cols``, which must be ``independent``."""
        correlation, scales = self._standardised(feature_cols)
        return np.linalg.inv(correlation) / np.outer(scales, scales)

    def correlation(self, a: str, b: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant or non-finite."""
        if self.n_rows < 2 or self._not_finite([a, b]):
            return None
        correlation, _ = self._standardised([a, b])
        return (
            float(correlation[0, 1].clip(-1, 1))
            if correlation.diagonal().all()
            else None
        )

    def independent(self, feature_cols: Sequence[str]) -> list[str]:
        """Return the features that are neither constant nor numerically collinear with earlier ones."""
        self._require_finite(feature_cols)
        tolerance = len(feature_cols) * math.sqrt(self.n_rows) * _EPSILON
        independent_cols: list[str] = []
        for name in feature_cols:
            correlation, _ = self._standardised([*independent_cols, name])
            if np.linalg.matrix_rank(correlation, tol=tolerance) > len(
                independent_cols
            ):
                independent_cols.append(name)
        return independent_cols

    def _index(self, column: str) -> int:
        return self.columns.index(column)

    def _not_finite(self, columns: Sequence[str]) -> list[str]:
        sums_of_squares = self.scatter.diagonal()
        return [
            name
            for name in columns
            if not math.isfinite(sums_of_squares[self._index(name)])
        ]

    def _require_finite(self, columns: Sequence[str]) -> None:
        if non_finite_cols := self._not_finite(columns):
            raise ValueError(
                f"cannot fit on values that are not finite: {', '.join(non_finite_cols)}"
            )

    def _standardised(self, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the correlation matrix (zero for constant columns) and the column scale factors."""
        indices = [self._index(column) for column in columns]
        scatter = self.scatter[np.ix_(indices, indices)]
        has_variance = (self.lowest[indices] < self.highest[indices]) & (
            scatter.diagonal() > 0
        )
        scales = np.sqrt(np.where(has_variance, scatter.diagonal(), 1.0))
        return scatter * np.outer(has_variance / scales, has_variance / scales), scales


def compute_moments_by_group(
    df: DataFrame, group_col: Column | str, columns: Sequence[str]
) -> dict[Any, Moments]:
    """Compute the moments of ``columns``, which must have no nulls, for each value of ``group_col``.

    One small matrix per group is collected to the driver, so use a low-cardinality key such as a
    split, season or month, never an id. Looking up a missing group returns empty moments.

    Aggregating one covariance per column pair is too wide for Spark codegen, so each task computes
    partial moments by matrix multiplication on Arrow batches, and these are then merged by group.
    """
    columns = tuple(columns)
    values = (
        col(f"`{name}`").cast("double").alias(f"x{i}") for i, name in enumerate(columns)
    )
    keyed_df = df.select(
        (col(group_col) if isinstance(group_col, str) else group_col).alias("key"),
        *values,
    )
    schema = (
        StructType().add("key", keyed_df.schema["key"].dataType).add("tally", "binary")
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, accumulators = {}, {}
        for batch in filter(len, batches):
            matrix = np.array(
                [x.to_numpy(zero_copy_only=False) for x in batch.columns[1:]]
            )
            for row_indices in _group_indices(batch["key"]):
                key = batch["key"].take(row_indices[:1])
                key_repr = repr(key[0].as_py())
                acc = _MomentsAccumulator.of(columns, matrix.take(row_indices, axis=1))
                keys[key_repr], accumulators[key_repr] = key, (
                    accumulators[key_repr] + acc if key_repr in accumulators else acc
                )
        for key_repr, key in keys.items():
            yield pa.record_batch(
                {"key": key, "tally": [accumulators[key_repr].to_bytes()]}
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        accumulators = (
            _MomentsAccumulator.from_bytes(columns, payload)
            for payload in sorted(partials["tally"].to_pylist())
        )
        return pa.table(
            {
                "key": partials["key"][:1],
                "tally": [reduce(add, accumulators).to_bytes()],
            }
        )

    merged_df = (
        keyed_df.mapInArrow(aggregate_partition, schema)
        .groupBy("key")
        .applyInArrow(merge_partials, schema)
    )
    moments = {
        key: _MomentsAccumulator.from_bytes(columns, payload).around(0)
        for key, payload in merged_df.collect()
    }
    return defaultdict(lambda: Moments.empty(columns), moments)


@dataclass(frozen=True)
class _MomentsAccumulator:
    """Moments with means stored relative to a nearby ``origin``, to preserve precision when merging."""

    origin: np.ndarray
    moments: Moments

    @classmethod
    def of(cls, columns: tuple[str, ...], values: np.ndarray) -> _MomentsAccumulator:
        """Build an accumulator from ``values`` of shape (n_columns, n_rows)."""
        with np.errstate(invalid="ignore", over="ignore"):
            origin = np.rint(values.mean(axis=1))
            centered = values - origin[:, None]
            means = centered.mean(axis=1)
            centered -= means[:, None]
            scatter = np.einsum("ik,jk->ij", centered, centered)
        min_max = np.fmin.reduce(values, axis=1), values.max(axis=1)
        return cls(origin, Moments(columns, values.shape[1], means, scatter, *min_max))

    def __add__(self, other: _MomentsAccumulator) -> _MomentsAccumulator:
        return replace(self, moments=self.moments + other.around(self.origin))

    def around(self, origin: np.ndarray | float) -> Moments:
        with np.errstate(invalid="ignore"):
            return replace(
                self.moments, means=(self.origin - origin) + self.moments.means
            )

    def to_bytes(self) -> bytes:
        m = self.moments
        matrix = np.vstack([self.origin, m.means, m.lowest, m.highest, m.scatter])
        return np.append(matrix, m.n_rows).tobytes()

    @classmethod
    def from_bytes(
        cls, columns: tuple[str, ...], payload: bytes
    ) -> _MomentsAccumulator:
        values = np.frombuffer(payload).copy()
        origin, means, mins, maxs, *scatter = values[:-1].reshape(-1, len(columns))
        n_rows = int(values[-1])
        return cls(
            origin, Moments(columns, n_rows, means, np.array(scatter), mins, maxs)
        )


def _group_indices(keys: pa.Array) -> list[np.ndarray]:
    """Return the row indices for each distinct key, including null. Struct keys are supported."""

    def flatten_fields(values: pa.Array) -> list[pa.Array]:
        if not pa.types.is_struct(values.type):
            return [values]
        return [
            values.is_null(),
            *(leaf for field in values.flatten() for leaf in flatten_fields(field)),
        ]

    key_columns = {f"key{i}": field for i, field in enumerate(flatten_fields(keys))}
    grouped = pa.table({**key_columns, "at": np.arange(len(keys))}).group_by(
        list(key_columns), use_threads=False
    )
    return [
        indices.values.to_numpy()
        for indices in grouped.aggregate([("at", "list")])["at_list"]
    ]
