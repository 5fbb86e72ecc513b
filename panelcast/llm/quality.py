"""Text quality scoring with a calibrated network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, min_by, xxhash64

from panelcast.llm.dense_network import DenseNetwork
from panelcast.llm.ragged import to_binary_array, flatten_bytes
from panelcast.llm.random_indexing import (
    RandomIndexingConfig,
    learn_word_vectors,
    pool_word_vectors,
)
from panelcast.llm.sampling import sample_smallest_hashes
from panelcast.sources.storage import Workspace

# Every Nth sampled document is held out from training to calibrate the temperature.
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class QualityClassifier:
    """Broadcast word ``vectors`` and the ``network`` that scores them; both None if untrained."""

    vectors: Broadcast | None = None
    network: DenseNetwork | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 50_000,
        indexing: RandomIndexingConfig = RandomIndexingConfig(),
        n_units: int = 32,
        steps: int = 3000,
    ) -> QualityClassifier:
        """Learn word vectors from all ``docs`` and train the network on ``labels``.

        ``labels`` has ``doc_id`` and ``quality``. Labels with no matching document, or with a
        quality other than 0 or 1, are skipped, and multiple labels for one id are averaged. If
        documents share an id, the one with the smallest text hash is used. The network is fitted
        on the full texts of up to ``sample_rows`` labelled documents.
        """
        with Workspace(docs.sparkSession, "quality") as work:
            sampled_ids = work.save(
                _sample_labelled_ids(docs, labels, sample_rows, indexing.seed, work),
                "sample",
            )
            if sampled_ids.isEmpty():
                return cls()
            vectors = docs.sparkSession.sparkContext.broadcast(
                learn_word_vectors(docs, indexing)
            )
            features, targets = _collect_training_examples(docs, sampled_ids, vectors)
        is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_INTERVAL == 0
        train_data = features[~is_holdout], targets[~is_holdout]
        network = DenseNetwork.train(*train_data, n_units, steps, indexing.seed)
        return cls(
            vectors, network.calibrated(features[is_holdout], targets[is_holdout])
        )

    def probability(self, text: Column) -> Column:
        """Return the probability that the full ``text`` is of good quality, or 0.5 if untrained.

        Null and empty texts are both scored as having no words.
        """
        if self.network is None:
            return lit(0.5)

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(pool_word_vectors(texts, self.vectors.value))
            )

        return predict_proba(text.cast("string"))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` for each row of ``docs``.

        ``predicted`` is 1 if the score is at least ``threshold``, else 0. Scoring depends only on
        ``text`` and requires no shuffle. Null and duplicate ids are passed through, other columns
        are ignored, and empty input yields empty output.
        """
        scored = docs.select("doc_id", self.probability(col("text")).alias("score"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all their columns."""
        return docs.filter(self.probability(col("text")) >= threshold)


def _sample_labelled_ids(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int, work: Workspace
) -> DataFrame:
    """Sample at most ``limit`` labelled ids, reducing both join sides to one row per id first."""
    quality = col("quality").try_cast("double")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
    )
    matched = mean_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    hashed = work.save(
        matched.withColumn("draw", xxhash64("doc_id", lit(seed))), "labelled"
    )
    return sample_smallest_hashes(hashed, "draw", limit)


def _collect_training_examples(
    docs: DataFrame, sampled_ids: DataFrame, vectors: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the pooled vectors and labels for ``sampled_ids``. Texts stay on the executors."""

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        pooled = pool_word_vectors(texts, vectors.value)
        return to_binary_array(
            pooled.ravel(), pooled.shape[1] * np.arange(len(pooled) + 1)
        ).cast(pa.binary())

    texts = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_ids), "doc_id"
    )
    featurized = texts.select(
        "draw",
        "label",
        xxhash64("text").alias("hash"),
        extract_features("text").alias("features"),
    )
    deduplicated = featurized.groupBy("draw", "label").agg(
        min_by("features", "hash").alias("features")
    )
    sample = deduplicated.toArrow().sort_by("draw")
    features = flatten_bytes(sample["features"].combine_chunks())[0].view(np.float32)
    return features.reshape(len(sample), -1), sample["label"].to_numpy()
