"""Test random indexing and the network against reference implementations and held-out data."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from panelcast.llm import queries
from panelcast.llm.dense_network import Layers, fit_temperature, sigmoid
from panelcast.llm.quality import QualityClassifier
from panelcast.llm.random_indexing import (
    RandomIndexingConfig,
    compute_context_sums,
    index_vectors,
    pool_word_vectors,
)
from panelcast.llm.sampling import sample_smallest_hashes
from panelcast.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, random_text

SMALL_INDEXING = RandomIndexingConfig(slots=2500, dimensions=16)
LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_hash_slots(text: str | None) -> list[int]:
    words = re.findall(
        rb"[A-Za-z\x80-\xff]+|[0-9]+|[!-/:-@\[-`{-\x7f]+", (text or "").encode()
    )
    return [xxhash.xxh3_64_intdigest(word) % SMALL_INDEXING.slots for word in words]


def make_spam_text(seed: int) -> str:
    """Generate synthetic spam: symbol-separated words or a single repeated word."""
    words = random_text(60, seed).split()
    return " $$$ ".join(words) if seed % 2 else " ".join(words[:1] * 60)


@pytest.fixture(scope="module")
def corpus(spark):
    good_rows = [(n, random_text(60, n)) for n in range(60)]
    spam_rows = [(n, make_spam_text(n)) for n in range(60, 100)]
    labels = [(n, int(n < 60)) for n in range(100)]
    invalid_labels = [(0, 1), (1, None), (2, 7), (None, 0), (999, 0)]
    docs = documents(
        spark,
        [
            *good_rows,
            *spam_rows,
            *good_rows[:2],
            (3, "another text under a repeated id"),
        ],
    )
    return docs, create_local_dataframe(spark, labels + invalid_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def classifier(corpus):
    return QualityClassifier.fit(*corpus, indexing=SMALL_INDEXING, steps=300)


def test_context_sums_match_reference(spark):
    rows = make_edge_case_rows(long_words=2000)
    expected = np.zeros((SMALL_INDEXING.slots, SMALL_INDEXING.dimensions + 1), np.int64)
    for slots in (reference_hash_slots(text) for _, text in rows):
        for position, slot in enumerate(slots):
            expected[slot, -1] += 1
            for offset, entries in zip(
                SMALL_INDEXING.offsets, index_vectors(SMALL_INDEXING)
            ):
                if 0 <= position + offset < len(slots):
                    for entry_index, dimension in enumerate(
                        entries[:, slots[position + offset]]
                    ):
                        expected[slot, dimension] += (-1) ** entry_index
    assert np.array_equal(
        compute_context_sums(documents(spark, rows).repartition(5), SMALL_INDEXING),
        expected,
    )


def test_pooling_matches_reference_on_full_texts():
    texts = [text for _, text in make_edge_case_rows()]
    vectors = (
        np.random.default_rng(0)
        .normal(size=(SMALL_INDEXING.slots, 4))
        .astype(np.float32)
    )
    for text, pooled in zip(
        texts, pool_word_vectors(pa.array(texts), vectors), strict=True
    ):
        word_vectors = vectors[reference_hash_slots(text)].astype(float)
        n = max(len(word_vectors), 1)
        mean = word_vectors.sum(axis=0) / n
        cosines = [
            sum(a @ b for a, b in zip(word_vectors, word_vectors[distance:])) / n
            for distance in (1, 2)
        ]
        expected = [
            *mean,
            *cosines,
            np.linalg.norm(mean),
            np.log(1 + len(word_vectors)),
        ]
        assert pooled == pytest.approx(expected, abs=1e-4)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = Layers(*(rng.normal(size=shape) for shape in ((5, 3), 3, 3, 1)))
    inputs = rng.normal(size=(7, 5))
    labels = rng.random(7)

    def loss(name: str, perturbation: np.ndarray) -> float:
        logits = layers._replace(**{name: getattr(layers, name) + perturbation}).logits(
            inputs
        )
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for name, gradient in layers.gradient(inputs, labels)._asdict().items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (loss(name, perturbation) - loss(name, -perturbation)) / 2
        assert central_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels.astype(float)) == pytest.approx(
        3, rel=0.05
    )


@pytest.mark.parametrize("limit", [1, 40, 5000])
def test_sample_returns_exactly_the_smallest_hashes(spark, limit):
    hashes_df = spark.range(1000).select(F.abs(xxhash64("id")).alias("draw"))
    assert_same_rows(
        sample_smallest_hashes(hashes_df, "draw", limit),
        sorted(hashes_df.collect())[:limit],
    )


def test_classifies_unseen_documents_using_full_text(spark, classifier):
    mostly_spam = (
        random_text(60, 300)
        + " "
        + " ".join(make_spam_text(301 + 2 * n) for n in range(9))
    )
    rows = [
        (1, random_text(60, 200)),
        (2, make_spam_text(201)),
        (3, make_spam_text(202)),
        (4, mostly_spam),
    ]
    predicted = classifier.score(documents(spark, rows)).select("doc_id", "predicted")
    assert_same_rows(predicted, [(1, 1), (2, 0), (3, 0), (4, 0)])


def test_model_is_independent_of_partitioning(corpus, classifier):
    docs, labels = (df.repartition(5) for df in corpus)
    refitted = QualityClassifier.fit(docs, labels, indexing=SMALL_INDEXING, steps=300)
    assert all(map(np.array_equal, refitted.network.layers, classifier.network.layers))
    assert refitted.network.temperature == classifier.network.temperature != 1


def test_scores_and_filters_edge_case_rows(spark, classifier):
    docs = documents(spark, make_edge_case_rows())
    scored = classifier.score(docs).collect()
    assert_same_rows(
        [(row.doc_id,) for row in scored],
        [(doc_id,) for doc_id, _ in make_edge_case_rows()],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert [scores[2], scores[3], scores[6]] == pytest.approx(
        [scores[1], scores[1], scores[5]]
    )

    filtered_df = classifier.keep_good(docs)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.predicted for row in scored
    )


@pytest.mark.parametrize(
    ("marks", "predicted"), [([], 1), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_fits_with_no_labels_or_single_class(spark, marks, predicted):
    docs = documents(spark, [(1, "abc"), (2, None)])
    labels = create_local_dataframe(spark, marks, LABEL_SCHEMA)
    fitted = QualityClassifier.fit(docs, labels, indexing=SMALL_INDEXING, steps=99)
    row = fitted.score(docs).filter("doc_id = 1").first()
    assert row.predicted == predicted and (row.score == 0.5) == (not marks)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    labels = create_local_dataframe(spark, [(1, 1)], LABEL_SCHEMA)
    assert QualityClassifier.fit(empty_df, labels).score(empty_df).isEmpty()


def test_accuracy_on_held_out_documents(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    rows = (
        queries.quality_scores(spark, medium_data)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert len(rows) == spark.read.parquet(f"{medium_data}/documents.parquet").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.quality is not None]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in held_out_rows
                    if row.quality == quality
                ]
            )
            > 0.9
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.02
