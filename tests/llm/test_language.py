"""Test the byte network's gradient, input windows and accuracy on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import language, queries
from panelcast.llm.byte_network import WINDOW_BYTES, ByteNetwork, iter_windows
from panelcast.llm.language import LanguageIdentifier
from panelcast.llm.ragged import flatten_bytes
from panelcast.llm.sampling import balanced_sample
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, random_text

# Two synthetic languages and their alphabets.
ALPHABETS = {"early": "abcdeé", "late": "uvwxyß"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, random_text(40, seed, letters=letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    return documents(
        spark, [*rows, (50, None, "none"), (51, "123", "digits"), (52, "abc", None)]
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled, steps=60)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(*(w.astype(float) for w in ByteNetwork.untrained(3, rng)))
    windows = rng.integers(0, 256, (6, WINDOW_BYTES), np.uint8)
    labels = rng.integers(0, 3, 6)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(6), labels]).mean()

    for name, grad in network.gradient(windows, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=grad.shape)
        delta *= network.filters != 0 if name == "filters" else 1
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert central_diff == pytest.approx((grad * delta).sum(), rel=1e-4)


def test_forward_pass_matches_naive_convolution():
    rng = np.random.default_rng(1)
    network = ByteNetwork.untrained(3, rng)
    window = rng.integers(0, 256, WINDOW_BYTES, np.uint8)
    pooled = []
    for kernel, bias in zip(network.filters.T.reshape(-1, 4, 8), network.filter_bias):
        responses = [
            sum(
                network.embedding[byte] @ weights
                for byte, weights in zip(window[start:], kernel)
            )
            for start in range(WINDOW_BYTES - 3)
        ]
        pooled.append(max(max(responses) + bias, 0))
    exp_logits = np.exp(np.array(pooled) @ network.classes + network.class_bias)
    assert network.probabilities(window[None])[0] == pytest.approx(
        exp_logits / exp_logits.sum(), rel=1e-4
    )


def test_tie_resolves_to_first_language():
    network = ByteNetwork.untrained(2, np.random.default_rng(0))
    uniform_model = LanguageIdentifier(
        ("a", "b"), network._replace(classes=0 * network.classes)
    )
    assert uniform_model.identify(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]


@pytest.mark.parametrize(("limit", "sizes"), [(1000, [5, 45, 950]), (75, [5, 35, 35])])
def test_balanced_sample_keeps_smallest_keys_per_class_up_to_limit(spark, limit, sizes):
    lang_expr = "if(id < 5, 'a', if(id < 50, 'b', 'c')) AS lang"
    df = spark.range(1000).selectExpr(lang_expr, "xxhash64(id) AS key")
    keys = df.toPandas().groupby("lang").key.apply(sorted)
    expected = {lang: keys[lang][:size] for lang, size in zip("abc", sizes)}
    assert balanced_sample(df, "lang", "key", limit) == expected


def test_training_data_covers_every_text_and_all_parts_of_long_text(spark, monkeypatch):
    training_inputs = []
    monkeypatch.setattr(
        language,
        "train_network",
        lambda windows, *_: training_inputs.append(windows.tobytes()),
    )
    rows = [(n, f"text {n}.", "short") for n in range(50)]
    long_text = "".join(letter * 1000 for letter in "ABCDEFGHIJ")
    LanguageIdentifier.fit(documents(spark, [*rows, (99, long_text, "long")]), steps=10)
    assert all(
        part.encode() in training_inputs[0]
        for part in (*(row[1] for row in rows), *"ABCDEFGHIJ")
    )


@pytest.mark.parametrize("length", [1, 123, 124, 125, 248, 1000])
def test_windows_cover_every_byte_ngram_without_crossing_text_boundaries(length):
    text = random_text(300, length)[:length]
    texts = pa.array(["#" * 5, None, text, "", "#" * 5])
    byte_windows, text_index, new_bytes = map(
        np.concatenate, zip(*iter_windows(*flatten_bytes(texts), at_once=3))
    )
    windows = [window.tobytes().decode() for window in byte_windows[text_index == 2]]
    assert new_bytes[text_index == 2].sum() == length and "#" not in "".join(windows)
    assert all(
        any(text[i : i + 4] in window for window in windows) for i in range(length)
    )


def test_accuracy_on_held_out_documents(spark, medium_data):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    predictions_df = queries.language_predictions(spark, medium_data)
    rows = predictions_df.join(docs_df.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_prediction_uses_full_text(identifier):
    text = random_text(2000, 98, letters=ALPHABETS["early"]) + random_text(
        6000, 99, letters=ALPHABETS["late"]
    )
    (prediction,) = identifier.identify(pa.array([text])).to_pylist()
    assert prediction == {"lang_pred": "late", "score": pytest.approx(0.75, abs=0.03)}


def test_model_is_independent_of_partitioning(labelled, identifier):
    refitted = LanguageIdentifier.fit(labelled.repartition(5), steps=60)
    assert refitted.languages == identifier.languages == ("early", "late")
    assert all(map(np.array_equal, refitted.network, identifier.network))


def test_edge_case_rows(spark, identifier):
    rows = [*make_edge_case_rows(), (9, "1 + 2 = 3 😀")]
    docs_df = documents(spark, rows)
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    predictions = identifier.label(docs_df).collect()
    assert_same_rows(
        [(row.doc_id, row.lang_pred in ALPHABETS) for row in predictions], letter_flags
    )
    assert all((row.lang_pred == "und") == (row.score == 0) for row in predictions)

    filtered_df = identifier.keep_identified(docs_df, min_score=0)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, has_letters in letter_flags if has_letters],
    )


def test_mixed_language_text_below_min_score_is_filtered_out(spark, identifier):
    early_text, late_text = (
        random_text(500, 77, letters=letters) for letters in ALPHABETS.values()
    )
    docs_df = documents(spark, [(1, early_text), (2, f"{early_text} {late_text}")])
    assert_same_rows(
        identifier.keep_identified(docs_df, min_score=0.7).select("doc_id"), [(1,)]
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "abc"), (2, "123")])
    untrained_model = LanguageIdentifier.fit(docs_df)
    assert_same_rows(untrained_model.label(docs_df), [(1, "und", 0.0), (2, "und", 0.0)])
    assert_same_rows(untrained_model.keep_identified(docs_df).select("doc_id"), [(1,)])


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert LanguageIdentifier.fit(empty_df).label(empty_df).isEmpty()
