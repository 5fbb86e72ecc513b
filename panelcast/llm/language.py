"""Language identification with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from panelcast.llm.byte_network import (
    WINDOW_BYTES,
    WINDOWS_PER_BATCH,
    ByteNetwork,
    iter_windows,
    sample_windows,
    train_network,
)
from panelcast.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    spans,
)
from panelcast.llm.sampling import balanced_sample
from panelcast.llm.shingles import splitmix64
from panelcast.llm.shipping import ship_library
from panelcast.sources.storage import Workspace
from panelcast.sources.tables import create_local_dataframe

UNDETERMINED = "und"

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its class labels, ``languages``."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_rows: int = 16_000,
        steps: int = 800,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

        Up to ``sample_rows`` distinct texts are sampled, stratified equally by language. Quota that
        a small language cannot fill is redistributed to the others. Each language contributes about
        the same number of training windows, and every sampled text contributes at least one, taken
        from anywhere in the text. The result is independent of the input partitioning. If there are
        no valid rows, the returned identifier has no languages.
        """
        ship_library(labelled_docs.sparkSession)
        docs = labelled_docs.select(
            col("lang").cast("string"), col("text").cast("string")
        )
        docs = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
        docs = docs.withColumn("key", xxhash64("text", lit(seed)))
        with Workspace(labelled_docs.sparkSession, "languages") as work:
            keys = work.save(docs.select("lang", "key").distinct(), "keys")
            sampled_keys = balanced_sample(keys, "lang", "key", sample_rows)
        if not sampled_keys:
            return cls()
        languages = sorted(sampled_keys)
        windows, labels = _sample_training_windows(
            docs, [(lang, sampled_keys[lang]) for lang in languages], steps
        )
        return cls(
            tuple(languages),
            train_network(windows, labels, len(languages), steps, seed),
        )

    def prediction(self, text: Column) -> Column:
        """Return a struct of the most likely language (``lang_pred``) and its probability (``score``).

        Probabilities are averaged over windows covering the whole text. Ties are broken by language
        name. The prediction is ``und`` with score 0 if the text is null or has no letters, or if
        the identifier has no languages.
        """

        @arrow_udf("lang_pred string, score double")
        def identify_udf(texts: pa.Array) -> pa.Array:
            return self.identify(texts)

        return identify_udf(text.cast("string"))

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language and score for a batch of texts."""
        class_scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network is not None:
            for windows, text_indices, weights in iter_windows(*flatten_bytes(texts)):
                np.add.at(
                    class_scores[:, 1:],
                    text_indices,
                    self.network.probabilities(windows) * weights[:, None],
                )
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        class_scores *= has_letter.to_numpy(zero_copy_only=False)[:, None]
        lang_pred = pa.array([UNDETERMINED, *self.languages]).take(
            class_scores.argmax(axis=1)
        )
        score = class_scores.max(axis=1) / np.maximum(
            class_scores.sum(axis=1), np.finfo(float).tiny
        )
        return pa.StructArray.from_arrays(
            [lang_pred, pa.array(score)], ["lang_pred", "score"]
        )

    def label(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``.

        Predictions depend only on ``text`` and need no shuffle. Null and duplicate ids are passed
        through, other columns are ignored, and empty input produces empty output.
        """
        predictions = docs.select(
            "doc_id", self.prediction(col("text")).alias("prediction")
        )
        return predictions.select("doc_id", "prediction.*")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose text contains a letter and has a language score of at least ``min_score``.

        All columns are preserved. If the identifier has no languages, only the letter check applies.
        """
        text = col("text").cast("string")
        docs_with_letters = docs.filter(text.rlike(_LETTER))
        if not self.languages:
            return docs_with_letters
        return docs_with_letters.filter(self.prediction(text).score >= min_score)


def _sample_training_windows(
    docs: DataFrame, sampled_keys: list[tuple[str, list[int]]], steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return windows and labels for ``steps`` training steps from the texts in ``sampled_keys``."""

    @arrow_udf("binary")
    def sample_windows_udf(
        texts: pa.Array, keys: pa.Array, counts: pa.Array
    ) -> pa.Array:
        n_windows = counts.to_numpy()
        random_values = splitmix64(
            spans(keys.to_numpy(), n_windows).view(np.uint64)
        ).view(np.int64)
        windows = sample_windows(
            *flatten_bytes(texts),
            np.repeat(np.arange(len(texts)), n_windows),
            random_values,
        )
        return to_binary_array(
            windows.ravel(), WINDOW_BYTES * lengths_to_offsets(n_windows)
        ).cast(pa.binary())

    windows_per_language = -(-steps * WINDOWS_PER_BATCH // len(sampled_keys))
    quota_rows = [
        (
            language,
            key,
            label,
            max(1, len(range(index, windows_per_language, len(keys)))),
        )
        for label, (language, keys) in enumerate(sampled_keys)
        for index, key in enumerate(keys)
    ]
    quotas = create_local_dataframe(
        docs.sparkSession, quota_rows, "lang string, key long, label int, n long"
    )
    sample_df = docs.join(broadcast(quotas), ["lang", "key"])
    sample_df = sample_df.select(
        "label", "key", "n", sample_windows_udf("text", "key", "n").alias("codes")
    ).distinct()
    sample_table = sample_df.toArrow().sort_by(
        [("label", "ascending"), ("key", "ascending")]
    )
    windows = flatten_bytes(sample_table["codes"].combine_chunks())[0].reshape(
        -1, WINDOW_BYTES
    )
    return windows, np.repeat(
        sample_table["label"].to_numpy(), sample_table["n"].to_numpy()
    )
