"""Count tokens per document without shuffling or returning token ids."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, zeroifnull

from panelcast.llm.tokenizing import Vocabulary


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the full ``text``, excluding BOS and EOS; 0 for null.

    Texts are encoded in batches of similar byte size, with long texts spanning several batches.
    Only the counts are sent back to the JVM.
    """

    @arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary.encoder().count(texts))

    return count(text.cast("string"))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, limit: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    Reads only ``doc_id`` and ``text``, and does not shuffle. Null text is treated as empty. Rows
    are counted independently, even if their id is null or duplicated. Empty input returns no rows.
    """
    text = col("text").cast("string")
    counts = docs.select(
        "doc_id",
        zeroifnull(octet_length(text)).cast("bigint").alias("n_bytes"),
        token_count(text, vocabulary).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
