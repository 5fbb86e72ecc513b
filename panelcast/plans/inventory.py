"""Profile raw feed responses to detect schema drift and fields that ingestion ignores."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    to_date,
    unix_date,
)

from panelcast.functions.json_members import count_members
from panelcast.operators.layout import union_by_name, ensure_parallelism
from panelcast.sources.feeds import HTTP_OK, Feed

_PATH_COUNTS_SCHEMA = (
    "feed string, day int, path string, json_type string, n_values bigint"
)
_CHARACTERS_PER_BATCH = 1 << 20


def profile_json_paths(responses: Iterable[tuple[Feed, DataFrame]]) -> DataFrame:
    """Return one row per feed, ``path`` and ``json_type`` in successful JSON object responses.

    A path such as ``$.gameLog[].shots`` covers all elements of an array. If an object has duplicate
    keys, the last one is used. A number is an ``integer`` if it is written without a fraction or
    exponent. Each row reports ``n_values`` occurrences across ``n_docs`` responses, fetched between
    ``first_seen`` and ``last_seen``.

    The schema is not known in advance, so tasks traverse each response and Spark sums the counts.
    """

    def count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, buffered_chars = [], 0
        for batch in batches:
            for feed, day, body in batch.itertuples(index=False):
                for (path, json_type), n_values in count_members(body).items():
                    rows.append((feed, day, path, json_type, n_values))
                    buffered_chars += len(path)
                    if buffered_chars > _CHARACTERS_PER_BATCH:
                        yield pd.DataFrame(rows)
                        rows, buffered_chars = [], 0
        if rows:
            yield pd.DataFrame(rows)

    day = unix_date(to_date("fetched_at")).alias("day")
    successful_responses = union_by_name(
        ensure_parallelism(docs, "doc_id")
        .where((col("http_status") == HTTP_OK) & col("body").isNotNull())
        .select(lit(feed.name).alias("feed"), day, "body")
        for feed, docs in responses
    )
    by_path = successful_responses.mapInPandas(
        count_paths, _PATH_COUNTS_SCHEMA
    ).groupBy("feed", "path", "json_type")
    return by_path.agg(
        F.sum("n_values").alias("n_values"),
        count("*").alias("n_docs"),
        date_from_unix_date(F.min("day")).alias("first_seen"),
        date_from_unix_date(F.max("day")).alias("last_seen"),
    )
