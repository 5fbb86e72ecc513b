"""Test that Arrow batches sent to Python workers are size-limited, unless the session overrides it."""

from __future__ import annotations

import pyarrow as pa

from panelcast.llm.shipping import ship_library

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_texts_are_sent_to_workers_in_small_batches(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

    ship_library(spark)
    ids_df = spark.range(30, numPartitions=1)
    long_texts_df = ids_df.selectExpr("repeat('x', 1048576 + int(id)) AS text")
    n_rows = [
        row.n_rows
        for row in long_texts_df.mapInArrow(count_batch_rows, "n_rows bigint").collect()
    ]
    assert sum(n_rows) == 30 and max(n_rows) <= 9


def test_preserves_session_batch_size_override(spark, configure):
    configure(BATCH_BYTES_CONFIG_KEY, "32m")
    ship_library(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
