"""SparkSession creation, concurrent job helpers and the library's configuration settings."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain, pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.panelcast.broadcastBytes"
MIN_SLICE_ROWS = "spark.panelcast.minSliceRows"
SMALL_LOAD_BYTES = "spark.panelcast.smallLoadBytes"
STREAM_BATCH_BYTES = "spark.panelcast.streamBatchBytes"

SLICES_PER_TASK = 4


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a UTC SparkSession. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_with_prefetch(spark: SparkSession, func: Callable, items: Sequence) -> Iterator:
    """Yield ``func(item)`` for each item in order, prefetching the next in a background thread."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        futures = (
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        )
        for future, _ in pairwise(chain(futures, [None])):
            yield future.result()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_small_load_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which a game load is scanned in full, with no key summary."""
    return int(spark.conf.get(SMALL_LOAD_BYTES, str(256 * 1024)))


def get_stream_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch. A single larger file may exceed it."""
    return int(spark.conf.get(STREAM_BATCH_BYTES, str(256 * 1024 * 1024)))


def get_max_slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks.

    The threshold is at least a quarter of the average shuffle partition, so the number of slices,
    and therefore of hot keys, is at most four per shuffle partition regardless of table size.
    """
    rows_per_slice = -(-total_rows // (SLICES_PER_TASK * get_shuffle_partitions(spark)))
    return max(rows_per_slice, int(spark.conf.get(MIN_SLICE_ROWS, "50000")))
