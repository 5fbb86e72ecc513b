"""Shared fixtures: a local Spark session and the sample data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from panelcast.session import (
    BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    SMALL_LOAD_BYTES,
    build_session,
)
from tests.awkward import write_edge_case_tables
from tests.local_spark import SMALL_DATA_SETTINGS

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Generated code is too short-lived in tests to benefit from the JVM's optimizing compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {**SMALL_DATA_SETTINGS, "spark.driver.extraJavaOptions": java_options}
    session = build_session("panelcast-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return a sample data directory with enough games to train the models."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_data, data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    """Force the large-data code paths on small tables: slicing, salting and no broadcast joins."""
    configure(MIN_SLICE_ROWS, 1)
    configure(BROADCAST_BYTES, 0)
    configure(SMALL_LOAD_BYTES, 32 * 1024)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
