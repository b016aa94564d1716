"""Shared fixtures: the Spark session and the directories of raw input tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from plumbline.session import build_session, small_frame
from plumbline.sources.tables import SCHEMAS
from tests.made_up import make_edge_case_tables, write_tables

# The suite runs hundreds of tiny queries, so skip the optimizing JIT compiler and start with a large heap.
FAST_JVM_OPTIONS = "-Xms2g -XX:MetaspaceSize=512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("plumbline tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a list of tuples and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing so small tables behave like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))
