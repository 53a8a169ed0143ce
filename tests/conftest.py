"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sparkathlon.operators.joins import BROADCAST_BYTES_KEY
from sparkathlon.session import build_session
from tests.odd_rows import write_with_edge_case_rows
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with daylight saving exposes any step that treats a naive timestamp as local time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> str:
    """Return a directory of tables at scale factor 0.01, each with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), tables_dir
    )
    return str(tables_dir)


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcasting so that every operator uses its large-table code path."""
    with settings(
        spark, {BROADCAST_BYTES_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
