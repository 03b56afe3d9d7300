from __future__ import annotations

import os
from pathlib import Path

import pytest

from scoreloom.lake import Lake
from scoreloom.operators import skew
from scoreloom.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("SPARK_LOCAL_IP", "127.0.0.1")
    spark_conf = {
        "spark.driver.memory": "8g",
        # Test jobs are too short to benefit from large memory pages or the JVM's optimizing compiler.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST transition within the test data's date range, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow one retry per task to mimic a cluster.
    return build_session("local[*,2]", spark_conf)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the supplied tables, at a scale factor large enough to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write small tables of mostly edge-case values and return their directory."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def small_shares(monkeypatch):
    """Lower the skew threshold to a few dozen rows so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "MIN_SHARE_ROWS", skew.SAMPLES_PER_BUCKET)
