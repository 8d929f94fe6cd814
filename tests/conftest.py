"""Shared fixtures for the local Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_site import write_edge_case_dataset
from viewtrail.operators import joins
from viewtrail.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session that rejects implicit cross joins and avoids UTC to expose time zone bugs."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate a large dataset."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def salted_joins(no_broadcasts, monkeypatch) -> None:
    """Force salting of nearly every join key, as test tables are too small to trigger it."""
    monkeypatch.setattr(joins, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "_PROBE_MIN_ROWS", 0.5)
    monkeypatch.setattr(joins, "_SHARES_PER_PARTITION", 25)
    monkeypatch.setattr(joins, "_SALTS_PER_SHARE", 1)
    monkeypatch.setattr(joins, "_TILE_ROWS", 2)


@pytest.fixture(scope="session")
def small_site() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_site() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_site() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_site"))


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))
