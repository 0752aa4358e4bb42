"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.helpers import write_export
from tests.made_up import generate_edge_case_forum
from threadmill.schema import LOGS
from threadmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session tuned for small inputs. Its time zone has DST, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        f"-Duser.timezone=America/New_York -Dderby.system.home={base_dir}"
    )
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the supplied datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows():
    """Rows of a small edge-case forum with collisions, nulls and hot keys, keyed by table."""
    return generate_edge_case_forum(seed=1)


@pytest.fixture(scope="session")
def awkward(awkward_rows, tmp_path_factory) -> str:
    """The path to a Parquet export of ``awkward_rows``."""
    return write_export(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def first_half(awkward_rows, tmp_path_factory) -> str:
    """The path to an export of the edge-case forum with only the first half of its logs."""
    logs = {
        log: [row for row in awkward_rows[log] if row["seq"] < 2400] for log in LOGS
    }
    return write_export(tmp_path_factory.mktemp("half"), **{**awkward_rows, **logs})


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
