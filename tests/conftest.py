from __future__ import annotations

import os
from pathlib import Path

import pytest

from headrace.session import build_session
from tests.support import InputDirectory

# The suite runs thousands of tiny jobs, which finish faster without the JVM's optimising JIT compiler.
JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_home = tmp_path_factory.mktemp("derby")
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session(
        "headrace-tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={derby_home} {JVM_JIT_OPTIONS}",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.local.dir": str(tmp_path_factory.mktemp("local")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(get_data_dir("sf0.01"))


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """Parametrize over the sample tables and, if available, a copy with extra nulls and duplicates."""
    path = get_data_dir(request.param)
    if request.param == "odd" and not path.is_dir():
        pytest.skip("There is no copy of the tables with odd rows.")
    return str(path)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def inbox(spark, tmp_path):
    return InputDirectory(tmp_path / "inbox")
