from __future__ import annotations

import os
from pathlib import Path

import pytest

from pairsieve import build_session
from tests.helpers import lowered_limits
from tests.made_up_tables import write_edge_case_tables, write_empty_tables

# On inputs this small, code generation and compilation take far longer than interpreted execution.
FAST_STARTUP_CONFIG = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:ParallelGCThreads=3 -XX:+UseTransparentHugePages -Xmn512m "
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.driver.memory": "6g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to catch jobs that treat timezone-naive timestamps as local time.
    session = build_session(
        "local[*]",
        {**FAST_STARTUP_CONFIG, "spark.sql.session.timeZone": "America/New_York"},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def low_limits():
    with lowered_limits():
        yield
