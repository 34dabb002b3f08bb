"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from spinledger.session import build_session, session_settings
from spinledger.sources.jdbc import Database
from spinledger.sources.ledger import TableLedger
from spinledger.sources.tables import DeadLetters
from spinledger.workspace import unique_name
from tests.support.awkward import make_edge_case_tables
from tests.support.session import LARGE_SCALE_CONF
from tests.support.tables import InputFolder, write_data_dir

# Tests run many different plans on few rows, so the optimising JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session with a DST transition in the data's date range, which must not affect jobs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    """A data folder of realistic tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    """A data folder of small edge-case tables."""
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def inbox(spark, tmp_path) -> InputFolder:
    """An empty input source that the test can append records to."""
    return InputFolder(spark, tmp_path / "inbox")


@pytest.fixture
def progress(tmp_path) -> str:
    """A checkpoint location for tracking a job's progress."""
    return str(tmp_path / "progress")


@pytest.fixture
def dead_letters(spark, tmp_path) -> DeadLetters:
    """An empty dead-letter table for rejected records."""
    return DeadLetters(spark, str(tmp_path / "dead_letters"))


@pytest.fixture
def ledger(spark, tmp_path) -> TableLedger:
    """An empty ledger stored in a folder named `rounds`."""
    return TableLedger.create(
        spark, f"{unique_name('test')}.rounds", str(tmp_path / "ledger")
    )


@pytest.fixture
def database(spark) -> Database:
    """An empty in-memory Derby database embedded in the driver JVM. It opens no port."""
    return Database(spark, f"jdbc:derby:memory:{unique_name('test')};create=true")


@pytest.fixture
def as_at_scale(spark):
    """Apply `LARGE_SCALE_CONF` for the duration of a test."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield
