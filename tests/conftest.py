import os
from pathlib import Path

import pytest

from shortfall.operators import skew
from shortfall.session import get_session
from tests.sample_data import generate_edge_case_tables, small_sample_tables
from tests.support import write_source_tables

# DST in this zone skips 02:00 to 03:00 on 2024-03-10, which exposes code that treats a wall-clock time as an instant.
TIME_ZONE = "America/New_York"
# The suite runs many short queries, which finish faster with only the C1 JIT compiler.
JVM_OPTIONS = f"-Duser.timezone={TIME_ZONE} -XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={temp_dir / 'derby.log'}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spread_spark(spark, monkeypatch):
    """Return a session that simulates large inputs: no broadcast joins or AQE coalescing, and low skew thresholds."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_PARTITION_BYTES", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def wholesaler(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), files=4, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def small(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("small"), **small_sample_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))
