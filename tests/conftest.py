"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from foldsafe.operators import joins
from foldsafe.session import start_session
from foldsafe.sources import batches
from foldsafe.sources.workspace import Workspace
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The suite runs thousands of jobs too short to benefit from the JVM's C2 compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Fail on implicit cross joins anywhere in a job.
            "spark.sql.crossJoin.enabled": "false",
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="class")
def as_on_a_cluster(spark):
    """Force large-table code paths on small inputs: hot keys and multi-partition shuffle joins."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEYS", 2)
        patch.setattr(joins, "MIN_HOT_ROWS", 3)
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(batches, "MAX_BROADCAST_ROWS", 0)
        yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def samples_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("bare"), **made_up.make_minimal_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))
