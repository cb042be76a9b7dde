import os
from datetime import timedelta
from pathlib import Path

import pytest

from appgauge import Sources, build_session
from appgauge.session import session_settings
from tests.support import example
from tests.support.spark import CLUSTER_LIKE_CONF
from tests.support.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "appgauge tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables = make_edge_case_tables()
    retest = [row | {"time": row["time"] + timedelta(31)} for row in tables["feed"]]
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables, retest=retest)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources_of(spark, tmp_path_factory):
    """Return a factory that builds ``Sources`` from tables given as lists of rows."""
    return lambda **tables: Sources(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def four_users(sources_of):
    return sources_of(feed=example.FEED, messages=example.MESSAGES)
