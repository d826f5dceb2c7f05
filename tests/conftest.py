"""Spark session and input directory fixtures shared by all tests."""

import os

import pytest

from pinfold.session import start_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Return a local Spark session that retries a failed task once, to mimic a cluster."""
    session = start_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that mimics large-data plans (no auto-broadcast or coalescing), in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a function that writes input tables to a new directory; unspecified tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("inputs"), **tables)
