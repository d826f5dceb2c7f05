"""Spark session fixture for operators that run many small stages."""

import pytest


@pytest.fixture(scope="session")
def session(spark):
    """Return a session with few shuffle partitions, but more than one so that cross-task logic is exercised."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "3")
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return test_session
