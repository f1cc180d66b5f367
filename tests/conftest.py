import os
from pathlib import Path

import pytest

from tests.support import Site, create_large_scale_session
from tiermail.session import start_session

# The tests run many tiny plans once each, so the JVM's optimising compiler never pays off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("SPARK_SUBMIT_OPTS", JVM_OPTIONS)
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    session = start_session(
        "tiermail tests", "local[*]", {"spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def large_spark(spark):
    """Return a session that produces large-scale query plans even for small tables."""
    return create_large_scale_session(spark)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def site(tmp_path):
    """Create an input directory with the three default tiers. Tests add other tables as needed."""
    return Site(tmp_path)
