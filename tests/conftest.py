"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

import os
from pathlib import Path

import pytest

from cohorts.options import Options
from cohorts.session import build_session
from cohorts.sources.store import Store
from tests.support import NO_BROADCAST, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Fail on codegen errors instead of silently falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def options(store) -> Options:
    return Options(out_dir=store.path)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: with broadcast joins enabled, and with them disabled to simulate large inputs."""
    with settings(spark, NO_BROADCAST if request.param == "shuffle" else {}):
        yield
