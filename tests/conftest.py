"""Shared fixtures for the Spark session and input tables."""

import pytest
from hypothesis import HealthCheck, settings

from flagwright.session import build_session
from tests.odd_tables import write_edge_case_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write small input tables of edge-case rows and return their folder."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1, rows=3000)


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"
