import pytest

from tabcycle.operators import ordering
from tabcycle.runtime import create_local_dataframe
from tabcycle.session import build_session
from tabcycle.sources.tables import Workspace


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", {**settings, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a schema and rows. Single-column rows may be passed as scalars."""

    def create_df(schema, rows):
        return create_local_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def many_ranges(monkeypatch):
    """Split small inputs into many sort ranges to simulate a large table."""
    monkeypatch.setattr(ordering, "MIN_RANGE_ROWS", 2)
    monkeypatch.setattr(ordering, "SAMPLES_PER_RANGE", 2)


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins, so joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
