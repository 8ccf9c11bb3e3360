"""Shared Spark session and data lake fixtures for the test suite."""

from __future__ import annotations

import pytest

from tests.odd_lake import write_empty_lake, write_edge_case_lake
from tests.support import LakeSnapshot, data_dir, create_local_session

# Override defaults that could mask bugs: disable broadcast joins, turn off ANSI mode so invalid
# casts do not fail, and use a time zone with daylight saving time.
NON_DEFAULT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical(spark):
    """The sample lake."""
    return LakeSnapshot(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """A lake of edge-case values, queried with non-default Spark settings."""
    return LakeSnapshot(
        spark,
        write_edge_case_lake(tmp_path_factory.mktemp("odd")),
        NON_DEFAULT_SETTINGS,
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A lake whose tables have no rows."""
    return LakeSnapshot(spark, write_empty_lake(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["typical", "odd", "empty"])
def lake(request):
    """Parametrize a test over all three lakes."""
    return request.getfixturevalue(request.param)
