"""Shared Spark session, and config fixtures that exercise large-data code paths on small inputs."""

import uuid

import pytest

from gaugeline.session import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY, build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Two attempts per task, so that tests can make the first one fail.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def database() -> str:
    """Return a unique database name for the test."""
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def settings(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    changed_keys = set()

    def set_conf(key: str, value) -> None:
        changed_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["whole groups", "split groups"])
def either_size(request, settings):
    """Run a test twice: with the default group size limit, then with a limit of five rows."""
    if request.param == "split groups":
        settings(MAX_GROUP_ROWS_KEY, 5)


@pytest.fixture
def no_broadcasts(settings):
    """Treat every table as too large to broadcast."""
    settings(MAX_BROADCAST_BYTES_KEY, 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
