import os

import pytest

from tabletwin.session import local_session
from tests.awkward import write_edge_case_tables, write_empty_tables

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run the jobs on the plain and the empty tables",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to expose time-zone-dependent results."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def salts(monkeypatch):
    """Set the salt environment variables to dummy test values."""
    monkeypatch.setenv("SYNTHETIC_DATA_SALT", "test-salt")
    monkeypatch.setenv("SYNTHETIC_DATA_OTHER_SALT", "other-salt")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def largest_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_data_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir, folder)
    return str(folder)


@pytest.fixture(
    params=[
        pytest.param("awkward_data_dir", id="awkward"),
        pytest.param("data_dir", id="plain", marks=pytest.mark.thorough),
        pytest.param("empty_data_dir", id="empty", marks=pytest.mark.thorough),
    ]
)
def any_data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small inputs: hot keys, file splits, many partitions, no auto-broadcast joins."""
    configure(
        {
            "spark.tabletwin.hotKeyRows": "3",
            "spark.tabletwin.csv.wholeFileBytes": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
