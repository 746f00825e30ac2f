"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import contextmanager

import pytest

from skyledger.session import build_session
from skyledger.sources.files import Folder
from tests import made_up
from tests.plans import get_physical_plan


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.001,hostile",
        help="what every job is checked on: 'hostile', 'empty', or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("data_dir", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides):
        original = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def many_tasks(settings):
    """Disable AQE coalescing so that small tables span several partitions, like large ones."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    """Return the directory of each dataset selected by ``--datasets``."""
    builders = {"hostile": made_up.hostile_tables, "empty": dict}
    if request.param in builders:
        dataset_dir = tmp_path_factory.mktemp(request.param)
        return made_up.write_tables(dataset_dir, builders[request.param]())
    return get_test_data_dir(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a small sample of the archive."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def training_dir():
    """Return the path to a sample large enough for model evaluation."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def network_dir():
    """Return the path to a sample in which many stations have close neighbours."""
    return get_test_data_dir("sf0.1")


@pytest.fixture
def snapshot_plans(spark, monkeypatch):
    """Capture the physical plan of each checkpoint, since it is missing from the final plan."""
    plans, dataframe_class = [], type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture
def download(tmp_path):
    """Create a small directory of source files."""
    return made_up.write_source_files(tmp_path / "download")


@pytest.fixture
def power_cut(monkeypatch):
    """Return a context manager that simulates a crash just before or after a table commit."""

    @contextmanager
    def simulate_crash(when):
        original_publish = Folder.publish_text

        def failing_publish(folder, name, text):
            if when == "after":
                original_publish(folder, name, text)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Folder, "publish_text", failing_publish)
            yield

    return simulate_crash
