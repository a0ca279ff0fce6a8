import os
from functools import cache
from pathlib import Path

import pytest

from parcelwatt.session import build_session
from tests.scrambled import write_empty, write_scrambled
from tests.village import write_village
from tests.world import InMemoryDataset

DATASET_WRITERS = {"scrambled": write_scrambled, "empty": write_empty}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="comma-separated folders of TEST_DATA_DIR, or 'scrambled' or 'empty', to run whole jobs on",
    )


def pytest_generate_tests(metafunc):
    selected_datasets = metafunc.config.getoption("--tables").split(",")
    realistic_datasets = [
        name for name in selected_datasets if name not in DATASET_WRITERS
    ]
    for fixture, names in (
        ("any_data", selected_datasets),
        ("data_dir", realistic_datasets),
    ):
        if fixture in metafunc.fixturenames:
            metafunc.parametrize(fixture, names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many tiny queries once each, so prefer fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with DST exposes naive timestamps that are mistakenly treated as instants.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def village(spark, tmp_path_factory) -> str:
    return write_village(tmp_path_factory.mktemp("village"))


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory):
    """Resolve a dataset directory by name. 'scrambled' and 'empty' are generated from the smallest dataset."""

    @cache
    def get_dataset_dir(name: str) -> str:
        if name in DATASET_WRITERS:
            output_dir = tmp_path_factory.mktemp(name)
            DATASET_WRITERS[name](data_root / "sf0.001", output_dir)
            return str(output_dir)
        return str(data_root / name)

    return get_dataset_dir


@pytest.fixture(scope="session")
def data_dir(request, tables) -> str:
    """The directory of each selected dataset that is realistic enough to train on."""
    return tables(request.param)


@pytest.fixture(scope="session")
def any_data(request, tables) -> str:
    """The directory of each dataset selected with ``--tables``."""
    return tables(request.param)


@pytest.fixture(scope="session")
def world(any_data) -> InMemoryDataset:
    return InMemoryDataset(any_data)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables behave like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
