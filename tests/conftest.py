"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airtally.session import SHARED_FOLDER_SETTING, build_session
from airtally.sinks.store import Store
from tests import awkward
from tests.builders import PROVINCES, write_dataset, write_text
from tests.sessions import TIME_ZONE

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session("airtally tests", local_cores=4)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.conf.set("spark.sql.session.timeZone", TIME_ZONE)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset: three weeks of generated traffic, about 15,000 lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small edge-case dataset."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def datasets(sample_dir: str, awkward_dir: str) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir}


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), provinces=[])


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def province_path(tmp_path: Path) -> str:
    return write_text(tmp_path / "provinces.txt", PROVINCES)
