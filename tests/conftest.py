import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from casemart.session import build_session, configured
from casemart.sources.database import Database, embedded_database
from tests import datasets

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session configuration for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(configured(spark, {key: value}))


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def database(spark) -> Iterator[Database]:
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def folder(tmp_path) -> str:
    """A path that does not exist yet."""
    return str(tmp_path / "output")


def sample_dataset_path(name: str) -> str:
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set."
    )
    return str(Path(data_dir, name))


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return sample_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return sample_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dataset(tmp_path_factory) -> str:
    return datasets.write(
        tmp_path_factory.mktemp("odd"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return datasets.write(tmp_path_factory.mktemp("empty"))
