"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.tables import make_edge_case_tables, write_tables
from tillhouse.runtime import build_session
from tillhouse.schemas import TABLES

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast so that tiny tables exercise the salted joins and split windows meant for large ones."""
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, -1)
    yield
    spark.conf.unset(_BROADCAST_THRESHOLD_KEY)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLES}
    )


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "the store")


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Inject a failure: `with stop_at(target, "function"):` patches that function to raise and expects the error."""

    def raise_error(*args, **kwargs):
        raise RuntimeError("stopped by the test")

    @contextmanager
    def inject_failure(target: object, name: str) -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, name, raise_error)
            yield

    return inject_failure
