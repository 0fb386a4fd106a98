"""Shared fixtures for the local SparkSession and test tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeshape.session import SETTINGS_PREFIX, build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lake(tmp_path: Path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def tables(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows as tables in a new source folder."""
    return lambda **rows_by_table: write_tables(
        tmp_path / f"source-{uuid.uuid4().hex}", rows_by_table
    )


@pytest.fixture
def database_name(configure: Callable[[str, object], None]) -> str:
    """Configure an empty in-memory Derby database in the driver JVM and return its name."""
    configure(
        f"{SETTINGS_PREFIX}database.test.url",
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
    )
    return "test"


@pytest.fixture(scope="session")
def sample_source() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over realistic, edge-case and empty source tables."""
    return request.getfixturevalue(f"{request.param}_source")
