"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventgate.plans.deployment import Deployment
from eventgate.queries.datasets import create_warehouse
from eventgate.session import build_session
from eventgate.sources.warehouse import Warehouse
from tests import awkward
from tests.building import LandingFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # This time zone has a DST transition within the data's date range, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    return awkward.write_datasets(Path(sample_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    return awkward.write_datasets(
        Path(sample_dir), tmp_path_factory.mktemp("empty"), n_events=0
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return create_warehouse(spark)


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture
def deployment(warehouse: Warehouse, inbox: LandingFolder) -> Deployment:
    """Return a deployment that ingests from ``inbox`` and has tables for order and refund events."""
    return Deployment(warehouse, inbox.path, event_types=("order", "refund"))
