"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from martwright.runtime.session import build_session
from martwright.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import write_tables
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The jobs are tiny, so full JIT optimization would cost more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Some tests aggregate stage metrics, which Spark would otherwise evict.
            "spark.ui.retainedStages": "100000",
            # Results must not depend on the session time zone, so use one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize tests over the realistic sample dataset and the small edge-case dataset."""
    return (
        get_sample_data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("awkward_data")
    )
