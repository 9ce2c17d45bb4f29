"""Shared fixtures: the Spark session and the sample data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from starsift.plans.scratch import CHECKPOINT_DIR_KEY
from starsift.session import get_local_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import BROADCAST_SETTING, get_physical_plan, session_setting


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_local_session(cores=4, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide small tables with nulls, duplicates, huge ids and hot keys (a third of the rows)."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def scratch_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Path]:
    """Provide a per-test checkpoint directory so that the test can count its scratch tables."""
    folder = tmp_path_factory.mktemp("scratch")
    with session_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with session_setting(spark, CHECKPOINT_DIR_KEY, str(folder)):
            yield folder


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins."""
    with session_setting(spark, BROADCAST_SETTING, "-1"):
        yield


@pytest.fixture
def all_plans(monkeypatch):
    """Provide a function that returns the physical plans of a result and all intermediate writes."""
    write_plans = []

    def with_plan_capture(write):
        def record_and_write(writer, *args, **options):
            write_plans.append(get_physical_plan(writer._df))
            write(writer, *args, **options)

        return record_and_write

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return lambda result: "\n".join([*write_plans, get_physical_plan(result)])
