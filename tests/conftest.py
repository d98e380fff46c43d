"""Shared fixtures, including the SparkSession and the three snapshots used by most tests."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import collect_dicts
from tests.support.rows import write_snapshot
from tickwire.registry import QUERIES
from tickwire.session import build_session
from tickwire.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A SparkSession in a time zone with daylight saving time, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a snapshot of realistic sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshot sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a snapshot of edge cases: ties, nulls, duplicates and extreme values."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a snapshot of empty tables."""
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def snapshot(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the three snapshots."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results(
    request: pytest.FixtureRequest, spark: SparkSession, snapshot: str
) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str) -> tuple[list[tuple[str, str]], list[dict]]:
        df = QUERIES[name](spark, snapshot)
        return df.dtypes, collect_dicts(df)

    tests = (item for item in request.session.items if "results" in item.fixturenames)
    selected_queries = {test.callspec.params["query"] for test in tests}
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in reversed(QUERIES)
            if name in selected_queries
        }


@pytest.fixture
def result(results: dict[str, Future], query: str) -> list[dict]:
    """The rows that the test's query returns for the snapshot."""
    return results[query].result()[1]


@pytest.fixture
def result_columns(results: dict[str, Future], query: str) -> list[str]:
    """The name and type of each column that the test's query returns."""
    return [" ".join(column) for column in results[query].result()[0]]


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> str:
    """Run a test with the default broadcast threshold, then again with salted joins forced."""
    if request.param == "salted":
        monkeypatch.setattr("tickwire.operators.keys.MAX_BROADCAST_BYTES", -1)
    return request.param
