"""Shared fixtures for the Spark session, warehouses and input tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.frames import small_frame
from spendcast.session import build_session
from spendcast.sources.warehouse import Warehouse
from tests.samples import write_edge_case_tables, write_empty_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "spendcast tests",
        # Allow one retry per task, since tasks can be retried on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_values: dict[str, str] = {}

    def set_config(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_slices(configure: Callable[[str, str], None]) -> None:
    """Disable adaptive partition coalescing, so that small shuffles are distributed like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_frame, spark)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "test")


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the standard tables and their edge-case and empty variants."""
    small_dir = get_data_dir("sf0.001")
    return {
        "small": small_dir,
        "medium": get_data_dir("sf0.01"),
        "awkward": write_edge_case_tables(
            small_dir, tmp_path_factory.mktemp("awkward")
        ),
        "empty": write_empty_tables(small_dir, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[dict[tuple, Future]]:
    """Run the queries for a module's selected tests concurrently to reduce test time."""
    cases = (
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )

    def run_query(query: Callable[..., DataFrame], tables: str) -> pa.Table:
        return query(spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    started_queries: dict[tuple, Future], query: Callable[..., DataFrame], tables: str
) -> pa.Table:
    """Return the result of running the test's ``query`` on its ``tables``."""
    return started_queries[query, tables].result()
