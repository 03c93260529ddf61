"""Shared fixtures for the Spark session, test data directories and fault injection."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.large_paths import LARGE_TABLE_SETTINGS, salting_small_tables
from triloom.session import build_session, configured
from triloom.sinks.warehouse import Warehouse
from triloom.sources.literals import create_literal_table

_IGNORED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_IGNORED_EVENTS),
        # Disable the JVM's optimizing JIT compiler: the test tables are too small to benefit.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.defaultJavaOptions": "-Xss16m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir, seed=1)
    return data_dir


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, called as ``table(schema, *rows)``."""
    return lambda schema, *rows: create_literal_table(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Force small tables through the large-table code paths."""
    with salting_small_tables(), configured(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def stopping(monkeypatch):
    """``with stopping(n):`` injects a failure just before the nth commit and expects it to raise.

    With ``after=True``, the failure occurs just after the commit takes effect.
    """
    original_publish = Warehouse._publish

    @contextmanager
    def fail_at_commit(nth: int = 1, *, after: bool = False) -> Iterator[None]:
        remaining = iter(range(nth - 1, -1, -1))

        def publish_or_fail(*args) -> None:
            should_fail = next(remaining) == 0
            if after or not should_fail:
                original_publish(*args)
            if should_fail:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Warehouse, "_publish", publish_or_fail)
            yield

    return fail_at_commit
