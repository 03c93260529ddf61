"""Check each named query against its equivalent SQL, where one is defined.

A single query on small tables leaves most cores idle, so queries run concurrently, one per session.
"""

import re
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.comparing import assert_matches_sql
from tests.large_paths import LARGE_TABLE_SETTINGS, salting_small_tables
from triloom.catalog import all_queries, get_equivalent_sql
from triloom.session import configured

QUERIES = {
    name: query for name, query in all_queries().items() if get_equivalent_sql(query)
}


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.fixture(scope="module", autouse=True)
def checking_written_plans() -> Iterator[None]:
    """Also check the plan of every Parquet write, since writes account for most of a job's work."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def check(
    spark: SparkSession, name: str, data_dir: str, settings: Mapping[str, str]
) -> None:
    with configured(spark, settings):
        original_conf = spark.conf.getAll
        result_df = QUERIES[name](spark, data_dir)
        assert spark.conf.getAll == original_conf
        assert_matches_sql(result_df, QUERIES[name], data_dir)
        assert_scalable_plan(result_df)


def check_selected_queries(
    request, data_dir: str, settings: Mapping[str, str]
) -> dict[str, Future]:
    """Check the queries of all selected tests that use the requesting fixture."""
    spark = request.getfixturevalue("spark")
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(check, spark.newSession(), name, data_dir, settings)
            for name in (test.callspec.params["name"] for test in tests)
        }
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    return futures


@pytest.fixture(scope="module")
def sample_checks(request, small_data):
    return check_selected_queries(request, small_data, {})


@pytest.fixture(scope="module")
def awkward_checks(request, awkward_data):
    settings = {
        **LARGE_TABLE_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with salting_small_tables():
        return check_selected_queries(request, awkward_data, settings)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_case_data_without_broadcasts(awkward_checks, name):
    awkward_checks[name].result()
