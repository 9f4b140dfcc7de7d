"""Compare each job that has a reference SQL query with that query on the sample, edge-case and empty datasets.

Broadcasting is disabled for the edge-case ("awkward") dataset, so every table is treated as large and the jobs use
salted joins and range-partitioned windows.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_matches_sql, sql_for
from tillhouse.catalog import JOBS
from tillhouse.plans import year_end

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_for(job)]
CASES = [*product(["sample", "awkward"], JOBS_WITH_SQL), *product(["empty"], JOBS)]


def compare(session: SparkSession, name: str, data_dir: str) -> None:
    # The reference SQL for date-dependent jobs assumes the year-end closing date.
    result_df = getattr(year_end, name, JOBS[name])(session, data_dir)
    if sql := sql_for(JOBS[name]):
        assert_matches_sql(result_df, data_dir, sql)
    else:
        assert not any(value for row in result_df.collect() for value in row)


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, each in its own session, since one small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(5), {}
    for case in selected_cases:
        session = spark.newSession()
        data_dir = request.getfixturevalue(f"{case['data']}_dir")
        if case["data"] == "awkward":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        futures[case["data"], case["name"]] = pool.submit(
            compare, session, case["name"], data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_result_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()
