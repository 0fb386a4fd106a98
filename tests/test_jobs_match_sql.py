"""Tests that each job with an equivalent SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeshape.jobs import JOBS
from lakeshape.sql import load_equivalent_sql
from tests.support import assert_matches_sql

BATCH_JOBS = [
    name
    for name, job in JOBS.items()
    if ".plans." in job.__module__ and load_equivalent_sql(job)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since one small job leaves most cores idle."""

    def compare_with_sql(job, source):
        assert_matches_sql(job(spark, source), source, load_equivalent_sql(job))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        source = request.getfixturevalue(f"{case['data']}_source")
        futures[case["name"], case["data"]] = pool.submit(
            compare_with_sql, JOBS[case["name"]], source
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", BATCH_JOBS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(comparisons, name, data):
    comparisons[name, data].result()
