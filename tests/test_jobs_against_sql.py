"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from foldsafe.jobs import JOBS, load_expected_sql
from tests.comparison import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_expected_sql(job)]


@pytest.fixture(scope="class")
def check(spark, request):
    """Run a class's selected jobs concurrently, since each mostly waits on Spark query planning."""
    data_dir = request.getfixturevalue(request.cls.folder)
    selected_tests = [item for item in request.session.items if item.cls is request.cls]

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    def assert_matches_sql(name):
        assert_same_rows(
            futures[name].result(), run_sql(load_expected_sql(JOBS[name]), data_dir)
        )

    pool = ThreadPoolExecutor(4)
    names = [item.callspec.params["name"] for item in selected_tests]
    futures = {
        name: pool.submit(inheritable_thread_target(spark)(run_job), name)
        for name in names
    }
    yield assert_matches_sql
    pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    folder = "small_dir"

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_sql(self, check, name):
        check(name)


@pytest.mark.usefixtures("as_on_a_cluster")
class TestOnEdgeCases:
    folder = "odd_dir"

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_sql(self, check, name):
        check(name)


class TestOnMostlyMissingData:
    folder = "bare_dir"

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_sql(self, check, name):
        check(name)
