"""Check that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelwatt.cli import discover_jobs
from tests.support import assert_matches_sql


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if _get_reference_sql(job)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, any_data):
    """Run the selected comparisons concurrently, since one job on small tables leaves most cores idle."""

    def check_job(job):
        assert_matches_sql(job(spark, any_data), any_data, _get_reference_sql(job))

    items = [item for item in request.session.items if item.module is request.module]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_job, JOBS_WITH_SQL[name]) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
