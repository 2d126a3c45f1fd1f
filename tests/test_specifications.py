"""Tests that each job with a SQL specification matches its columns, types and rows exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketpanel.queries.catalog import discover_jobs
from tests.support import SPECIFICATIONS, assert_matches_specification, run_sql

JOBS_WITH_SPECIFICATIONS = [name for name in discover_jobs() if name in SPECIFICATIONS]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield a future per selected comparison, run concurrently because small jobs mostly wait."""

    def compare(name: str) -> None:
        assert_matches_specification(
            discover_jobs()[name](spark, str(data_dir)), data_dir, name
        )

    items = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATIONS)
def test_job_matches_specification(comparisons, name):
    comparisons[name].result()


def test_every_specification_returns_rows(odd_dir):
    assert [
        name
        for name in JOBS_WITH_SPECIFICATIONS
        if not run_sql(odd_dir, SPECIFICATIONS[name])
    ] == []
