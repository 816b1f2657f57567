"""Compare each job with its equivalent DuckDB SQL on wholesaler history, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shortfall.jobs import discover_jobs, get_equivalent_sql
from shortfall.plans import reports
from tests.support import assert_tables_equal, run_duckdb_query

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


def build_test_cases():
    """Yield (job name, source fixture) test parameters.

    The edge-case rows are the hardest input, so by default the other sources run only for report jobs.
    """
    for name in JOBS_WITH_SQL:
        marks = (
            []
            if JOBS[name].__module__ == reports.__name__
            else [pytest.mark.exhaustive]
        )
        yield pytest.param(name, "awkward")
        yield pytest.param(name, "wholesaler", marks=marks)
        yield pytest.param(name, "empty", marks=marks)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, since query planning dominates their runtime on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)

    def run_job(name: str, source_dir: str):
        return JOBS[name](spark, source_dir).toArrow()

    yield {
        (case["name"], case["source"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["source"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, source", list(build_test_cases()))
def test_job_matches_equivalent_sql(request, results, name, source):
    expected = run_duckdb_query(
        request.getfixturevalue(source), get_equivalent_sql(JOBS[name])
    )
    assert expected.num_rows > 0 or source == "empty"
    assert_tables_equal(results[name, source].result(), expected)
