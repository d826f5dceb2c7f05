"""Test each job against its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pinfold.jobs import all_jobs, summary
from pinfold.statements import has_statement
from tests.support import to_multiset, run_reference_sql

SQL_JOBS = [name for name in all_jobs() if has_statement(name)]
NON_SQL_JOBS = [name for name in all_jobs() if not has_statement(name)]
CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def outcome(request, spark, cluster_like, sample_folder, awkward_folder, empty_folder):
    """Yield a function that returns a job's result and input folder.

    Small jobs spend most of their time waiting, so the selected jobs run concurrently.
    """
    job_args = {
        "sample": (spark, sample_folder),
        "awkward": (cluster_like, awkward_folder),
        "empty": (spark, empty_folder),
    }
    specs = [
        item.callspec
        for item in request.session.items
        if "outcome" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (spec.params["name"], spec.params["tables"]) for spec in specs
    )

    def run_job(name, tables):
        return all_jobs()[name](*job_args[tables]).toArrow()

    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    futures = {case: pool.submit(run_job, *case) for case in cases}
    yield lambda name, tables: (futures[name, tables].result(), job_args[tables][1])
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(outcome, name, tables):
    result, folder = outcome(name, tables)
    expected = run_reference_sql(folder, name)
    assert result.column_names == expected.column_names
    assert to_multiset(result) == to_multiset(expected)
    assert len(result) > 0 or tables == "empty"


@pytest.mark.parametrize("name", NON_SQL_JOBS)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_non_sql_job_output_is_empty_iff_input_is_empty(outcome, name, tables):
    result, _ = outcome(name, tables)
    assert (len(result) == 0) == (tables == "empty")


@pytest.mark.parametrize("name", all_jobs())
@pytest.mark.parametrize("tables", ["empty"])
def test_job_docs_are_up_to_date(outcome, name, tables):
    result, _ = outcome(name, tables)
    entry = (
        f"| `{name}` | {summary(all_jobs()[name])} | {', '.join(result.column_names)} |"
    )
    assert (
        entry in (Path(__file__).parents[1] / "docs/jobs.md").read_text().splitlines()
    )
