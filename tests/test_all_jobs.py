"""Tests that every job handles empty input and matches its reference SQL, if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptally.catalog import expected_sql, jobs
from tests.compare import assert_matches_sql

JOBS = jobs()
JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if expected_sql(job)]
# These jobs emit rows for every rule or hour, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "message_validation_report": 8,
    "event_volume_forecast": 3 * 168,
}


@pytest.fixture(scope="module")
def results(request, spark, archives, fine_cuts):
    """Yield a future for each selected test case, keyed by job name and archive.

    Query planning dominates small jobs, so several run concurrently, each in its own Spark session.
    The edge-case ("odd") archive is processed in multiple micro-batches with very small blocks.
    """

    def run_job(name, archive):
        session = spark.newSession()
        for key, value in fine_cuts.items() if archive == "odd" else ():
            session.conf.set(key, value)
        return JOBS[name](session, archives[archive])

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["archive"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["medium", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(results, archives, name, archive):
    assert_matches_sql(
        results[name, archive].result(), expected_sql(JOBS[name]), archives[archive]
    )


@pytest.mark.parametrize("archive", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(results, name, archive):
    assert results[name, archive].result().count() == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
