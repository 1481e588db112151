"""Check that every job with an exactly defined result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from innclime.plans.catalog import get_reference_sql, get_jobs
from innclime.session import tuned
from tests.awkward import LARGE_INPUT_CONF
from tests.comparing import assert_matches_reference_sql

parametrize_sql_jobs = pytest.mark.parametrize(
    "job", [name for name in get_jobs() if get_reference_sql(name)]
)


def check_selected_jobs(request, spark, data_dir):
    """Check the selected jobs concurrently, since one small job leaves most cores idle."""

    def check_job(job):
        assert_matches_reference_sql(get_jobs()[job](spark, data_dir), job, data_dir)

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    selected_jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {job: pool.submit(check_job, job) for job in selected_jobs}


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_dir):
    return check_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    with tuned(spark, LARGE_INPUT_CONF):
        return check_selected_jobs(request, spark, awkward_dir)


@parametrize_sql_jobs
def test_matches_sql_on_sample_data(sample_checks, job):
    sample_checks[job].result()


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_with_large_input_conf(awkward_checks, job):
    awkward_checks[job].result()
