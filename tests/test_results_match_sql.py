"""Compare every job that has reference SQL against the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from presstally import catalog
from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_DATA_SETTINGS

pytestmark = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in catalog.get_jobs().items()
        if catalog.get_job_sql(job)
    ],
)


def compare_selected_jobs(request, spark, data_dir):
    """Run a test class's SQL comparisons concurrently, since one job leaves most cores idle."""

    def compare(job):
        assert_matches_sql(job(spark, data_dir), catalog.get_job_sql(job), data_dir)

    selected = [item for item in request.session.items if item.cls is request.cls]
    jobs = [item.callspec.params["job"] for item in selected]
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, job) for job in jobs}


@pytest.fixture(scope="class")
def sample_comparisons(request, spark, sample_dir):
    return compare_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="class")
def odd_comparisons(request, spark, odd_dir):
    session = spark.newSession()
    for key, value in (
        LARGE_DATA_SETTINGS | {"spark.sql.session.timeZone": "America/New_York"}
    ).items():
        session.conf.set(key, value)
    return compare_selected_jobs(request, session, odd_dir)


class TestOnSampleNews:
    def test_result(self, sample_comparisons, job):
        sample_comparisons[job].result()


class TestOnOddNewsWithoutBroadcastsInAnotherZone:
    def test_result(self, odd_comparisons, job):
        odd_comparisons[job].result()
