"""Run every job on sample, edge-case and empty tables, comparing with its reference SQL if any."""

import importlib
import importlib.util
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from rollcall.plans.catalog import all_jobs
from tests.support import assert_same_table, run_sql

JOBS = all_jobs()

SETUPS = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark", "odd_dir"),
    "odd_without_broadcasts": ("shuffling_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


@pytest.fixture(scope="module")
def results(request):
    """Submit the selected jobs concurrently up front, as one small job leaves most cores idle."""

    def run_job(name, session, data_dir):
        return JOBS[name](session, data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["setup"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    if "TEST_DATA_DIR" not in os.environ:
        selected_cases = [
            (name, setup) for name, setup in selected_cases if setup != "sample"
        ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, setup): pool.submit(
            run_job, name, *map(request.getfixturevalue, SETUPS[setup])
        )
        for name, setup in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("name", JOBS)
def test_job(request, results, name, setup):
    data_dir = request.getfixturevalue(SETUPS[setup][1])
    result = results[name, setup].result()
    if sql := get_reference_sql(name):
        assert_same_table(result, run_sql(data_dir, sql))
    elif setup == "empty":
        assert result.num_rows == 0
    if setup != "empty":
        assert result.num_rows > 0
