"""Every job with a reference SQL query returns the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfcast.jobs import JOBS
from tests.support import assert_same_rows, run_sql


def get_job_sql(job):
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(spark, small, name):
    assert_same_rows(JOBS[name](spark, small), run_sql(small, get_job_sql(JOBS[name])))
