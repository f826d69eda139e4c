"""Test that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from riskloom.cli import find_jobs
from tests.helpers import assert_matches_sql


def find_jobs_with_sql():
    for name, job in find_jobs().items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module) and (
            query := getattr(importlib.import_module(module), name.upper(), None)
        ):
            yield pytest.param(job, query, id=name)


JOBS = list(find_jobs_with_sql())

# These jobs switch to a different drift test when the reference dataset exceeds 1,000 rows.
SIZE_DEPENDENT_JOBS = [
    job for job in JOBS if job.id in ("drift_job", "drift_report", "drift_by_segment")
]


def test_discovers_jobs_with_reference_sql():
    assert len(JOBS) >= 89 and len(SIZE_DEPENDENT_JOBS) == 3


@pytest.mark.parametrize("job, query", JOBS)
def test_job_matches_sql_on_edge_case_data(spark, awkward, job, query):
    assert_matches_sql(job(spark, awkward), query, awkward)


@pytest.mark.parametrize("job, query", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_on_large_reference_dataset(
    spark, small, many_partitions, job, query
):
    assert_matches_sql(job(spark, small), query, small)
