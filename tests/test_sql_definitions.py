"""Check that every job with a reference SQL query returns the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from reelrank.cli import discover_jobs
from reelrank.storage.scratch import scratch_scope
from tests.helpers import assert_matches_sql


def iter_jobs_with_sql():
    for name, job in discover_jobs().items():
        module_name = f"{job.__module__}_sql"
        if find_spec(module_name) and (
            statement := getattr(import_module(module_name), name.upper(), None)
        ):
            yield pytest.param(job, statement, id=name)


@pytest.mark.parametrize(("job", "statement"), list(iter_jobs_with_sql()))
def test_job_matches_reference_sql(spark, awkward_dir, job, statement):
    with scratch_scope(spark):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, statement)
