"""Tests that each job with a reference SQL query matches that query's result."""

import importlib
import importlib.util

import pyarrow as pa
import pytest

from barloom.plans import JOBS
from tests.compare import assert_same_rows, run_sql


def get_reference_sql(job: str) -> str | None:
    module = f"{JOBS[job].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(market, job):
    assert market.result(job).num_rows > 0
    assert_same_rows(
        market.result(job), run_sql(get_reference_sql(job), market.data_dir)
    )


@pytest.mark.parametrize("values", [[1.0, 2.00001], [1.0, None], [2.0, 1.0], [1, 2]])
def test_assert_same_rows_detects_differences(values):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["a", "b"], "x": [1.0, 2.0]}),
            pa.table({"key": ["a", "b"], "x": values}),
        )
