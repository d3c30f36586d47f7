"""Test that jobs match their SQL definitions, even on empty input, and that all jobs return rows on edge-case data."""

import pytest

from tests.support import assert_matches_definition
from weirhouse.definitions import list_definition_names
from weirhouse.jobs import JOBS

JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in list_definition_names()]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(results, job, data):
    assert_matches_definition(results.table(job, data), job, results.folder(data))


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize("job", JOBS)
def test_job_returns_rows_on_edge_case_data(results, job, data):
    assert results.table(job, data).num_rows > 0
