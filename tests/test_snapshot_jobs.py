"""Test that jobs match their reference SQL on full snapshots and handle empty input."""

import pytest

from postflow.catalog import discover_snapshot_jobs
from postflow.statements import statement_names
from tests.results import assert_same_rows, run_duckdb_query

JOBS = discover_snapshot_jobs().keys()


@pytest.mark.parametrize("name", sorted(JOBS & statement_names()))
@pytest.mark.parametrize(
    "snapshot", ["odd_snapshot", "sample_snapshot", "empty_snapshot"]
)
def test_job_matches_reference_sql(rows, name, snapshot, data_dir):
    expected = run_duckdb_query(name, data_dir)
    assert expected or snapshot == "empty_snapshot"
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", sorted(JOBS - statement_names()))
@pytest.mark.parametrize("snapshot", ["empty_snapshot"])
def test_empty_input_returns_no_rows(rows):
    assert rows == []
