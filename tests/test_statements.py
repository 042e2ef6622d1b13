"""Check jobs against their reference SQL on sample and messy data, and their output columns on empty tables."""

from pathlib import Path

import pytest

from pledgebook.cli import discover_jobs
from pledgebook.plans.sql import list_sql_jobs
from tests.compare import assert_matches_sql

JOBS = discover_jobs()
RESULTS_PAGE = (Path(__file__).parents[1] / "docs" / "results.md").read_text()


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir) > 0


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_reference_sql_on_messy_data(spark, messy_dir, name):
    assert assert_matches_sql(JOBS[name](spark, messy_dir), name, messy_dir) > 0


@pytest.mark.parametrize(
    "name", [name for name in JOBS if not name.startswith("publish_")]
)
def test_job_returns_documented_columns_and_no_rows_for_empty_input(
    spark, empty_dir, name
):
    result_df = JOBS[name](spark, empty_dir)
    assert result_df.collect() == []
    (doc_row,) = (
        row for row in RESULTS_PAGE.splitlines() if row.startswith(f"| `{name}` |")
    )
    assert doc_row.endswith(f"| {', '.join(result_df.columns)} |")
