"""Tests that each job with a reference SQL query returns the same columns, types and rows as that query in DuckDB."""

import pytest

from loanshelf.sql_files import sql_files
from tests.rows import JOBS, to_multiset, run_reference_sql

SORTED_JOBS = {
    "search_catalog",
    "catalog_by_year",
    "overdue_loans",
    "member_loan_history",
}


def assert_same_result(job_name, actual, data_dir):
    expected = run_reference_sql(job_name, data_dir)
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert getattr(actual_type, "value_type", actual_type) == getattr(
            expected_type, "value_type", expected_type
        )
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())
    if job_name in SORTED_JOBS:
        assert actual.to_pylist() == expected.to_pylist()


@pytest.mark.parametrize("name", sql_files())
def test_job_matches_reference_sql_on_edge_cases(
    spark, awkward_dir, with_other_cases, name
):
    actual = with_other_cases(lambda name: JOBS[name](spark, awkward_dir).toArrow())
    assert actual.num_rows > 0
    assert_same_result(name, actual, awkward_dir)


@pytest.mark.parametrize("name", sql_files())
def test_job_matches_reference_sql_on_sample_data(
    spark, test_data, with_other_cases, name
):
    data_dir = str(test_data / "sf0.001")
    assert_same_result(
        name,
        with_other_cases(lambda name: JOBS[name](spark, data_dir).toArrow()),
        data_dir,
    )
