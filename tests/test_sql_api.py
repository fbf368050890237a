from datetime import datetime
from decimal import Decimal

import pytest

from loanshelf.reports import catalog, loans
from loanshelf.reports.sql_api import register_all
from loanshelf.sources.store import open_database
from tests.rows import to_multiset, tuples

NOON = datetime(2023, 3, 1, 12)
SQL_API_CASES = {
    "search_catalog('l_ntern')": lambda db: catalog.search_catalog(db, "l_ntern"),
    "loans_due_soon(TIMESTAMP_NTZ '2023-03-01 12:00:00')": lambda db: loans.loans_due_soon(
        db, NOON
    ),
    "loans_due_soon(TIMESTAMP_NTZ '2023-03-01 12:00:00', 1)": lambda db: loans.loans_due_soon(
        db, NOON, days=1
    ),
    "member_loan_history(3)": lambda db: loans.member_loan_history(db, 3),
    "overdue_loans(TIMESTAMP_NTZ '2023-03-01 12:00:00')": lambda db: loans.overdue_loans(
        db, NOON
    ),
    "overdue_loans('2023-03-01 12:00:00', 0.25)": lambda db: loans.overdue_loans(
        db, NOON, Decimal("0.25")
    ),
    "overdue_loans(localtimestamp())": loans.overdue_loans,
    "loan_history_details": loans.loan_history_details,
}


@pytest.fixture(scope="module")
def db(spark, awkward_dir):
    db = open_database(spark.newSession(), awkward_dir)
    register_all(db)
    return db


@pytest.mark.parametrize("call", SQL_API_CASES)
def test_sql_api_matches_python_report(db, call):
    sql_df = db.spark.sql(f"SELECT * FROM {call}")
    python_df = SQL_API_CASES[call](db)
    assert sql_df.dtypes == python_df.dtypes
    assert to_multiset(sql_df) == to_multiset(python_df) != to_multiset([])


def test_scalar_functions_return_zero_for_null_and_unknown_arguments(db):
    calls = "open_loan_count(NULL), open_loan_count(-1), available_item_count(NULL), available_item_count(-1)"
    assert tuple(db.spark.sql(f"SELECT {calls}").first()) == (0, 0, 0, 0)


def test_views_can_be_filtered_and_joined(db, awkward):
    loan_date = awkward["loans"][0]["date_taken_out"]
    expected = sum(loan["date_taken_out"] == loan_date for loan in awkward["loans"])
    assert tuples(
        db.spark.sql("SELECT * FROM loans_by_date WHERE loan_date = ?", [loan_date])
    ) == [(loan_date, expected)]
    joined_df = db.spark.sql(
        "SELECT item_type FROM catalog_items JOIN item_types USING (item_type_id) WHERE item_id = 2"
    )
    assert tuples(joined_df) == [("Book",)]
