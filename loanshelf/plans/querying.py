"""Spark SQL jobs built on the views and functions in ``reports.sql_api``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanshelf.reports.sql_api import register_functions, register_views
from loanshelf.sources.database import read_requests
from loanshelf.sources.store import open_database


def open_loans_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member's current open loan count for each checkout request."""
    register_functions(open_database(spark, data_dir), "open_loan_count")
    return spark.sql(
        "SELECT seq, member_id, open_loan_count(member_id) AS open_loans FROM {requests}",
        requests=read_requests(spark, data_dir, "checkout_requests"),
    )


def availability_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with the number of available items of its type."""
    register_functions(open_database(spark, data_dir), "available_item_count")
    return spark.sql(
        "SELECT item_id, item_type_id, available_item_count(item_type_id) AS available_of_type FROM catalog_items"
    )


def desk_reports(
    spark: SparkSession,
    data_dir: str,
    term: str | None,
    member_id: int,
    due_as_of: datetime | None = None,
    overdue_as_of: datetime | None = None,
) -> DataFrame:
    """Run the four parameterized reports in SQL, and union the ids and titles they return."""
    report_names = (
        "search_catalog",
        "loans_due_soon",
        "member_loan_history",
        "overdue_loans",
    )
    register_functions(open_database(spark, data_dir), *report_names)
    due_ts, overdue_ts = (
        (as_of or datetime.now()).isoformat() for as_of in (due_as_of, overdue_as_of)
    )
    return spark.sql(
        """
        SELECT 'search' AS report, item_id AS row_id, item_title FROM search_catalog(:term)
        UNION ALL SELECT 'due_soon', loan_id, item_title FROM loans_due_soon(CAST(:due AS TIMESTAMP_NTZ))
        UNION ALL SELECT 'history', loan_id, item_title FROM member_loan_history(:member)
        UNION ALL SELECT 'overdue', loan_id, item_title FROM overdue_loans(CAST(:overdue AS TIMESTAMP_NTZ))
        """,
        args={"term": term, "due": due_ts, "member": member_id, "overdue": overdue_ts},
    )


def fined_share_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and fined loan counts per checkout date by joining the two SQL views."""
    register_views(
        open_database(spark, data_dir), "loans_by_date", "loan_history_details"
    )
    return spark.sql("""
        WITH fined AS (
            SELECT date_taken_out AS loan_date, count(DISTINCT loan_id) AS loans FROM loan_history_details GROUP BY ALL
        )
        SELECT loan_date, total_loans, coalesce(fined.loans, 0) AS fined_loans
        FROM loans_by_date LEFT JOIN fined USING (loan_date)
        """)
