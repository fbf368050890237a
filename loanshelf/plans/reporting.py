"""Read-only reporting jobs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanshelf.changes.requests import PATCHES
from loanshelf.functions.money import DAILY_RATE
from loanshelf.reports import (
    accounts,
    authors,
    catalog,
    circulation,
    loans,
    membership,
    sql_api,
)
from loanshelf.sources.database import read_requests, read_table
from loanshelf.sources.store import open_database


def search_catalog(spark: SparkSession, data_dir: str, term: str | None) -> DataFrame:
    """Search the catalog by title substring, newest publications first."""
    return catalog.search_catalog(open_database(spark, data_dir), term)


def search_catalog_batch(
    spark: SparkSession, data_dir: str, page_size: int = catalog.PAGE_SIZE
) -> DataFrame:
    """Run all saved title searches in one batch, returning the match count and first page of results for each."""
    terms = read_table(spark, data_dir, "search_terms")
    return catalog.search_catalog_batch(
        open_database(spark, data_dir), terms, page_size
    )


def available_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the available items of each type."""
    return catalog.available_item_counts(open_database(spark, data_dir))


def overdue_loans(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """List overdue loans with borrower, item and accrued fee, latest checkout first."""
    return loans.overdue_loans(open_database(spark, data_dir), as_of, daily_rate)


def loans_due_soon(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    days: int = loans.NOTICE_DAYS,
    include_overdue: bool = True,
) -> DataFrame:
    """List open loans due within ``days`` days."""
    return loans.loans_due_soon(
        open_database(spark, data_dir), as_of, days, include_overdue
    )


def due_reminders(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build one reminder per member for loans that are overdue or due soon."""
    return loans.due_reminders(open_database(spark, data_dir), as_of)


def loan_history_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``loan_history_details`` view: each fine joined to its loan, member and item."""
    sql_api.register_views(open_database(spark, data_dir), "loan_history_details")
    return spark.table("loan_history_details")


def member_loan_history(
    spark: SparkSession, data_dir: str, member_id: int
) -> DataFrame:
    """List one member's loans, latest checkout first."""
    return loans.member_loan_history(open_database(spark, data_dir), member_id)


def loans_on_date(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count the loans checked out on ``day`` (default: today)."""
    return loans.loans_on_date(open_database(spark, data_dir), day or date.today())


def loans_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``loans_by_date`` view: loan counts per checkout date."""
    sql_api.register_views(open_database(spark, data_dir), "loans_by_date")
    return spark.table("loans_by_date")


def open_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open loans per member."""
    return loans.open_loan_counts(open_database(spark, data_dir))


def member_accounts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarize each member's loans, accruing fees, fines and payments."""
    return accounts.member_accounts(open_database(spark, data_dir), as_of)


def member_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member's fines and payments with a running balance."""
    return accounts.member_statements(open_database(spark, data_dir))


def fine_aging(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Group unpaid fines into aging buckets."""
    return accounts.fine_aging(open_database(spark, data_dir), day)


def monthly_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fine revenue by month and payment method."""
    return accounts.monthly_takings(open_database(spark, data_dir))


def membership_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, departed and total members per month."""
    return membership.membership_by_month(open_database(spark, data_dir))


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that borrows in subsequent months."""
    return membership.member_retention(open_database(spark, data_dir))


def member_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change that pending patches make to a member, with old and new values."""
    patches = PATCHES.select(read_requests(spark, data_dir, "member_requests"))
    return membership.member_change_log(open_database(spark, data_dir), patches)


def linked_member_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share contact details, to find households and duplicate registrations."""
    return membership.linked_member_accounts(open_database(spark, data_dir))


def daily_loan_stock(
    spark: SparkSession, data_dir: str, daily_rate: Decimal = DAILY_RATE
) -> DataFrame:
    """Reconstruct daily totals of open and overdue loans."""
    return circulation.daily_loan_stock(open_database(spark, data_dir), daily_rate)


def circulation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate circulation statistics by month and item type, with subtotals."""
    return circulation.circulation_summary(open_database(spark, data_dir))


def most_borrowed_items(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the most borrowed items per item type and year."""
    return circulation.most_borrowed_items(open_database(spark, data_dir), count)


def item_utilisation(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Compute the share of ``year`` (default: last year) that each item spent on loan."""
    return circulation.item_utilisation(
        open_database(spark, data_dir), year or date.today().year - 1
    )


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items with unfulfilled checkout requests."""
    requests = read_requests(spark, data_dir, "checkout_requests")
    return circulation.unmet_demand(open_database(spark, data_dir), requests)


def approx_active_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers per month and per trailing year."""
    return circulation.approx_active_borrowers(open_database(spark, data_dir))


def approx_loan_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of loan duration."""
    return circulation.loan_length_quantiles(open_database(spark, data_dir))


def approx_frequent_authors(
    spark: SparkSession, data_dir: str, one_in: int = 1_000
) -> DataFrame:
    """Find heavy-hitter authors, whose share of all loans passes the ``1 / one_in`` threshold."""
    return authors.frequent_authors(open_database(spark, data_dir), one_in)


def authors_borrowed_next(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """For each author, list the top ``count`` authors borrowed next, ranked by number of members."""
    return authors.authors_borrowed_next(open_database(spark, data_dir), count)


def author_rank(spark: SparkSession, data_dir: str, iterations: int = 15) -> DataFrame:
    """Rank authors by centrality in the graph of borrower transitions between authors."""
    return authors.author_rank(open_database(spark, data_dir), iterations)
