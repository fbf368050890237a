"""Operational loan listings and counts for the circulation desk."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from loanshelf.functions.dates import (
    as_of_timestamp,
    days_overdue,
    is_due_within,
    is_open,
    is_overdue,
)
from loanshelf.functions.money import DAILY_RATE, cast_to_total, fee_for_days
from loanshelf.functions.text import full_name
from loanshelf.operators.ordered import OrderedGroups, running_count
from loanshelf.reports.lookups import (
    labelled_items,
    member_names,
    typed_items,
    with_full_name,
)
from loanshelf.schema import TOTAL
from loanshelf.sources.database import Database

# A loan counts as due soon if it is due within this many days.
NOTICE_DAYS = 5

ACCRUED_FEE_TYPE = "decimal(12,2)"


def _order_by_latest_checkout(loans: DataFrame) -> DataFrame:
    """Sort by checkout date descending. The id breaks ties and lets the sort split a skewed date across tasks."""
    return loans.orderBy(desc("date_taken_out"), "loan_id")


def overdue_loans(
    db: Database, as_of: datetime | None = None, daily_rate: Decimal = DAILY_RATE
) -> DataFrame:
    """Return overdue loans with borrower, item and fee accrued by ``as_of`` (default: now), latest checkout first."""
    now = as_of_timestamp(as_of)
    overdue = with_full_name(db.loans.filter(is_overdue(now)), db).join(
        typed_items(db), "item_id"
    )
    fee = (
        fee_for_days(days_overdue(now), daily_rate)
        .cast(ACCRUED_FEE_TYPE)
        .alias("overdue_fee")
    )
    return _order_by_latest_checkout(
        overdue.select(
            "loan_id",
            "full_name",
            "item_title",
            "item_type",
            "date_taken_out",
            "due_date",
            fee,
        )
    )


def loans_due_soon(
    db: Database,
    as_of: datetime | None = None,
    days: int = NOTICE_DAYS,
    include_overdue: bool = True,
) -> DataFrame:
    """Return open loans due at most ``days`` days after ``as_of`` (default: now)."""
    now = as_of_timestamp(as_of)
    due_loans = db.loans.filter(is_due_within(now, days))
    if not include_overdue:
        due_loans = due_loans.filter(~is_overdue(now))
    enriched_loans = with_full_name(due_loans, db).join(db.catalog_items, "item_id")
    return enriched_loans.select(
        "loan_id", col("full_name").alias("member_name"), "item_title", "due_date"
    )


def due_reminders(
    db: Database,
    as_of: datetime | None = None,
    days: int = NOTICE_DAYS,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Return one reminder per member with loans that are overdue or due soon, listing those loans by due date.

    That list is the only data collected per member, and it holds just a date and an id per open loan.
    """
    now = as_of_timestamp(as_of)
    due_loans = db.loans.filter(is_due_within(now, days)).join(
        db.catalog_items, "item_id"
    )
    sort_key = struct("due_date", "loan_id")
    reminders = due_loans.groupBy("member_id").agg(
        count_if(is_overdue(now)).alias("overdue_loans"),
        count_if(~is_overdue(now)).alias("due_soon_loans"),
        cast_to_total(
            fee_for_days(F.sum(when(is_overdue(now), days_overdue(now))), daily_rate)
        ).alias("accrued_fee"),
        sort_array(collect_list(sort_key))["loan_id"].alias("loan_ids"),
        min_by("item_title", sort_key).alias("first_title"),
    )
    return db.members.select("member_id", full_name().alias("full_name"), "email").join(
        reminders, "member_id"
    )


def loan_history_details(db: Database, include_unfined: bool = False) -> DataFrame:
    """Return one row per fine, with its loan, the fined member, and the item's details, type and current status.

    If ``include_unfined`` is set, loans without a fine are also included, attributed to their borrower.
    """
    fines = db.overdue_fines.select(
        "loan_id", col("member_id").alias("fined_member_id"), "overdue_fine"
    )
    loans = db.loans.join(fines, "loan_id", "left" if include_unfined else "inner")
    loans = loans.withColumn("member_id", coalesce("fined_member_id", "member_id"))
    return (
        with_full_name(loans, db)
        .join(labelled_items(db), "item_id")
        .select(
            "full_name",
            "loan_id",
            "date_taken_out",
            "due_date",
            "date_returned",
            "overdue_fine",
            "item_title",
            "item_type",
            "author",
            "year_of_publication",
            "date_added",
            "isbn",
            "item_status",
        )
    )


def member_loan_history(db: Database, member_id: int) -> DataFrame:
    """Return a member's open and returned loans, latest checkout first."""
    loans = db.loans.filter(col("member_id") == member_id).join(
        typed_items(db), "item_id"
    )
    return _order_by_latest_checkout(
        loans.select(
            "loan_id",
            "item_title",
            "item_type",
            "date_taken_out",
            "due_date",
            "date_returned",
        )
    )


def full_loan_history(db: Database) -> DataFrame:
    """Return every member's loans with item details and fines, numbered in ``history_no`` from the latest checkout."""
    fines = db.overdue_fines.groupBy("loan_id").agg(
        count("*").alias("fines"), F.sum("overdue_fine").cast(TOTAL).alias("fine_total")
    )
    by_member = OrderedGroups(
        db.loans, keys=["member_id"], order=["date_taken_out", "loan_id"]
    )
    # Join titles and names last so that they pass through as few shuffles as possible.
    loans = by_member.rows.join(fines, "loan_id", "left").join(
        typed_items(db), "item_id"
    )
    return by_member.join(
        by_member.after(loans, later_loans=running_count()), member_names(db)
    ).select(
        "loan_id",
        "member_id",
        (col("later_loans") + 1).alias("history_no"),
        "full_name",
        "item_title",
        "item_type",
        "date_taken_out",
        "due_date",
        "date_returned",
        zeroifnull("fines").alias("fines"),
        "fine_total",
    )


def loans_on_date(db: Database, checkout_date: date) -> DataFrame:
    """Return a single row with the number of loans made on ``checkout_date``."""
    return db.loans.filter(col("date_taken_out") == checkout_date).agg(
        count("*").alias("num_loans")
    )


def count_by_date(loans: DataFrame) -> DataFrame:
    """Count loans per checkout date. Accepts a batch or streaming DataFrame."""
    return loans.groupBy(col("date_taken_out").alias("loan_date")).agg(
        count("*").alias("total_loans")
    )


def open_loan_counts(db: Database) -> DataFrame:
    """Count open loans per member, including members with none."""
    counts = db.loans.filter(is_open()).groupBy("member_id").count()
    return db.members.join(counts, "member_id", "left").select(
        "member_id", zeroifnull("count").alias("open_loans")
    )
