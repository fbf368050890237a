"""Cross-table reconciliation checks for rows that satisfy all declared constraints but conflict with related data."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from loanshelf.changes.fees import has_stale_balance
from loanshelf.functions.conditions import all_true_names, any_of, is_true
from loanshelf.functions.dates import as_of_timestamp, days_late, is_open
from loanshelf.functions.money import (
    DAILY_RATE,
    cast_to_total,
    balance_after,
    fee_for_days,
)
from loanshelf.operators.joins import skew_safe_join
from loanshelf.operators.ordered import OrderedGroups, running_max, running_sum
from loanshelf.schema import AVAILABLE, LOST, ON_LOAN, OVERDUE, REPAYMENTS
from loanshelf.sources.database import Database


def reconcile_item_status(db: Database, as_of: datetime | None = None) -> DataFrame:
    """Return items whose stored status differs from the status derived from their loans at ``as_of`` (default: now)."""
    loans_by_item = db.loans.filter(is_open()).groupBy("item_id")
    open_loans = loans_by_item.agg(
        count("*").alias("count"), F.min("due_date").alias("earliest_due")
    )
    expected_status = (
        when((col("item_status_id") == LOST) | col("date_removed").isNotNull(), LOST)
        .when(col("earliest_due") < as_of_timestamp(as_of), OVERDUE)
        .when(col("earliest_due").isNotNull(), ON_LOAN)
        .otherwise(AVAILABLE)
    )
    items = db.catalog_items.join(open_loans, "item_id", "left").select(
        "item_id",
        col("item_status_id").alias("stored_status"),
        expected_status.alias("expected_status"),
        zeroifnull("count").alias("open_loans"),
        "earliest_due",
    )
    return items.filter(col("stored_status") != col("expected_status"))


def reconcile_fines(db: Database, daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Return fines inconsistent with their loan or payments, with the failed checks and the recomputed balance."""
    first_fines = db.overdue_fines.groupBy("loan_id").agg(
        F.min("overdue_fine_id").alias("first_fine_id")
    )
    loans = db.loans.select(
        "loan_id",
        col("member_id").alias("borrower_id"),
        fee_for_days(greatest(days_late(), lit(0)), daily_rate).alias("right_amount"),
    )
    totals = db.repayments.groupBy("overdue_fine_id").agg(
        F.sum("amount_repaid").alias("paid_total")
    )
    fines = db.overdue_fines.join(totals, "overdue_fine_id", "left").withColumn(
        "paid_total", cast_to_total("paid_total")
    )
    failed_checks = all_true_names(
        {
            "amount": col("overdue_fine") != col("right_amount"),
            "balance": has_stale_balance(),
            "double": col("overdue_fine_id") > col("first_fine_id"),
            "member": col("member_id") != col("borrower_id"),
            "no_loan": col("borrower_id").isNull(),
            "repaid": col("amount_repaid") != col("paid_total"),
        }
    )
    return (
        skew_safe_join(fines, first_fines.join(loans, "loan_id", "left"), "loan_id")
        .select(
            "overdue_fine_id",
            failed_checks.alias("findings"),
            "paid_total",
            balance_after(col("paid_total")).alias("true_balance"),
        )
        .filter(col("findings") != "")
    )


def suspect_repayments(db: Database) -> DataFrame:
    """Return stored payments that fail checks not enforced when a payment is recorded, with one flag per check."""
    by_fine = OrderedGroups(
        db.repayments, keys=["overdue_fine_id"], order=["repayment_id"]
    )
    payments = by_fine.before(by_fine.rows, paid_before=running_sum("amount_repaid"))

    value_cols = [field.name for field in REPAYMENTS.value_fields]
    entry_counts = db.repayments.groupBy(*value_cols).agg(
        F.min("repayment_id").alias("first_id"), count("*").alias("entries")
    )
    fines = db.overdue_fines.select(
        "overdue_fine_id",
        "loan_id",
        col("member_id").alias("debtor_id"),
        "overdue_fine",
    )
    fines = fines.join(db.loans.select("loan_id", "date_returned"), "loan_id", "left")
    flags = {
        "not_positive": col("amount_repaid") <= 0,
        "entered_twice": col("repayment_id") > col("first_id"),
        "other_payer": col("member_id") != col("debtor_id"),
        "before_return": col("repayment_date") < col("date_returned"),
        "overpaid": col("paid_before") + col("amount_repaid") > col("overdue_fine"),
    }
    return (
        skew_safe_join(
            by_fine.join(payments, fines, "left"),
            entry_counts.filter(col("entries") > 1),
            *value_cols,
        )
        .filter(any_of(flags.values()))
        .select(
            "repayment_id", *(is_true(flag).alias(name) for name, flag in flags.items())
        )
    )


def overlapping_loans(db: Database) -> DataFrame:
    """Return loans that started before an earlier loan of the same item ended, with the earlier loan that ends last.

    A running maximum avoids a pairwise self-join: if any earlier loan overlaps, so does the one with the latest
    return date.
    """
    by_item = OrderedGroups(
        db.loans, keys=["item_id"], order=["date_taken_out", "loan_id"]
    )
    # Take the bitwise complement of the id so that the maximum breaks ties by lowest id.
    end_key = struct(
        is_open().alias("is_open"),
        "date_returned",
        bitwise_not("loan_id").alias("not_id"),
        "member_id",
    )
    loans = by_item.before(by_item.rows, blocker=running_max(end_key))
    return loans.filter(
        col("blocker.is_open") | (col("blocker.date_returned") > col("date_taken_out"))
    ).select(
        "loan_id",
        "item_id",
        bitwise_not("blocker.not_id").alias("blocking_loan_id"),
        (col("blocker.member_id") == col("member_id")).alias("same_member"),
    )
