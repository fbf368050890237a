"""Calculate late fees, issue fines and recompute fine balances."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from loanshelf.functions.dates import days_late, is_returned, is_late
from loanshelf.functions.money import DAILY_RATE, assessed_fee, balance_after, late_fee
from loanshelf.operators.joins import (
    skew_safe_semi_join,
    lookup_by_keys,
    with_match_flag,
)
from loanshelf.operators.numbering import with_row_number
from loanshelf.schema import AMOUNT
from loanshelf.sources.database import Database


def with_assessed_fees(loans: DataFrame, daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Recompute ``overdue_fee`` for late returns. Other loans, and those whose fee would overflow, are unchanged."""
    return loans.withColumn("overdue_fee", assessed_fee(daily_rate))


def get_repriced_loans(loans: DataFrame, daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Return only the loans that ``with_assessed_fees`` changes, with their new fees."""
    is_mispriced = is_late() & ~assessed_fee(daily_rate).eqNullSafe(col("overdue_fee"))
    return with_assessed_fees(loans.filter(is_mispriced), daily_rate)


def get_fee_changes(loans: DataFrame, daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Return the late loans whose stored fee is incorrect. ``new_fee`` is null if the correct fee overflows."""
    fee_comparison = loans.filter(is_late()).select(
        "loan_id",
        days_late().alias("days_late"),
        col("overdue_fee").alias("old_fee"),
        late_fee(daily_rate).alias("new_fee"),
    )
    return fee_comparison.filter(
        col("new_fee").isNull() | ~col("new_fee").eqNullSafe(col("old_fee"))
    )


def build_fine_rows(loans: DataFrame, daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Build an unpaid fine equal to the late fee for each loan that has a ``new_fine_id``."""
    amount = late_fee(daily_rate).cast(AMOUNT)
    return loans.filter(col("new_fine_id").isNotNull()).select(
        col("new_fine_id").alias("overdue_fine_id"),
        "loan_id",
        "member_id",
        amount.alias("overdue_fine"),
        lit(0).cast(AMOUNT).alias("amount_repaid"),
        amount.alias("outstanding_balance"),
    )


def build_missing_fines(db: Database, daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Backfill fines for late loans that have none, such as loans entered retroactively. Ids follow loan order."""
    late_loans = db.loans.filter(late_fee(daily_rate).isNotNull()).select(
        "loan_id", "member_id", "due_date", "date_returned"
    )
    unfined_loans = late_loans.join(
        db.overdue_fines.select("loan_id").distinct(), "loan_id", "left_anti"
    )
    numbered = with_row_number(
        unfined_loans,
        "new_fine_id",
        order=["loan_id"],
        after=db.highest_id("overdue_fines"),
    )
    return build_fine_rows(numbered, daily_rate)


def expected_balance() -> Column:
    return balance_after(col("amount_repaid"))


def has_stale_balance() -> Column:
    return col("outstanding_balance") != expected_balance()


def find_stale_fines(fines: DataFrame, loans: DataFrame) -> DataFrame:
    """Find fines on returned ``loans`` whose balance differs from the fine amount minus the amount repaid."""
    stale_fines = fines.filter(has_stale_balance())
    returned_loan_ids = loans.filter(is_returned()).select("loan_id").distinct()
    return skew_safe_semi_join(
        stale_fines,
        lookup_by_keys(returned_loan_ids, stale_fines, "loan_id"),
        "loan_id",
    )


def recompute_balances(fines: DataFrame) -> DataFrame:
    return fines.withColumn("outstanding_balance", expected_balance())


def recompute_stale_balances(fines: DataFrame, stale_fines: DataFrame) -> DataFrame:
    """Return all ``fines``, recomputing the balance of those in ``stale_fines``."""
    balance = when(col("is_stale"), expected_balance()).otherwise(
        col("outstanding_balance")
    )
    flagged = with_match_flag(fines, "is_stale", stale_fines.select("overdue_fine_id"))
    return flagged.withColumn("outstanding_balance", balance).drop("is_stale")


def get_balance_changes(stale_fines: DataFrame) -> DataFrame:
    old_balance = col("outstanding_balance").alias("old_balance")
    return stale_fines.select(
        "overdue_fine_id",
        "loan_id",
        old_balance,
        expected_balance().alias("new_balance"),
    )
