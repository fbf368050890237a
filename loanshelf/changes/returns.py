"""Process return requests and the resulting updates to loans, fines and item statuses."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when

from loanshelf.changes import fees
from loanshelf.changes.checkouts import build_item_status_updates
from loanshelf.changes.requests import RETURNS, filter_by_outcome
from loanshelf.changes.workflow import Result
from loanshelf.functions.conditions import first_true_name
from loanshelf.functions.dates import is_returned, is_late, is_open
from loanshelf.functions.money import DAILY_RATE, late_fee, sum_amounts
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import (
    skew_safe_join,
    prefilter_by_keys,
    lookup_by_keys,
    with_match_flag,
)
from loanshelf.operators.numbering import with_row_number
from loanshelf.schema import AVAILABLE, LOANS
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange


def select_loan_details(loans: DataFrame) -> DataFrame:
    """Prepare loans for a join with requests that have their own ``date_returned`` column."""
    return loans.withColumn("was_open", is_open()).drop("date_returned")


def get_fined_loan_ids(db: Database, requests: DataFrame) -> DataFrame:
    """Return the requested loan ids that already have a stored fine. These loans are never fined again."""
    fined_loan_ids = prefilter_by_keys(
        db.overdue_fines.select("loan_id"), requests, "loan_id"
    )
    return lookup_by_keys(fined_loan_ids.distinct(), requests, "loan_id")


def return_rejection_reason(daily_rate: Decimal = DAILY_RATE) -> Column:
    """Return the rejection reason for a request joined to its loan, or null if it is valid.

    ``too_late`` means the fee would overflow the fee column.
    """
    return first_true_name(
        {
            "missing_date": col("date_returned").isNull(),
            "unknown_loan": col("due_date").isNull(),
            "too_late": is_late() & late_fee(daily_rate).isNull(),
        }
    )


def releases_item() -> Column:
    """True if the return closes an open loan with a real return date, which releases its item.

    Correcting a closed loan must not release the item, as it may be on loan again.
    """
    return col("was_open") & is_returned()


def evaluate_returns(
    requests: DataFrame, loans: DataFrame, daily_rate: Decimal = DAILY_RATE
) -> DataFrame:
    """Join ``requests`` to the ``loans`` they reference and add each request's ``outcome``.

    The latest valid request per loan is marked ``returned``, and earlier valid requests are marked
    ``superseded``. ``overdue_fee`` is the loan's fee given the requested return date.
    """
    validated = skew_safe_join(
        requests, select_loan_details(loans), "loan_id"
    ).withColumn("refusal", return_rejection_reason(daily_rate))
    latest_valid = (
        validated.filter(col("refusal").isNull())
        .groupBy("loan_id")
        .agg(F.max("seq").alias("seq"))
    )
    outcome = coalesce(
        "refusal", when(col("decides"), "returned").otherwise("superseded")
    )
    outcomes = with_match_flag(
        validated, "decides", latest_valid.select("seq")
    ).withColumn("outcome", outcome)
    return fees.with_assessed_fees(outcomes, daily_rate).drop("refusal", "decides")


def record_returns(
    db: Database, requests: DataFrame, daily_rate: Decimal = DAILY_RATE
) -> Result:
    """Set return dates, compute late fees, issue fines, refresh balances and release items.

    Fees are recomputed for every late loan in the table, but only loans returned in this batch are fined. An
    existing fine keeps its amount when the return date is corrected.
    """
    requested_loans = with_match_flag(
        lookup_by_keys(db.loans, requests, "loan_id"),
        "is_fined",
        get_fined_loan_ids(db, requests),
    )
    outcomes = with_row_number(
        evaluate_returns(
            requests, materialize(requested_loans.hint("rebalance")), daily_rate
        ),
        "new_fine_id",
        order=["seq"],
        after=db.highest_id("overdue_fines"),
        where=(col("outcome") == "returned") & is_late() & ~col("is_fined"),
    )
    accepted_returns = filter_by_outcome(outcomes, "returned")
    repriced_loans = fees.get_repriced_loans(db.loans, daily_rate).join(
        accepted_returns.select("loan_id"), "loan_id", "left_anti"
    )
    changes = {
        "loans": TableChange(
            upsert=union_all([accepted_returns.select(LOANS.columns), repriced_loans])
        ),
        "overdue_fines": TableChange(
            append=fees.build_fine_rows(accepted_returns, daily_rate),
            upsert=fees.recompute_balances(
                fees.find_stale_fines(db.overdue_fines, accepted_returns)
            ),
        ),
        "catalog_items": TableChange(
            upsert=build_item_status_updates(
                db.catalog_items, accepted_returns.filter(releases_item()), AVAILABLE
            )
        ),
    }
    return Result({RETURNS: outcomes}, changes)


def receipts(db: Database, log: DataFrame) -> DataFrame:
    """Build one row per returned loan in ``log``, with its stored fine balance and item status."""
    accepted_returns = filter_by_outcome(log, "returned")
    loans = accepted_returns.groupBy("loan_id", "item_id").agg(
        *(max_by(name, "seq").alias(name) for name in ("date_returned", "overdue_fee")),
        F.max("new_fine_id").alias("new_fine_id"),
    )
    balances = db.overdue_fines.groupBy("loan_id").agg(
        sum_amounts("outstanding_balance").alias("fine_balance")
    )
    loans = loans.join(
        lookup_by_keys(balances, accepted_returns, "loan_id"), "loan_id", "left"
    )
    return skew_safe_join(
        loans, lookup_by_keys(db.catalog_items, accepted_returns, "item_id"), "item_id"
    ).select(
        "loan_id",
        "date_returned",
        "overdue_fee",
        "new_fine_id",
        "fine_balance",
        "item_status_id",
    )
