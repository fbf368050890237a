"""Move old, settled loans and their fines and payments from the active tables to archive tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from loanshelf.functions.dates import is_returned
from loanshelf.functions.money import cast_to_total
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange

SETTLED_LOANS = "settled_loans"
SETTLED_FINES = "settled_fines"
SETTLED_REPAYMENTS = "settled_repayments"


def archive_settled_loans(db: Database, cutoff: date) -> dict[str, TableChange]:
    """Archive loans returned before ``cutoff`` whose fines, if any, all have a balance of exactly zero."""
    unsettled_loan_ids = (
        db.overdue_fines.filter(col("outstanding_balance") != 0)
        .select("loan_id")
        .distinct()
    )
    old_loans = db.loans.filter(is_returned() & (col("date_returned") < cutoff))
    loans = materialize(old_loans.join(unsettled_loan_ids, "loan_id", "left_anti"))
    fines = materialize(
        db.overdue_fines.join(loans, "loan_id", "left_semi").select(
            db.overdue_fines.columns
        )
    )
    payments = materialize(
        db.repayments.join(fines, "overdue_fine_id", "left_semi").select(
            db.repayments.columns
        )
    )
    return {
        "loans": TableChange(delete=loans),
        "overdue_fines": TableChange(delete=fines),
        "repayments": TableChange(delete=payments),
        SETTLED_LOANS: TableChange(append=loans),
        SETTLED_FINES: TableChange(append=fines),
        SETTLED_REPAYMENTS: TableChange(append=payments),
    }


def summarize_archived_loans(db: Database) -> DataFrame:
    """Return each archived loan with the count and total amount of its fines and payments."""
    payment_totals = db[SETTLED_REPAYMENTS].groupBy("overdue_fine_id")
    payment_totals = payment_totals.agg(
        count("*").alias("payments"), F.sum("amount_repaid").alias("paid")
    )
    fine_totals = (
        db[SETTLED_FINES]
        .join(payment_totals, "overdue_fine_id", "left")
        .groupBy("loan_id")
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("payments", "overdue_fine", "paid")
    )
    fine_totals = fine_totals.agg(count("*").alias("fines"), *sum_exprs)
    return (
        db[SETTLED_LOANS]
        .join(fine_totals, "loan_id", "left")
        .select(
            "loan_id",
            "member_id",
            "item_id",
            "date_returned",
            zeroifnull("fines").alias("fines"),
            zeroifnull("payments").alias("payments"),
            cast_to_total("overdue_fine").alias("fine_total"),
            cast_to_total("paid").alias("paid_total"),
        )
    )
