"""Record payments and apply them to fines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, zeroifnull

from loanshelf.changes.requests import PAYMENTS, filter_by_outcome
from loanshelf.changes.workflow import Result
from loanshelf.functions.conditions import first_true_name
from loanshelf.functions.money import balance_after
from loanshelf.functions.rules import violates_rules
from loanshelf.operators.joins import (
    skew_safe_join,
    prefilter_by_keys,
    lookup_by_keys,
    with_match_flag,
    with_exists_flag,
)
from loanshelf.operators.numbering import with_row_number
from loanshelf.schema import AMOUNT, OVERDUE_FINES, REPAYMENT_METHODS, REPAYMENTS, TOTAL
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange


def with_reference_flags(db: Database, requests: DataFrame) -> DataFrame:
    """Add ``is_member`` and ``is_fine``, indicating whether the referenced member and fine exist."""
    fines = prefilter_by_keys(db.overdue_fines, requests, "overdue_fine_id")
    existing_fine_ids = lookup_by_keys(fines, requests, "overdue_fine_id").select(
        "overdue_fine_id"
    )
    return with_match_flag(
        with_exists_flag(requests, db.members, "member_id", "is_member"),
        "is_fine",
        existing_fine_ids,
    )


def evaluate_payments(flagged: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each request in the output of ``with_reference_flags``.

    The sign, amount, date and payer are not checked for plausibility; ``quality.reconciliation`` finds anomalies later.
    """
    outcome = first_true_name(
        {
            "invalid": violates_rules(REPAYMENTS.value_fields, except_for="reference"),
            "unknown_member": ~col("is_member"),
            "unknown_fine": ~col("is_fine"),
            "unknown_method": ~col("repayment_method_id").isin(*REPAYMENT_METHODS),
        },
        otherwise="recorded",
    )
    return flagged.withColumn("outcome", outcome).drop("is_member", "is_fine")


def assign_repayment_ids(evaluated: DataFrame, max_repayment_id: int) -> DataFrame:
    is_recorded = col("outcome") == "recorded"
    return with_row_number(
        evaluated,
        "repayment_id",
        order=["seq"],
        after=max_repayment_id,
        where=is_recorded,
    )


def build_repayment_rows(evaluated: DataFrame) -> DataFrame:
    """Convert the recorded requests to repayment rows, keeping the ``seq`` of each request."""
    recorded = filter_by_outcome(evaluated, "recorded").withColumn(
        "amount_repaid", col("amount_repaid").try_cast(AMOUNT)
    )
    return recorded.select(*REPAYMENTS.columns, "seq")


def with_repaid_amount(fines: DataFrame, amount_repaid: Column) -> DataFrame:
    """Set ``amount_repaid`` on each fine and recompute its outstanding balance."""
    updated_fines = fines.withColumns(
        {
            "amount_repaid": amount_repaid,
            "outstanding_balance": balance_after(amount_repaid),
        }
    )
    return updated_fines.select(OVERDUE_FINES.columns)


def apply_payments_to_fines(
    fines: DataFrame, payments: DataFrame, cumulative: bool = False
) -> DataFrame:
    """Return the fines updated by ``payments``. The latest one overwrites the repaid amount, unless ``cumulative``."""
    if cumulative:
        payment_agg = F.sum("amount_repaid")
        amount_repaid = (col("amount_repaid") + col("paid")).cast(TOTAL)
    else:
        payment_agg = max_by("amount_repaid", "seq")
        amount_repaid = col("paid")
    paid_per_fine = payments.groupBy("overdue_fine_id").agg(payment_agg.alias("paid"))
    return with_repaid_amount(
        prefilter_by_keys(fines, payments, "overdue_fine_id").join(
            paid_per_fine, "overdue_fine_id"
        ),
        amount_repaid,
    )


def with_fine_amounts(evaluated: DataFrame, updated_fines: DataFrame) -> DataFrame:
    """Add ``fine_repaid`` and ``fine_balance`` to each recorded payment, as of the end of the batch."""
    amounts = updated_fines.select(
        "overdue_fine_id",
        lit("recorded").alias("outcome"),
        col("amount_repaid").cast(TOTAL).alias("fine_repaid"),
        col("outstanding_balance").alias("fine_balance"),
    )
    return skew_safe_join(evaluated, amounts, "overdue_fine_id", "outcome")


def record_repayments(
    db: Database, requests: DataFrame, cumulative: bool = False
) -> Result:
    """Append valid payments and apply them to their fines. Rejected requests do not affect any fine."""
    evaluated = assign_repayment_ids(
        evaluate_payments(with_reference_flags(db, requests)),
        db.highest_id("repayments"),
    )
    payments = build_repayment_rows(evaluated)
    updated_fines = materialize(
        apply_payments_to_fines(db.overdue_fines, payments, cumulative)
    )
    changes = {
        "repayments": TableChange(append=payments.drop("seq")),
        "overdue_fines": TableChange(upsert=updated_fines),
    }
    return Result({PAYMENTS: with_fine_amounts(evaluated, updated_fines)}, changes)


def receipts(log: DataFrame) -> DataFrame:
    """Return log entries with ``fine_repaid`` cast to ``AMOUNT``. Assumes non-cumulative payments, which always fit."""
    return log.withColumn("fine_repaid", col("fine_repaid").cast(AMOUNT))


def build_fine_receipts(db: Database, log: DataFrame) -> DataFrame:
    """Return every fine with the number of logged payments applied to it."""
    payment_counts = (
        filter_by_outcome(log, "recorded").groupBy("overdue_fine_id").count()
    )
    return db.overdue_fines.join(payment_counts, "overdue_fine_id", "left").select(
        "overdue_fine_id",
        zeroifnull("count").alias("payments"),
        col("amount_repaid").cast(TOTAL),
        col("outstanding_balance").cast(TOTAL),
    )
