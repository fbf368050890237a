"""Streaming job for payment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from loanshelf.changes import payments
from loanshelf.changes.requests import PAYMENTS, REJECTED_REQUESTS
from loanshelf.functions.money import sum_amounts
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import lookup_by_keys
from loanshelf.schema import AMOUNT, PAYMENT_REQUESTS, TOTAL
from loanshelf.sources.store import TableChange, Snapshot
from loanshelf.streaming.service import CycleContext, StreamJob

PAID_FINES = "paid_fines"


def _process_payments(cycle: CycleContext) -> Snapshot:
    """Stage the table changes for one cycle of payment requests.

    A fine's repaid amount comes from its payment with the highest seq, regardless of arrival order.
    """
    flagged_requests = payments.with_reference_flags(
        cycle.opening, cycle.requests(PAYMENTS)
    )
    decisions = payments.assign_repayment_ids(
        payments.evaluate_payments(flagged_requests),
        cycle.current.highest_id("repayments"),
    )
    repayments = payments.build_repayment_rows(decisions)
    deltas = repayments.select(
        "overdue_fine_id",
        "seq",
        "amount_repaid",
        lit(1).alias("payments"),
        col("amount_repaid").alias("paid_total"),
    )
    previous_totals = lookup_by_keys(
        cycle.current.table_or_empty(PAID_FINES, like=deltas),
        repayments,
        "overdue_fine_id",
    )
    totals = (
        union_all([deltas, previous_totals])
        .groupBy("overdue_fine_id")
        .agg(
            F.max("seq").alias("seq"),
            max_by("amount_repaid", "seq").alias("amount_repaid"),
            F.sum("payments").alias("payments"),
            sum_amounts("paid_total").alias("paid_total"),
        )
    )
    updated_fines = payments.apply_payments_to_fines(
        cycle.opening.overdue_fines, totals
    )
    return cycle.current.stage(
        {
            "repayments": TableChange(append=repayments.drop("seq")),
            "overdue_fines": TableChange(upsert=updated_fines),
            PAID_FINES: TableChange(upsert=totals),
            REJECTED_REQUESTS: TableChange(append=PAYMENTS.refusals(decisions)),
            **cycle.log(PAYMENTS, payments.with_fine_amounts(decisions, updated_fines)),
        }
    )


def paid_fines(snapshot: Snapshot) -> DataFrame:
    """Return the fines credited by the payment stream, with the count and sum of those payments."""
    return snapshot.overdue_fines.join(
        snapshot[PAID_FINES].drop("amount_repaid"), "overdue_fine_id"
    ).select(
        "overdue_fine_id",
        "payments",
        "paid_total",
        col("amount_repaid").try_cast(AMOUNT),
        col("outstanding_balance").cast(TOTAL),
    )


PAYMENT_STREAM = StreamJob(
    "payments", (PAYMENT_REQUESTS,), _process_payments, (PAID_FINES,)
)
