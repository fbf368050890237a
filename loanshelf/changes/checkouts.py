"""Process checkout requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from loanshelf.changes.requests import CHECKOUTS, filter_by_outcome
from loanshelf.changes.workflow import Result
from loanshelf.functions.conditions import first_true_name
from loanshelf.functions.rules import violates_rules
from loanshelf.operators.frames import apply_column_defaults
from loanshelf.operators.joins import skew_safe_join, lookup_by_keys, with_exists_flag
from loanshelf.operators.numbering import with_row_number
from loanshelf.schema import AVAILABLE, CHECKOUT_REQUESTS, LOANS, ON_LOAN
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange


def checkout_rejection_reason() -> Column:
    """Return the reason a request is rejected regardless of item status, or null if it is eligible."""
    return first_true_name(
        {
            "invalid": violates_rules(CHECKOUT_REQUESTS.fields),
            "unknown_member": ~col("is_member"),
        }
    )


def checkout_outcome(is_available: Column) -> Column:
    return coalesce(
        checkout_rejection_reason(),
        when(is_available, "lent").otherwise("not_available"),
    )


def evaluate_checkouts(db: Database, requests: DataFrame) -> DataFrame:
    """Add each request's ``outcome`` and the ``item_status_id`` of its item after the batch.

    An available item is lent to the earliest valid request from a member, so rejected requests do not block later ones.
    """
    flagged = materialize(
        with_exists_flag(requests, db.members, "member_id", "is_member")
    )
    first_valid_seq = F.min(when(checkout_rejection_reason().isNull(), col("seq")))
    first_requests = flagged.groupBy("item_id").agg(first_valid_seq.alias("first_seq"))
    lent_seq = when(col("item_status_id") == AVAILABLE, col("first_seq")).alias(
        "lent_seq"
    )
    items = db.catalog_items.join(first_requests, "item_id").select(
        "item_id", "item_status_id", lent_seq
    )
    return skew_safe_join(flagged, items, "item_id").select(
        *requests.columns,
        checkout_outcome(col("seq") == col("lent_seq")).alias("outcome"),
        when(col("lent_seq").isNotNull(), ON_LOAN)
        .otherwise(col("item_status_id"))
        .alias("item_status_id"),
    )


def assign_loan_ids(evaluated: DataFrame, max_loan_id: int) -> DataFrame:
    return with_row_number(
        evaluated,
        "loan_id",
        order=["seq"],
        after=max_loan_id,
        where=col("outcome") == "lent",
    )


def build_loan_rows(evaluated: DataFrame) -> DataFrame:
    """Build loans from accepted checkouts. A return date is stored as is, without releasing the item or adding fees."""
    return apply_column_defaults(filter_by_outcome(evaluated, "lent"), LOANS)


def build_item_status_updates(
    items: DataFrame, loans: DataFrame, status: int
) -> DataFrame:
    """Return one row per item referenced by ``loans``, with its status set to ``status``."""
    return lookup_by_keys(items, loans, "item_id").withColumn(
        "item_status_id", lit(status)
    )


def checkout_items(db: Database, requests: DataFrame) -> Result:
    """Create a loan for the first valid request per available item, and mark those items as on loan."""
    evaluated = assign_loan_ids(
        evaluate_checkouts(db, requests), db.highest_id("loans")
    )
    loans = build_loan_rows(evaluated)
    changes = {
        "loans": TableChange(append=loans),
        "catalog_items": TableChange(
            upsert=build_item_status_updates(db.catalog_items, loans, ON_LOAN)
        ),
    }
    return Result({CHECKOUTS: evaluated}, changes)


def receipts(log: DataFrame) -> DataFrame:
    """Return log entries with the initial overdue fee of each new loan."""
    fee_field = LOANS.field("overdue_fee")
    initial_fee = when(
        col("outcome") == "lent", lit(fee_field.default).cast(fee_field.type)
    )
    return log.select(
        "seq",
        "outcome",
        "loan_id",
        "member_id",
        "item_id",
        initial_fee.alias(fee_field.name),
        "item_status_id",
    )
