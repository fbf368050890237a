"""Streaming job for checkout requests.

The job stores the current winning request for each item. Each cycle evaluates new requests against only those winners,
using the same rule as the batch operator. A rejected request can never win later, so no other state is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from loanshelf.changes import checkouts
from loanshelf.changes.requests import CHECKOUTS, REJECTED_REQUESTS, filter_by_outcome
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import skew_safe_join, lookup_by_keys
from loanshelf.operators.numbering import with_row_number
from loanshelf.schema import CHECKOUT_REQUESTS, ID, ON_LOAN
from loanshelf.sources.store import TableChange, Snapshot
from loanshelf.streaming.service import CycleContext, StreamJob

WINNING_CHECKOUTS = "winning_checkouts"

_WINNER_COLUMNS = [
    "item_id",
    *(name for name in CHECKOUT_REQUESTS.columns if name != "item_id"),
]


def resolve_competing_checkouts(
    cycle: CycleContext, winners_table: str, kept: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Evaluate new checkout requests together with the previous winners for the same items.

    Return the previous winners, including the id columns listed in ``kept``, and all the evaluated requests.
    """
    new_requests = cycle.requests(CHECKOUTS)
    schema_template = new_requests.withColumns(
        {name: lit(None).cast(ID) for name in kept}
    )
    previous_winners = lookup_by_keys(
        cycle.current.table_or_empty(winners_table, like=schema_template),
        new_requests,
        "item_id",
    )
    return previous_winners, checkouts.evaluate_checkouts(
        cycle.opening, union_all([new_requests, previous_winners.drop(*kept)])
    )


def upsert_winning_checkouts(
    decisions: DataFrame, kept: Sequence[str] = ()
) -> TableChange:
    return TableChange(
        upsert=filter_by_outcome(decisions, "lent").select(*_WINNER_COLUMNS, *kept)
    )


def _process_checkouts(cycle: CycleContext) -> Snapshot:
    """Stage the table changes for one cycle of checkout requests.

    A late-arriving request with a lower seq overwrites the item's loan and reuses its id. The previous winner is
    rejected.
    """
    previous_winners, evaluated = resolve_competing_checkouts(
        cycle, WINNING_CHECKOUTS, kept=["loan_id"]
    )
    existing_loan_ids = previous_winners.select(
        "item_id", lit("lent").alias("outcome"), "loan_id"
    )
    is_new = col("loan_id").isNull()
    decisions = with_row_number(
        skew_safe_join(evaluated, existing_loan_ids, "item_id", "outcome").withColumn(
            "is_new", is_new
        ),
        "new_loan_id",
        order=["seq"],
        after=cycle.current.highest_id("loans"),
        where=(col("outcome") == "lent") & is_new,
    ).withColumn("loan_id", coalesce("loan_id", "new_loan_id"))
    new_loans = checkouts.build_loan_rows(decisions.filter("is_new"))
    return cycle.current.stage(
        {
            "loans": TableChange(
                append=new_loans,
                upsert=checkouts.build_loan_rows(decisions.filter(~col("is_new"))),
            ),
            "catalog_items": TableChange(
                upsert=checkouts.build_item_status_updates(
                    cycle.opening.catalog_items, new_loans, ON_LOAN
                )
            ),
            WINNING_CHECKOUTS: upsert_winning_checkouts(decisions, kept=["loan_id"]),
            REJECTED_REQUESTS: TableChange(append=CHECKOUTS.refusals(decisions)),
            **cycle.log(CHECKOUTS, decisions),
        }
    )


def opened_loans(snapshot: Snapshot) -> DataFrame:
    """Return the loans created by the checkout stream, each with the ``seq`` of its request."""
    loans = snapshot.loans.join(
        snapshot[WINNING_CHECKOUTS].select("loan_id", "seq"), "loan_id"
    )
    return loans.select(
        "item_id",
        "loan_id",
        "seq",
        "member_id",
        "date_taken_out",
        "due_date",
        "date_returned",
        "overdue_fee",
    )


CHECKOUT_STREAM = StreamJob(
    "checkouts", (CHECKOUT_REQUESTS,), _process_checkouts, (WINNING_CHECKOUTS,)
)
