"""Streaming job for return requests, including the resulting fines and item status updates.

The job stores the current winning return for each loan, which a request with a higher seq can still supersede. All
changes are therefore recomputed from the loan's state in the opening snapshot and overwrite those of earlier cycles.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from loanshelf.changes import fees, returns
from loanshelf.changes.requests import REJECTED_REQUESTS, RETURNS, filter_by_outcome
from loanshelf.functions.dates import is_returned, is_late
from loanshelf.functions.money import DAILY_RATE
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import lookup_by_keys, with_match_flag
from loanshelf.operators.numbering import with_row_number
from loanshelf.schema import AMOUNT, AVAILABLE, ID, LOANS, RETURN_REQUESTS
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange, Snapshot
from loanshelf.streaming.service import CycleContext, StreamJob

DECIDING_RETURNS = "deciding_returns"


def return_stream(daily_rate: Decimal = DAILY_RATE) -> StreamJob:
    """Build the returns job. Loans, fines and items are committed together, so a logged return is fully applied."""
    return StreamJob(
        "returns",
        (RETURN_REQUESTS,),
        partial(_process_returns, daily_rate),
        (DECIDING_RETURNS,),
    )


def _process_returns(daily_rate: Decimal, cycle: CycleContext) -> Snapshot:
    """Apply the winning return for each loan that has a new request.

    The first cycle of a turn also recalculates the fees of all other late loans.
    """
    decisions = _resolve_return_requests(cycle, daily_rate)
    returned = filter_by_outcome(decisions, "returned").withColumn(
        "frees_item", returns.releases_item()
    )
    winning_returns = returned.select(
        "loan_id",
        "seq",
        "requested_at",
        "date_returned",
        "item_id",
        "frees_item",
        "fine_id",
    )
    loans = returned.select(LOANS.columns)
    if cycle.opens_turn:
        loans = union_all(
            [
                loans,
                fees.get_repriced_loans(cycle.opening.loans, daily_rate).join(
                    loans, "loan_id", "left_anti"
                ),
            ]
        )
    changes = {
        "loans": TableChange(upsert=loans),
        "overdue_fines": _build_fine_change(cycle.opening, returned, daily_rate),
        DECIDING_RETURNS: (
            TableChange(replace=winning_returns)
            if cycle.opens_turn
            else TableChange(upsert=winning_returns)
        ),
        REJECTED_REQUESTS: TableChange(append=RETURNS.refusals(decisions)),
        **cycle.log(RETURNS, decisions),
    }
    if "catalog_items" in cycle.current:
        changes["catalog_items"] = _build_item_change(cycle, winning_returns)
    return cycle.current.stage(changes)


def _resolve_return_requests(cycle: CycleContext, daily_rate: Decimal) -> DataFrame:
    """Evaluate new return requests together with the previous winners for the same loans.

    A loan keeps its first assigned ``fine_id``, even if the fine is later deleted.
    """
    requests = cycle.requests(RETURNS)
    fined_loan_ids = returns.get_fined_loan_ids(cycle.opening, requests)
    loans = with_match_flag(
        lookup_by_keys(cycle.opening.loans, requests, "loan_id"),
        "is_fined",
        fined_loan_ids,
    )
    if cycle.opens_turn:
        loans = loans.withColumn("kept_id", lit(None).cast(ID))
    else:
        previous_winners = lookup_by_keys(
            cycle.current[DECIDING_RETURNS], requests, "loan_id"
        )
        loans = loans.join(
            previous_winners.select("loan_id", col("fine_id").alias("kept_id")),
            "loan_id",
            "left",
        )
        requests = union_all([requests, previous_winners.select(requests.columns)])

    evaluated = returns.evaluate_returns(
        requests, materialize(loans.hint("rebalance")), daily_rate
    )
    needs_fine = (col("outcome") == "returned") & is_late() & ~col("is_fined")
    max_fine_id = cycle.current.highest_id("overdue_fines")
    fine_id = coalesce("kept_id", "fresh_id")
    numbered = with_row_number(
        evaluated,
        "fresh_id",
        ["seq"],
        max_fine_id,
        where=needs_fine & col("kept_id").isNull(),
    )
    return numbered.withColumns(
        {"fine_id": fine_id, "new_fine_id": when(needs_fine, fine_id)}
    )


def _build_fine_change(
    opening: Snapshot, returned: DataFrame, daily_rate: Decimal
) -> TableChange:
    """Build the inserts, upserts and deletes for the fines table.

    A corrected return updates or deletes a fine issued in this turn. A correction to the blank date restores the
    balances from the opening snapshot.
    """
    has_existing_fine_id = col("kept_id").isNotNull()
    stale_fines = opening.overdue_fines.filter(fees.has_stale_balance())
    balance = when(is_returned(), fees.expected_balance()).otherwise(
        col("outstanding_balance")
    )
    fines_with_dates = stale_fines.join(
        returned.select("loan_id", "date_returned"), "loan_id"
    )
    refreshed_fines = fines_with_dates.withColumn("outstanding_balance", balance)
    return TableChange(
        append=fees.build_fine_rows(returned.filter(~has_existing_fine_id), daily_rate),
        upsert=union_all(
            [
                fees.build_fine_rows(returned.filter(has_existing_fine_id), daily_rate),
                refreshed_fines.drop("date_returned"),
            ]
        ),
        delete=returned.filter(has_existing_fine_id & ~is_late()).select(
            col("kept_id").alias("overdue_fine_id")
        ),
    )


def _build_item_change(cycle: CycleContext, winning_returns: DataFrame) -> TableChange:
    """Build the status upserts for the items affected by this cycle's returns.

    If a correction to the blank date leaves no loan releasing an item, it reverts to its opening snapshot status.
    """
    other_returns = cycle.current.table_or_empty(
        DECIDING_RETURNS, like=winning_returns
    ).join(winning_returns, "loan_id", "left_anti")
    affected_items = lookup_by_keys(
        cycle.opening.catalog_items, winning_returns, "item_id"
    )
    items = _with_releasing_loan_count(
        affected_items, union_all([winning_returns, other_returns])
    )
    status = when(col("releasing_loans") > 0, AVAILABLE).otherwise(
        col("item_status_id")
    )
    return TableChange(
        upsert=items.withColumn("item_status_id", status).drop("releasing_loans")
    )


def _with_releasing_loan_count(
    items: DataFrame, winning_returns: DataFrame
) -> DataFrame:
    counts = winning_returns.filter("frees_item").groupBy("item_id").count()
    return (
        items.join(counts, "item_id", "left")
        .withColumn("releasing_loans", zeroifnull("count"))
        .drop("count")
    )


def issued_fines(snapshot: Snapshot) -> DataFrame:
    """Return the fines issued in the stream's latest turn and not since deleted, each with its loan's return date."""
    return_dates = snapshot[DECIDING_RETURNS].select(
        col("fine_id").alias("overdue_fine_id"), "date_returned"
    )
    return snapshot.overdue_fines.join(return_dates, "overdue_fine_id").select(
        "loan_id",
        "overdue_fine_id",
        "member_id",
        "date_returned",
        *(
            col(name).try_cast(AMOUNT)
            for name in ("overdue_fine", "amount_repaid", "outstanding_balance")
        ),
    )


def item_releases(snapshot: Snapshot) -> DataFrame:
    """Return each item's status and the number of loans that released it in the stream's latest turn."""
    return _with_releasing_loan_count(
        snapshot.catalog_items.select("item_id", "item_status_id"),
        snapshot[DECIDING_RETURNS],
    )
