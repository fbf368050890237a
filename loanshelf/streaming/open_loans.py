"""Open loan counts per member, maintained incrementally from the checkout and return streams.

Counts are computed from the stored loans on the first run, and again after another job changes the tables. Each cycle
then updates the affected members with deltas from the requests that no job has applied yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from loanshelf.changes.requests import RETURNS, filter_by_outcome
from loanshelf.changes.returns import return_rejection_reason
from loanshelf.functions.dates import is_open
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import skew_safe_join, lookup_by_keys
from loanshelf.operators.parallel import map_concurrently
from loanshelf.reports.loans import open_loan_counts
from loanshelf.schema import CHECKOUT_REQUESTS, RETURN_REQUESTS
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange, Snapshot
from loanshelf.streaming.checkouts import (
    resolve_competing_checkouts,
    upsert_winning_checkouts,
)
from loanshelf.streaming.service import CycleContext, StreamRole, StreamJob

OPEN_LOAN_COUNTS = "open_loan_counts"
COUNTED_CHECKOUTS = "counted_checkouts"
CLOSED_LOANS = "closed_loans"


def _newly_closed(cycle: CycleContext) -> DataFrame:
    """Return the loans that were open in the opening snapshot and receive their first valid return in this cycle."""
    new_requests = cycle.requests(RETURNS)
    open_loans = cycle.opening.loans.filter(is_open()).select(
        "loan_id", "member_id", "due_date"
    )
    requests = skew_safe_join(
        new_requests, lookup_by_keys(open_loans, new_requests, "loan_id"), "loan_id"
    )
    returned_loans = (
        requests.filter(return_rejection_reason().isNull())
        .select("loan_id", "member_id")
        .distinct()
    )
    already_closed = lookup_by_keys(
        cycle.current.table_or_empty(CLOSED_LOANS, like=returned_loans),
        new_requests,
        "loan_id",
    )
    return returned_loans.join(already_closed, "loan_id", "left_anti")


def _loan_count_deltas(df: DataFrame, opened: int = 0, closed: int = 0) -> DataFrame:
    return df.select(
        "member_id", lit(opened).alias("opened"), lit(closed).alias("closed")
    )


def _apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("member_id").agg(
        F.sum("opened").alias("more"), F.sum("closed").alias("fewer")
    )
    opened_delta = zeroifnull("more")
    closed_delta = zeroifnull("fewer")
    return counts.join(totals, "member_id", "left").select(
        "member_id",
        (col("opened") + opened_delta).alias("opened"),
        (col("closed") + closed_delta).alias("closed"),
        (col("open_loans") + opened_delta - closed_delta).alias("open_loans"),
    )


def _process_open_loans(cycle: CycleContext) -> Snapshot:
    """Update the open loan counts from one cycle of checkouts and returns.

    For each requested item, the previous winning checkout is subtracted and the new winner is added. They are often
    the same request.
    """
    previous_winners, evaluated = resolve_competing_checkouts(cycle, COUNTED_CHECKOUTS)
    decisions = [filter_by_outcome(evaluated, "lent"), _newly_closed(cycle)]
    winners, closed_loans = map_concurrently(
        cycle.current.spark, materialize, decisions
    )
    deltas = union_all(
        [
            _loan_count_deltas(winners.filter(is_open()), opened=1),
            _loan_count_deltas(previous_winners.filter(is_open()), opened=-1),
            _loan_count_deltas(closed_loans, closed=1),
        ]
    )
    if OPEN_LOAN_COUNTS in cycle.current:
        affected_counts = lookup_by_keys(
            cycle.current[OPEN_LOAN_COUNTS], deltas, "member_id"
        )
        counts_change = TableChange(upsert=_apply_count_deltas(affected_counts, deltas))
    else:
        initial_counts = open_loan_counts(cycle.opening).withColumns(
            {"opened": lit(0), "closed": lit(0)}
        )
        counts_change = TableChange(replace=_apply_count_deltas(initial_counts, deltas))
    return cycle.current.stage(
        {
            OPEN_LOAN_COUNTS: counts_change,
            COUNTED_CHECKOUTS: upsert_winning_checkouts(winners),
            CLOSED_LOANS: TableChange(append=closed_loans),
        }
    )


OPEN_LOAN_STREAM = StreamJob(
    OPEN_LOAN_COUNTS,
    (CHECKOUT_REQUESTS, RETURN_REQUESTS),
    _process_open_loans,
    (OPEN_LOAN_COUNTS, COUNTED_CHECKOUTS, CLOSED_LOANS),
    StreamRole.READS_TABLES,
)
