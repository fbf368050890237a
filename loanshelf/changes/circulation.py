"""Replay checkouts and returns in arrival order, so an item can be returned and lent again within one batch."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from loanshelf.changes import fees
from loanshelf.changes.checkouts import (
    checkout_outcome,
    checkout_rejection_reason,
    build_loan_rows,
    assign_loan_ids,
)
from loanshelf.changes.requests import CHECKOUTS, RETURNS, filter_by_outcome
from loanshelf.changes.returns import (
    get_fined_loan_ids,
    releases_item,
    select_loan_details,
    return_rejection_reason,
)
from loanshelf.changes.workflow import Result
from loanshelf.functions.dates import is_late
from loanshelf.functions.money import DAILY_RATE, late_fee
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import (
    skew_safe_join,
    prefilter_by_keys,
    lookup_by_keys,
    with_match_flag,
    with_exists_flag,
)
from loanshelf.operators.numbering import with_row_number
from loanshelf.operators.ordered import OrderedGroups
from loanshelf.schema import (
    AVAILABLE,
    CATALOG_ITEMS,
    CHECKOUT_REQUESTS,
    FEE,
    LOANS,
    ON_LOAN,
)
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange

# Break ties on seq by ordering releases before checkouts.
_EVENT_ORDER = ["seq", "is_checkout"]


def _events(df: DataFrame, is_checkout: bool) -> DataFrame:
    return df.select("item_id", "seq", lit(is_checkout).alias("is_checkout"))


def evaluate_checkouts_in_order(checkouts: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``freed_by_seq`` to checkout requests, given the returns that release an item.

    ``checkouts`` must include ``is_member`` and the item's initial ``item_status_id`` (null for an unknown item).
    An item is always unavailable after a valid request, whether or not that request succeeds. Each request therefore
    depends only on the previous event: it succeeds if that event is a release, or if there is none and the item is
    initially available. This allows a window function to be used instead of a loop.
    """
    events = checkouts.withColumn("is_checkout", lit(True)).unionByName(
        _events(releases, is_checkout=False), allowMissingColumns=True
    )
    status = col("item_status_id")
    previous = col("previous")
    affects_item = ~col("is_checkout") | (
        checkout_rejection_reason().isNull() & status.isNotNull()
    )
    item_groups = OrderedGroups(
        materialize(events), keys=["item_id"], order=_EVENT_ORDER
    )
    events = item_groups.before(
        item_groups.rows, previous=item_groups.latest(where=affects_item)
    )

    is_available = status.isNotNull() & coalesce(
        ~previous["is_checkout"], status == AVAILABLE
    )
    evaluated = events.filter("is_checkout").withColumn(
        "outcome", checkout_outcome(is_available)
    )
    freed_by_seq = when(col("outcome") == "lent", previous["seq"])
    return evaluated.select(
        *CHECKOUT_REQUESTS.columns, "outcome", freed_by_seq.alias("freed_by_seq")
    )


def get_final_item_statuses(
    items: DataFrame, accepted_checkouts: DataFrame, releases: DataFrame
) -> DataFrame:
    """Return the items that were lent or released, each with its status after its latest event."""
    events = union_all(
        [
            _events(accepted_checkouts, is_checkout=True),
            _events(releases, is_checkout=False),
        ]
    )
    latest_events = events.groupBy("item_id").agg(
        F.max(struct(*_EVENT_ORDER))["is_checkout"].alias("is_out")
    )
    status = when(col("is_out"), ON_LOAN).otherwise(AVAILABLE)
    affected_items = prefilter_by_keys(items, events, "item_id").join(
        latest_events, "item_id"
    )
    return affected_items.withColumn("item_status_id", status).select(
        CATALOG_ITEMS.columns
    )


def evaluate_returns_in_order(
    returns: DataFrame, max_fine_id: int, daily_rate: Decimal
) -> DataFrame:
    """Evaluate return requests as if they were processed sequentially.

    ``returns`` must include the ``select_loan_details`` columns and ``is_fined``. Every valid return is accepted. Only
    a loan's first return can have ``was_open`` set, and its first late return creates a fine if it has none.
    """
    evaluated = returns.withColumn(
        "outcome", coalesce(return_rejection_reason(daily_rate), lit("returned"))
    )
    first_returns = (
        filter_by_outcome(evaluated, "returned")
        .groupBy("loan_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min(when(is_late(), col("seq"))).alias("first_late_seq"),
        )
    )
    exploded_seq = explode(array_distinct(array("first_seq", "first_late_seq"))).alias(
        "seq"
    )
    evaluated = evaluated.join(
        first_returns.select(exploded_seq, "first_seq", "first_late_seq"), "seq", "left"
    )
    was_open = col("was_open") & (col("seq") == col("first_seq"))
    return with_row_number(
        fees.with_assessed_fees(evaluated, daily_rate).withColumn("was_open", was_open),
        "new_fine_id",
        order=["seq"],
        after=max_fine_id,
        where=(col("seq") == col("first_late_seq")) & ~col("is_fined"),
    )


def build_loan_change(
    existing_loans: DataFrame,
    accepted_checkouts: DataFrame,
    accepted_returns: DataFrame,
    daily_rate: Decimal,
) -> TableChange:
    """Build the appends and upserts to the loans table for the accepted checkouts and returns.

    Each loan keeps its last return date and the fee from its last late return. Every return also reprices all loans
    that are late at that point, including loans created earlier in the batch with a late return date.
    """
    first_seq, last_seq = map(
        lit, accepted_returns.agg(F.min("seq"), F.max("seq")).first()
    )
    latest_returns = accepted_returns.groupBy("loan_id").agg(
        max_by("date_returned", "seq").alias("last_date"),
        max_by("overdue_fee", when(is_late(), col("seq"))).alias("last_late_fee"),
        (F.min("seq") > first_seq).alias("was_repriced"),
    )
    initial_fee = zeroifnull(when(col("seq") < last_seq, late_fee(daily_rate))).cast(
        FEE
    )
    new_loans = build_loan_rows(
        accepted_checkouts.withColumn("overdue_fee", initial_fee)
    )
    fee = coalesce(
        "last_late_fee", when(col("was_repriced"), late_fee(daily_rate)), "overdue_fee"
    )
    closed_loans = prefilter_by_keys(
        union_all([existing_loans, new_loans]), accepted_returns, "loan_id"
    ).join(latest_returns, "loan_id")
    closed_loans = closed_loans.withColumns(
        {"date_returned": col("last_date"), "overdue_fee": fee}
    ).select(LOANS.columns)
    repriced_loans = fees.get_repriced_loans(
        existing_loans.filter(first_seq.isNotNull()), daily_rate
    ).join(latest_returns, "loan_id", "left_anti")
    return TableChange(
        append=new_loans, upsert=union_all([closed_loans, repriced_loans])
    )


def replay_circulation(
    db: Database,
    checkouts: DataFrame,
    returns: DataFrame,
    daily_rate: Decimal = DAILY_RATE,
) -> Result:
    """Open and close loans, issue fines and update item statuses, as if each request ran in its own batch."""
    referenced_loans = lookup_by_keys(db.loans, returns, "loan_id")
    loans = materialize(
        with_match_flag(
            referenced_loans, "is_fined", get_fined_loan_ids(db, returns)
        ).hint("rebalance")
    )
    enriched_returns = skew_safe_join(returns, select_loan_details(loans), "loan_id")
    evaluated_returns = evaluate_returns_in_order(
        enriched_returns, db.highest_id("overdue_fines"), daily_rate
    )
    accepted_returns = filter_by_outcome(evaluated_returns, "returned")
    releases = accepted_returns.filter(releases_item())

    statuses = lookup_by_keys(db.catalog_items, checkouts, "item_id").select(
        "item_id", "item_status_id"
    )
    enriched_checkouts = skew_safe_join(
        with_exists_flag(checkouts, db.members, "member_id", "is_member"),
        statuses,
        "item_id",
    )
    evaluated_checkouts = assign_loan_ids(
        evaluate_checkouts_in_order(enriched_checkouts, releases),
        db.highest_id("loans"),
    )
    accepted_checkouts = filter_by_outcome(evaluated_checkouts, "lent")
    changes = {
        "loans": build_loan_change(
            db.loans, accepted_checkouts, accepted_returns, daily_rate
        ),
        "overdue_fines": TableChange(
            append=fees.build_fine_rows(accepted_returns, daily_rate),
            upsert=fees.recompute_balances(
                fees.find_stale_fines(db.overdue_fines, accepted_returns)
            ),
        ),
        "catalog_items": TableChange(
            upsert=get_final_item_statuses(
                db.catalog_items, accepted_checkouts, releases
            )
        ),
    }
    return Result({CHECKOUTS: evaluated_checkouts, RETURNS: evaluated_returns}, changes)
