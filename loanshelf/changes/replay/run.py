"""Replay all feeds until their outcomes converge, then build the resulting table changes."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanshelf.changes import (
    cataloguing,
    fees,
    patches,
    payments,
    registrations,
    removals,
    requests,
)
from loanshelf.changes.circulation import get_final_item_statuses, build_loan_change
from loanshelf.changes.replay.desk import CirculationReplay
from loanshelf.changes.replay.members import MemberReplay
from loanshelf.changes.requests import filter_by_outcome
from loanshelf.changes.workflow import Result
from loanshelf.functions.money import DAILY_RATE
from loanshelf.operators.compare import have_same_rows
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import skew_safe_anti_join
from loanshelf.operators.parallel import run_concurrently
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange


def replay_all(
    db: Database,
    to_catalogue: DataFrame,
    to_register: DataFrame,
    to_patch: DataFrame,
    to_remove: DataFrame,
    to_lend: DataFrame,
    to_return: DataFrame,
    to_pay: DataFrame,
    run_date: date | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> Result:
    """Evaluate one batch of each of ``requests.ALL_TYPES`` as if processed sequentially in ``seq`` order."""
    circulation_replay, member_replay = run_concurrently(
        db.spark,
        lambda: CirculationReplay(
            db, to_catalogue, to_lend, to_return, to_pay, daily_rate
        ),
        lambda: MemberReplay(db, union_all([to_register, to_patch, to_remove])),
    )
    checkout_outcomes, return_outcomes, releases, payment_outcomes = (
        _resolve_until_stable(circulation_replay, member_replay)
    )

    new_items = cataloguing.build_item_rows(circulation_replay.catalogued).drop("seq")
    status_updates = get_final_item_statuses(
        union_all([db.catalog_items, new_items]),
        filter_by_outcome(checkout_outcomes, "lent"),
        releases,
    )
    accepted_returns = filter_by_outcome(return_outcomes, "returned")
    circulation_result = Result(
        {
            requests.ACQUISITIONS: circulation_replay.catalogued,
            requests.CHECKOUTS: checkout_outcomes,
            requests.RETURNS: return_outcomes,
        },
        {
            "catalog_items": TableChange(append=new_items, upsert=status_updates),
            "loans": build_loan_change(
                db.loans,
                filter_by_outcome(checkout_outcomes, "lent"),
                accepted_returns,
                daily_rate,
            ),
        },
    )
    membership_result, financial_result = run_concurrently(
        db.spark,
        lambda: _build_membership_result(
            db, member_replay.decided(), run_date or date.today()
        ),
        lambda: _build_financial_result(
            db, accepted_returns, payment_outcomes, daily_rate
        ),
    )
    return Result.combined([circulation_result, membership_result, financial_result])


def _resolve_until_stable(
    circulation_replay: CirculationReplay, member_replay: MemberReplay
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Iterate until checkouts, returns, releases and payments are consistent with each other and member outcomes."""
    return_outcomes = circulation_replay.take_back()
    releases = circulation_replay.releases(return_outcomes)
    while True:
        checkout_outcomes = circulation_replay.lend(member_replay, releases)
        releases_converged = True
        if circulation_replay.returns_new_loans:
            return_outcomes = circulation_replay.take_back(checkout_outcomes)
            previous_releases = releases
            releases = circulation_replay.releases(return_outcomes)
            releases_converged = have_same_rows(previous_releases, releases)
        payment_outcomes = circulation_replay.take_payments(
            member_replay, return_outcomes
        )
        members_converged = member_replay.settle(
            _get_first_use_seqs(checkout_outcomes, payment_outcomes)
        )
        if members_converged and releases_converged:
            return checkout_outcomes, return_outcomes, releases, payment_outcomes


def _get_first_use_seqs(
    checkout_outcomes: DataFrame, payment_outcomes: DataFrame
) -> DataFrame:
    accepted_dfs = filter_by_outcome(checkout_outcomes, "lent"), filter_by_outcome(
        payment_outcomes, "recorded"
    )
    member_seqs = union_all(df.select("member_id", "seq") for df in accepted_dfs)
    return member_seqs.groupBy("member_id").agg(F.min("seq").alias("first_use_seq"))


def _build_membership_result(
    db: Database, member_outcomes: DataFrame, run_date: date
) -> Result:
    """Build the member table changes. A member who is patched and then removed is archived with the patch applied."""
    new_members = registrations.build_member_rows(member_outcomes)
    removed_ids = filter_by_outcome(member_outcomes, "archived").select("member_id")
    updates = filter_by_outcome(member_outcomes, "updated").unionByName(
        removed_ids, allowMissingColumns=True
    )
    affected_members = materialize(
        patches.apply_member_patches(union_all([db.members, new_members]), updates)
    )
    return Result(
        {
            requests.REGISTRATIONS: requests.REGISTRATIONS.select(member_outcomes),
            requests.PATCHES: requests.PATCHES.select(member_outcomes),
            requests.REMOVALS: removals.with_date_left(
                requests.REMOVALS.select(member_outcomes), run_date
            ),
        },
        {
            "members": TableChange(
                append=new_members,
                upsert=affected_members.join(removed_ids, "member_id", "left_anti"),
                delete=removed_ids,
            ),
            "archived_members": TableChange(
                append=removals.build_archive_rows(
                    affected_members, removed_ids, run_date
                )
            ),
        },
    )


def _build_financial_result(
    db: Database,
    accepted_returns: DataFrame,
    payment_outcomes: DataFrame,
    daily_rate: Decimal,
) -> Result:
    """Build the fine and repayment table changes.

    Payments and returns recompute a fine's balance the same way, so their order doesn't matter when a fine has both.
    """
    payments_with_ids = payments.assign_repayment_ids(
        payment_outcomes, db.highest_id("repayments")
    )
    new_repayments = payments.build_repayment_rows(payments_with_ids)
    new_fines = fees.build_fine_rows(accepted_returns, daily_rate)
    credited_fines = materialize(
        payments.apply_payments_to_fines(
            union_all([db.overdue_fines, new_fines]), new_repayments
        )
    )
    refreshed_fines = skew_safe_anti_join(
        fees.recompute_balances(
            fees.find_stale_fines(db.overdue_fines, accepted_returns)
        ),
        credited_fines,
        "overdue_fine_id",
    )
    return Result(
        {
            requests.PAYMENTS: payments.with_fine_amounts(
                payments_with_ids, credited_fines
            )
        },
        {
            "overdue_fines": TableChange(
                append=new_fines, upsert=union_all([credited_fines, refreshed_fines])
            ),
            "repayments": TableChange(append=new_repayments.drop("seq")),
        },
    )
