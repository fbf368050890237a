"""Workflow factories that bind each change operator to its request types, and the execution order of a full run."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

from loanshelf.changes import (
    cataloguing,
    checkouts,
    circulation,
    patches,
    payments,
    registrations,
    removals,
    requests,
    returns,
)
from loanshelf.changes.replay import run as replay
from loanshelf.changes.workflow import Workflow, combine_workflows
from loanshelf.functions.money import DAILY_RATE


def add_items() -> Workflow:
    return Workflow(cataloguing.add_items, (requests.ACQUISITIONS,))


def add_members(nulls_distinct: bool = False) -> Workflow:
    return Workflow(
        partial(registrations.add_members, nulls_distinct=nulls_distinct),
        (requests.REGISTRATIONS,),
    )


def patch_members() -> Workflow:
    return Workflow(patches.patch_members, (requests.PATCHES,))


def remove_members(
    run_date: date | None = None, nulls_distinct: bool = False
) -> Workflow:
    operator = partial(
        removals.remove_members, run_date=run_date, nulls_distinct=nulls_distinct
    )
    return Workflow(operator, (requests.REMOVALS,))


def checkout_items() -> Workflow:
    return Workflow(checkouts.checkout_items, (requests.CHECKOUTS,))


def record_returns(daily_rate: Decimal = DAILY_RATE) -> Workflow:
    return Workflow(
        partial(returns.record_returns, daily_rate=daily_rate), (requests.RETURNS,)
    )


def record_repayments(cumulative: bool = False) -> Workflow:
    return Workflow(
        partial(payments.record_repayments, cumulative=cumulative), (requests.PAYMENTS,)
    )


def replay_circulation(daily_rate: Decimal = DAILY_RATE) -> Workflow:
    return Workflow(
        partial(circulation.replay_circulation, daily_rate=daily_rate),
        (requests.CHECKOUTS, requests.RETURNS),
    )


def replay_all(
    run_date: date | None = None, daily_rate: Decimal = DAILY_RATE
) -> Workflow:
    return Workflow(
        partial(replay.replay_all, run_date=run_date, daily_rate=daily_rate),
        requests.ALL_TYPES,
    )


def feed_by_feed(
    run_date: date | None = None, daily_rate: Decimal = DAILY_RATE
) -> list[Workflow]:
    """Return the workflows of a full run, ordered so checkouts see new items and members and removals see new loans."""
    return [
        combine_workflows(add_items(), add_members()),
        combine_workflows(checkout_items(), patch_members()),
        record_returns(daily_rate),
        record_repayments(),
        remove_members(run_date),
    ]
