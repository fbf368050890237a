"""A single streaming job that processes all request feeds."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from loanshelf.changes import application
from loanshelf.changes.workflow import stage_workflows
from loanshelf.functions.money import DAILY_RATE
from loanshelf.schema import FEEDS
from loanshelf.sources.store import Snapshot
from loanshelf.streaming.service import CycleContext, StreamJob


def all_feeds_stream(
    run_date: date | None = None,
    in_call_order: bool = False,
    daily_rate: Decimal = DAILY_RATE,
) -> StreamJob:
    """Build a job that applies new requests from all five feeds to the latest version and publishes atomically.

    Each cycle processes one feed at a time, or replays requests in order across feeds if ``in_call_order`` is set.
    Outcomes are never revised: a late-arriving request is validated against the table state at processing time.
    """

    def process_cycle(cycle: CycleContext) -> Snapshot:
        workflow_args = run_date, daily_rate
        workflows = (
            [application.replay_all(*workflow_args)]
            if in_call_order
            else application.feed_by_feed(*workflow_args)
        )
        return stage_workflows(cycle.current, workflows, cycle.arrivals)

    return StreamJob("all_feeds", FEEDS, process_cycle)
