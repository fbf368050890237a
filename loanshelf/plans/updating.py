"""Jobs that apply request feeds to a versioned database. Each publishes one version and reports the results.

Rejected requests are stored with their reason in the ``refused_requests`` table. The jobs are idempotent: each request
is applied exactly once, even if it is redelivered or the job is rerun.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanshelf.changes import (
    application,
    cataloguing,
    checkouts,
    patches,
    payments,
    returns,
)
from loanshelf.changes.workflow import Workflow, get_log_entries, publish_workflows
from loanshelf.functions.money import DAILY_RATE
from loanshelf.reports import versions
from loanshelf.sources.database import Database
from loanshelf.sources.store import Snapshot, VersionedStore


def apply_workflow(
    spark: SparkSession, data_dir: str, root: str | None, workflow: Workflow
) -> tuple[Snapshot, DataFrame]:
    """Apply ``workflow``, and return the resulting snapshot and the log entries for its first request type."""
    feeds = Database.from_folder(spark, data_dir)
    current = VersionedStore(spark, root).open_or_adopt(data_dir)
    request_type = workflow.takes[0]
    snapshot = publish_workflows(current, [workflow], feeds)
    is_first_run = request_type.log.name not in current
    return snapshot, (
        snapshot[request_type.log.name]
        if is_first_run
        else get_log_entries(snapshot, request_type, feeds)
    )


def add_items(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add new catalog items, rejecting invalid values and duplicates of an existing title and author."""
    _, log = apply_workflow(spark, data_dir, root, application.add_items())
    return cataloguing.build_receipts(log)


def add_members(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    nulls_distinct: bool = False,
) -> DataFrame:
    """Register new members, enforcing unique emails and assigning new ids."""
    _, log = apply_workflow(
        spark, data_dir, root, application.add_members(nulls_distinct)
    )
    return log


def patch_members(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge partial updates into the members table."""
    snapshot, log = apply_workflow(spark, data_dir, root, application.patch_members())
    return patches.receipts(snapshot, log)


def remove_members(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
    nulls_distinct: bool = False,
) -> DataFrame:
    """Move departing members to the archive, unless other records still reference them."""
    _, log = apply_workflow(
        spark, data_dir, root, application.remove_members(run_date, nulls_distinct)
    )
    return log


def checkout_items(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check out each available item to the first member who requests it."""
    _, log = apply_workflow(spark, data_dir, root, application.checkout_items())
    return checkouts.receipts(log)


def record_returns(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Record returns, assess their fees and fines, and mark the items as available."""
    snapshot, log = apply_workflow(
        spark, data_dir, root, application.record_returns(daily_rate)
    )
    return returns.receipts(snapshot, log)


def record_repayments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Record payments, setting each fine's repaid amount to its latest payment."""
    _, log = apply_workflow(spark, data_dir, root, application.record_repayments())
    return payments.receipts(log)


def apply_repayments_cumulative(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Record payments, accumulating installments into each fine's repaid amount."""
    snapshot, log = apply_workflow(
        spark, data_dir, root, application.record_repayments(cumulative=True)
    )
    return payments.build_fine_receipts(snapshot, log)


def replay_circulation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Apply checkouts and returns in arrival order."""
    _, log = apply_workflow(
        spark, data_dir, root, application.replay_circulation(daily_rate)
    )
    return log.select("seq", "item_id", "outcome", "loan_id", "freed_by_seq")


def apply_all_requests(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Apply all five feeds, one feed at a time, and summarize each table's changes since the first version."""
    store = VersionedStore(spark, root)
    workflows = application.feed_by_feed(run_date, daily_rate)
    snapshot = publish_workflows(
        store.open_or_adopt(data_dir), workflows, Database.from_folder(spark, data_dir)
    )
    return versions.table_changes(snapshot.original(), snapshot)


def replay_all_requests(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Apply requests from all five feeds in arrival order, and summarize each table's changes since the first version."""
    snapshot, _ = apply_workflow(
        spark, data_dir, root, application.replay_all(run_date, daily_rate)
    )
    return versions.table_changes(snapshot.original(), snapshot)


def member_version_changes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Apply the entire member feed, and list the members changed since the first version."""
    current = VersionedStore(spark, root).open_or_adopt(data_dir, copied=["members"])
    workflows = [
        application.add_members(),
        application.patch_members(),
        application.remove_members(run_date),
    ]
    snapshot = publish_workflows(
        current, workflows, Database.from_folder(spark, data_dir)
    )
    return versions.member_changes(snapshot.original(), snapshot)
