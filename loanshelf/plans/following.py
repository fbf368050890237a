"""Streaming jobs that process the feeds incrementally.

Each run processes the records that have arrived since the last run with the same ``root``, and returns the cumulative
result. Run a job on a schedule, or continuously with ``streaming.service.run_polling_loop``. The three jobs for returns
share one stream, which applies every effect of a return, and differ only in what they report.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanshelf.functions.money import DAILY_RATE
from loanshelf.reports import versions
from loanshelf.sources.store import VersionedStore
from loanshelf.streaming import (
    checkouts,
    counts,
    members,
    open_loans,
    payments,
    returns,
)
from loanshelf.streaming.all_feeds import all_feeds_stream


def stream_checkouts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create loans as checkout requests arrive, never lending an item that is already on loan."""
    return checkouts.opened_loans(
        checkouts.CHECKOUT_STREAM.catch_up(VersionedStore(spark, root), data_dir)
    )


def stream_fines(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Assess fees and issue fines as returns arrive."""
    return returns.issued_fines(
        returns.return_stream(daily_rate).catch_up(
            VersionedStore(spark, root), data_dir
        )
    )


def stream_item_release(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Mark items as available and update fine balances as returns arrive."""
    return returns.item_releases(
        returns.return_stream(daily_rate).catch_up(
            VersionedStore(spark, root), data_dir
        )
    )


def stream_returns(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Issue fines and release items in one stream, and summarise each table's changes since the first version."""
    updated_db = returns.return_stream(daily_rate).catch_up(
        VersionedStore(spark, root), data_dir
    )
    return versions.table_changes(updated_db.original(), updated_db)


def stream_repayments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Record payments and update fine balances as requests arrive."""
    return payments.paid_fines(
        payments.PAYMENT_STREAM.catch_up(VersionedStore(spark, root), data_dir)
    )


def stream_member_archive(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Archive members as removal requests arrive."""
    return members.flagged_archived_members(
        members.archive_stream(run_date).catch_up(VersionedStore(spark, root), data_dir)
    )


def stream_member_patches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply partial updates to members as they arrive."""
    return members.patched_members(
        members.PATCH_STREAM.catch_up(VersionedStore(spark, root), data_dir)
    )


def stream_loans_by_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the daily loan counts incrementally, accepting arbitrarily late data."""
    return counts.catch_up_loans_by_date(VersionedStore(spark, root), data_dir)[
        counts.LOANS_BY_DATE
    ]


def stream_open_loan_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each member's open loan count incrementally from checkouts and returns."""
    return open_loans.OPEN_LOAN_STREAM.catch_up(VersionedStore(spark, root), data_dir)[
        open_loans.OPEN_LOAN_COUNTS
    ]


def stream_desk_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count checkout, return and payment requests per hour of event time."""
    return counts.DESK_TRAFFIC_STREAM.catch_up(VersionedStore(spark, root), data_dir)[
        counts.DESK_TRAFFIC
    ]


def stream_all_requests(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
    in_call_order: bool = False,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Update every table from all five feeds, and summarise each table's changes since the first version."""
    updated_db = all_feeds_stream(run_date, in_call_order, daily_rate).catch_up(
        VersionedStore(spark, root), data_dir
    )
    return versions.table_changes(updated_db.original(), updated_db)
