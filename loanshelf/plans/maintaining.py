"""Jobs that create and maintain a versioned database."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanshelf.changes import fees, history, loan_import
from loanshelf.functions.money import DAILY_RATE
from loanshelf.quality import enforcement
from loanshelf.reports import loans, versions
from loanshelf.schema import CODE_TABLES, LOANS, STORED_TABLES
from loanshelf.sources.csv_files import read_csv_table
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize, scratch_scope
from loanshelf.sources.store import TableChange, Snapshot, VersionedStore, open_database

_ALL_TABLES = (*STORED_TABLES, *CODE_TABLES)


def save_database(db: Database, store: VersionedStore) -> Snapshot:
    """Write all nine tables as a new version that depends on no files outside the store.

    Snapshots retain their request logs so that no request is applied twice. Raw input tables start with no logs.
    """
    latest = store.open()
    if isinstance(db, Snapshot) and db.store.is_at(store):
        draft = db.compacted()
    elif isinstance(db, Snapshot):
        draft = db.copied_to(store).with_history(origin=latest.version + 1)
    else:
        draft = Snapshot(store, latest.version, tables={}).with_history(
            origin=latest.version + 1
        )
    missing_tables = [table for table in _ALL_TABLES if table.name not in draft]
    db.open_all(missing_tables)
    return store.publish(
        draft.stage(
            {
                table.name: TableChange(replace=db[table.name])
                for table in missing_tables
            }
        )
    )


def _publish_changes(snapshot: Snapshot, **changes: TableChange) -> Snapshot:
    return snapshot.store.publish(snapshot.stage(changes))


def create_database(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the stored tables and code tables as a versioned database, and describe the tables as read back."""
    snapshot = save_database(
        open_database(spark, data_dir), VersionedStore(spark, root)
    )
    return versions.describe_tables(snapshot, _ALL_TABLES)


def compact_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changed tables of the database at ``data_dir`` into plain Parquet, and return control totals."""
    snapshot = VersionedStore(spark, data_dir).compact()
    return versions.control_totals(
        snapshot, [table for table in STORED_TABLES if table.name in snapshot]
    )


def enforce_constraints(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine rows that violate a constraint, cascading to dependent rows, and list all quarantined rows."""
    current = VersionedStore(spark, root).open_or_adopt(data_dir)
    with scratch_scope(spark):
        return enforcement.quarantined_rows(
            _publish_changes(current, **enforcement.enforce_constraints(current))
        )


def archive_settled_loans(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Archive loans settled before ``cutoff`` (default: one year ago), and return a summary of the archive."""
    current = VersionedStore(spark, root).open_or_adopt(data_dir)
    cutoff = cutoff or date.today() - timedelta(days=365)
    with scratch_scope(spark):
        return history.summarize_archived_loans(
            _publish_changes(current, **history.archive_settled_loans(current, cutoff))
        )


def compare_versions(
    spark: SparkSession, data_dir: str, old: int | None = None, new: int | None = None
) -> DataFrame:
    """Summarize the differences between two versions of the database at ``data_dir`` (default: the latest two)."""
    store = VersionedStore(spark, data_dir)
    new_snapshot = store.open(new)
    return versions.table_changes(
        store.open(old or max(new_snapshot.version - 1, 1)), new_snapshot
    )


def load_loan_files(
    spark: SparkSession, data_dir: str, paths: list[str], root: str | None = None
) -> DataFrame:
    """Append loans from CSV files, with one column layout per path, and return the updated loans table."""
    current = VersionedStore(spark, root).open_or_adopt(data_dir)
    with scratch_scope(spark):
        return _publish_changes(
            current,
            **loan_import.import_loans(current, read_csv_table(spark, LOANS, paths)),
        ).loans


def assess_late_fees(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Recompute the fee for every late return, and list the fees that changed or were out of range."""
    current = VersionedStore(spark, root).open_or_adopt(data_dir)
    _publish_changes(
        current,
        loans=TableChange(replace=fees.with_assessed_fees(current.loans, daily_rate)),
    )
    return fees.get_fee_changes(current.loans, daily_rate)


def backfill_fines(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    daily_rate: Decimal = DAILY_RATE,
) -> DataFrame:
    """Backfill missing fines for late loans, and return the new fines."""
    current = VersionedStore(spark, root).open_or_adopt(data_dir)
    missing_fines = fees.build_missing_fines(current, daily_rate)
    _publish_changes(current, overdue_fines=TableChange(append=missing_fines))
    return missing_fines


def refresh_balances(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recompute fine balances for all returned loans, and list the balances that changed."""
    current = VersionedStore(spark, root).open_or_adopt(data_dir)
    stale_fines = materialize(
        fees.find_stale_fines(current.overdue_fines, current.loans)
    )
    _publish_changes(
        current,
        overdue_fines=TableChange(
            replace=fees.recompute_stale_balances(current.overdue_fines, stale_fines)
        ),
    )
    return fees.get_balance_changes(stale_fines)


def full_loan_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the ``loan_history`` table with every member's loan history, and return it."""
    current = VersionedStore(spark, root).open_or_adopt(data_dir)
    return _publish_changes(
        current, loan_history=TableChange(replace=loans.full_loan_history(current))
    )["loan_history"]
