"""Jobs that apply a change and return one resulting table, for consumers who need table rows instead of receipts.

If the change has already been applied at ``root``, these jobs only read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanshelf.changes import application
from loanshelf.plans.maintaining import save_database
from loanshelf.plans.updating import apply_workflow
from loanshelf.sources.database import Database
from loanshelf.sources.store import VersionedStore


def saved_loans(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the database unless one already exists at ``root``, and return its loans."""
    store = VersionedStore(spark, root)
    return (
        store.open()
        if store.versions()
        else save_database(Database.from_folder(spark, data_dir), store)
    ).loans


def loans_after_checkouts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the checkouts and return all loans, including the new ones."""
    updated_db, _ = apply_workflow(spark, data_dir, root, application.checkout_items())
    return updated_db.loans


def items_after_checkouts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the checkouts and return the catalogue, with checked-out items marked as on loan."""
    updated_db, _ = apply_workflow(spark, data_dir, root, application.checkout_items())
    return updated_db.catalog_items


def items_after_returns(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the returns and return the catalogue, with released items marked as available."""
    updated_db, _ = apply_workflow(spark, data_dir, root, application.record_returns())
    return updated_db.catalog_items


def fines_after_returns(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the returns and return all fines, including the new ones."""
    updated_db, _ = apply_workflow(spark, data_dir, root, application.record_returns())
    return updated_db.overdue_fines


def repayments_after_payments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the payments and return all repayments, including the new ones."""
    updated_db, _ = apply_workflow(
        spark, data_dir, root, application.record_repayments()
    )
    return updated_db.repayments


def fines_after_payments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply the payments and return the fines with their updated balances."""
    updated_db, _ = apply_workflow(
        spark, data_dir, root, application.record_repayments()
    )
    return updated_db.overdue_fines


def archive_after_removals(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Apply the member removals and return the archived members without passwords."""
    updated_db, _ = apply_workflow(
        spark, data_dir, root, application.remove_members(run_date)
    )
    return updated_db.archived_members.drop("password")
