"""Data quality jobs for the stored tables and pending requests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loanshelf.changes import cataloguing
from loanshelf.functions.money import DAILY_RATE
from loanshelf.quality import constraints, duplicates, reconciliation
from loanshelf.reports.versions import describe_tables
from loanshelf.schema import FEEDS, STORED_TABLES
from loanshelf.sources.database import Database, read_requests
from loanshelf.sources.store import open_database


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every table and feed with its declared schema, and count its rows and nulls."""
    return describe_tables(
        Database.from_folder(spark, data_dir), (*STORED_TABLES, *FEEDS)
    )


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint."""
    return constraints.audit_constraints(open_database(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns of the tables and feeds."""
    return constraints.check_not_null(Database.from_folder(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the tables and feeds."""
    return constraints.check_primary_keys(Database.from_folder(spark, data_dir))


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed emails in the tables and feeds."""
    return constraints.check_email_format(Database.from_folder(spark, data_dir))


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings and amounts that exceed their column limits in the tables and feeds."""
    return constraints.check_value_bounds(Database.from_folder(spark, data_dir))


def check_unique_email(
    spark: SparkSession, data_dir: str, nulls_distinct: bool = False
) -> DataFrame:
    """Find members with duplicate emails."""
    return constraints.check_unique_email(
        open_database(spark, data_dir), nulls_distinct
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows whose foreign key has no match in the parent table."""
    return constraints.check_foreign_keys(open_database(spark, data_dir))


def coerce_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw catalogue requests to their declared types, reporting the values that fail to parse."""
    return cataloguing.coerce_item_requests(
        read_requests(spark, data_dir, "item_requests")
    )


def duplicate_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored items with the same title and author."""
    return duplicates.duplicate_catalog_items(open_database(spark, data_dir))


def near_duplicate_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested items that differ from a stored item by a single typo."""
    requests = read_requests(spark, data_dir, "item_requests")
    return duplicates.near_duplicate_item_requests(
        open_database(spark, data_dir), requests
    )


def reconcile_item_status(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find items whose status is inconsistent with their loans."""
    return reconciliation.reconcile_item_status(open_database(spark, data_dir), as_of)


def reconcile_fines(
    spark: SparkSession, data_dir: str, daily_rate: Decimal = DAILY_RATE
) -> DataFrame:
    """Reconcile every fine against its loan and its payments."""
    return reconciliation.reconcile_fines(open_database(spark, data_dir), daily_rate)


def suspect_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate payments and those with an invalid payer, date or amount."""
    return reconciliation.suspect_repayments(open_database(spark, data_dir))


def overlapping_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that started while their item was still on another loan."""
    return reconciliation.overlapping_loans(open_database(spark, data_dir))
