"""Single-purpose extracts for downstream teams, built from the same transformations as the larger jobs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, zeroifnull

from loanshelf.changes import cataloguing, checkouts, fees, patches, returns
from loanshelf.changes.requests import PATCHES, filter_by_outcome
from loanshelf.functions import dates
from loanshelf.functions.coercion import parse_fields
from loanshelf.functions.money import DAILY_RATE, fee_for_days
from loanshelf.functions.text import full_name, work_key
from loanshelf.functions.wildcards import escape_wildcards
from loanshelf.operators.frames import union_all, apply_column_defaults
from loanshelf.operators.joins import (
    materialize_by_keys,
    skew_safe_semi_join,
    skew_safe_anti_join,
)
from loanshelf.operators.numbering import with_row_number
from loanshelf.reports import catalog, lookups
from loanshelf.reports.loans import ACCRUED_FEE_TYPE, NOTICE_DAYS
from loanshelf.schema import (
    AVAILABLE,
    CATALOG_ITEMS,
    CODES,
    EMAIL_PATTERN,
    LOANS,
    ON_LOAN,
    STORED_TABLES,
)
from loanshelf.sources.database import read_requests
from loanshelf.sources.store import open_database


def export_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "catalog_items",
    with_passwords: bool = False,
) -> DataFrame:
    """Export a full table, such as ``refused_requests`` from a saved database. Passwords are masked by default."""
    df = open_database(spark, data_dir)[table]
    return (
        df
        if with_passwords or "password" not in df.columns
        else df.withColumn("password", lit("********"))
    )


def code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes in the three lookup tables, with the number of stored rows that reference each."""
    db = open_database(spark, data_dir)
    return union_all(
        db[field.parent]
        .join(db[table.name].groupBy(field.name).count(), field.name, "left")
        .toDF("code", "label", "uses")
        .select(
            lit(field.parent).alias("code_table"),
            "code",
            "label",
            zeroifnull("uses").alias("uses"),
        )
        for table in STORED_TABLES
        for field in table.foreign_keys
        if field.parent in CODES
    )


def member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member's full name."""
    return lookups.member_names(open_database(spark, data_dir))


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member's postal address, with columns renamed for a mail merge."""
    return open_database(spark, data_dir).members.select(
        "member_id",
        full_name().alias("addressee"),
        col("address1").alias("street"),
        col("address2").alias("town"),
        "post_code",
    )


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members whose email matches ``EMAIL_PATTERN``."""
    return (
        open_database(spark, data_dir)
        .members.filter(col("email").like(EMAIL_PATTERN))
        .select("member_id", "email")
    )


def labelled_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items with their type and status labels."""
    return lookups.labelled_items(open_database(spark, data_dir)).select(
        "item_id", "item_title", "item_type", "item_status"
    )


def catalog_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full catalogue, sorted by publication year in descending order."""
    return catalog.order_by_newest(open_database(spark, data_dir).catalog_items)


def matching_titles(spark: SparkSession, data_dir: str, term: str | None) -> DataFrame:
    """List the titles that match a wildcard search term, unsorted."""
    return catalog.filter_items_by_title(open_database(spark, data_dir), term).select(
        "item_id", "item_title"
    )


def search_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an escaped LIKE pattern per requested title for searching a supplier's list. Null titles yield null."""
    pattern = concat(lit("%"), escape_wildcards("item_title"), lit("%"))
    return read_requests(spark, data_dir, "item_requests").select(
        "seq", pattern.alias("pattern")
    )


def loans_of_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """List the loans taken out on ``day``, which defaults to today."""
    return open_database(spark, data_dir).loans.filter(
        col("date_taken_out") == (day or date.today())
    )


def open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans that have no return date."""
    return open_database(spark, data_dir).loans.filter(dates.is_open())


def open_loan_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open loans."""
    return open_loans(spark, data_dir).agg(count("*").alias("open_loans"))


def loans_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans per item, omitting items with no loans."""
    return (
        open_database(spark, data_dir)
        .loans.groupBy("item_id")
        .agg(count("*").alias("total_loans"))
    )


def returned_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans that have a return date, excluding the blank-date sentinel."""
    return open_database(spark, data_dir).loans.filter(dates.is_returned())


def late_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the closed loans that were returned after their due date."""
    return open_database(spark, data_dir).loans.filter(
        ~dates.is_open() & dates.is_late()
    )


def loan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's duration in days and its number of days late."""
    loans = open_database(spark, data_dir).loans
    return loans.select(
        "loan_id",
        dates.loan_duration_days().alias("days_kept"),
        dates.days_late().alias("days_late"),
    )


def loans_past_due(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List the overdue loans, including those with no matching member or item."""
    return open_database(spark, data_dir).loans.filter(
        dates.is_overdue(dates.as_of_timestamp(as_of))
    )


def open_loan_states(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List the open loans with a shared ``as_of`` timestamp and whether each is overdue at that time."""
    as_of_ts = dates.as_of_timestamp(as_of)
    return open_loans(spark, data_dir).select(
        "loan_id",
        as_of_ts.alias("as_of"),
        dates.is_overdue(as_of_ts).alias("is_overdue"),
    )


def late_charges(
    spark: SparkSession, data_dir: str, daily_rate: Decimal = DAILY_RATE
) -> DataFrame:
    """Compute the charge for each late return at ``daily_rate``, ignoring the size limit of the fee column."""
    charge = fee_for_days(dates.days_late(), daily_rate).cast(ACCRUED_FEE_TYPE)
    return late_returns(spark, data_dir).select("loan_id", charge.alias("charge"))


def fined_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every fine with its loan's due and return dates."""
    db = open_database(spark, data_dir)
    return db.loans.join(db.overdue_fines, "loan_id").select(
        "overdue_fine_id", "loan_id", "due_date", "date_returned", "overdue_fine"
    )


def fine_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fine's balance as its amount minus the amount repaid, ignoring the stored balance."""
    return open_database(spark, data_dir).overdue_fines.select(
        "overdue_fine_id", fees.expected_balance().alias("balance")
    )


def loan_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every loan with its borrower's name and its item's title."""
    db = open_database(spark, data_dir)
    enriched_loans = lookups.with_full_name(db.loans, db).join(
        db.catalog_items, "item_id"
    )
    return enriched_loans.select("loan_id", "full_name", "item_title")


def typed_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending catalogue requests with numeric and date fields parsed from strings."""
    return read_requests(spark, data_dir, "item_requests").withColumns(
        parse_fields(CATALOG_ITEMS.value_fields)
    )


def requests_for_new_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending catalogue requests whose title and author match no existing item."""
    requests = read_requests(spark, data_dir, "item_requests").withColumns(work_key())
    existing_keys = cataloguing.get_existing_work_keys(open_database(spark, data_dir))
    return skew_safe_anti_join(requests, existing_keys, *existing_keys.columns).select(
        "seq", "item_title", "author"
    )


def requests_for_available_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending checkout requests whose item is available."""
    available_items = open_database(spark, data_dir).catalog_items.filter(
        col("item_status_id") == AVAILABLE
    )
    requests = read_requests(spark, data_dir, "checkout_requests")
    return skew_safe_semi_join(requests, available_items, "item_id").select(
        "seq", "member_id", "item_id"
    )


def checkout_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pending checkout requests in arrival order."""
    requests = read_requests(spark, data_dir, "checkout_requests").select(
        "seq", "member_id", "item_id"
    )
    return with_row_number(requests, "ticket", order=["seq"])


def pickup_deadlines(
    spark: SparkSession, data_dir: str, days: int = NOTICE_DAYS
) -> DataFrame:
    """Compute each pending checkout request's pickup deadline by adding ``days`` to its request time."""
    deadline = dates.add_days(col("requested_at"), days).alias("pick_up_by")
    return read_requests(spark, data_dir, "checkout_requests").select(
        "seq", "requested_at", deadline
    )


def requested_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the pending checkout requests onto the loans schema, filling missing columns with defaults."""
    return apply_column_defaults(
        read_requests(spark, data_dir, "checkout_requests"), LOANS
    ).drop("loan_id")


def preview_lent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the item rows that the pending checkouts would update, without committing changes."""
    db = open_database(spark, data_dir)
    evaluated = checkouts.evaluate_checkouts(
        db, read_requests(spark, data_dir, "checkout_requests")
    )
    return checkouts.build_item_status_updates(
        db.catalog_items, filter_by_outcome(evaluated, "lent"), ON_LOAN
    )


def preview_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the loan rows that the pending returns would close, with their fees, without committing changes."""
    requests = read_requests(spark, data_dir, "return_requests")
    evaluated = returns.evaluate_returns(
        requests,
        materialize_by_keys(open_database(spark, data_dir).loans, requests, "loan_id"),
    )
    return filter_by_outcome(evaluated, "returned").select(LOANS.columns)


def preview_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the member rows that the pending patches would produce, minus passwords, without committing changes."""
    db = open_database(spark, data_dir)
    evaluated = patches.evaluate_patches(
        db, PATCHES.select(read_requests(spark, data_dir, "member_requests"))
    )
    return patches.apply_member_patches(
        db.members, filter_by_outcome(evaluated, "updated")
    ).drop("password")
