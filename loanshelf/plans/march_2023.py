"""Time-dependent and parameterized jobs, with their arguments pinned to the values of the March 2023 run.

These jobs return the same rows regardless of when they run, and are described by the accompanying SQL statements.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanshelf.plans import (
    auditing,
    exporting,
    extracting,
    following,
    maintaining,
    predicting,
    querying,
    reporting,
    updating,
)

BOOKS_CLOSED_AT = datetime(2023, 2, 28)
REPORT_TIME = datetime(2023, 3, 6, 12)
DESK_TIMES = datetime(2023, 3, 10, 9, 30), datetime(2023, 3, 1)
RUN_DATE = date(2023, 4, 1)
HISTORY_CUTOFF = date(2022, 3, 1)

LOAN_DATE = date(2023, 2, 19)
DELIVERY_SERVICE = 3
WILDCARD_TERM = "L_NTERN"

RISK_CUTOFF = date(2022, 10, 1)
TASTE_CUTOFF = date(2022, 12, 1)
FORECAST_START = date(2023, 2, 1)


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.search_catalog(spark, data_dir, "of")


def overdue_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.overdue_loans(spark, data_dir, REPORT_TIME)


def loans_due_soon(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.loans_due_soon(spark, data_dir, BOOKS_CLOSED_AT)


def due_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.due_reminders(spark, data_dir, REPORT_TIME)


def member_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.member_loan_history(spark, data_dir, DELIVERY_SERVICE)


def loans_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.loans_on_date(spark, data_dir, LOAN_DATE)


def member_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.member_accounts(spark, data_dir, REPORT_TIME)


def fine_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.fine_aging(spark, data_dir, REPORT_TIME.date())


def item_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.item_utilisation(spark, data_dir, 2022)


def reconcile_item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return auditing.reconcile_item_status(spark, data_dir, REPORT_TIME)


def matching_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracting.matching_titles(spark, data_dir, WILDCARD_TERM)


def loans_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracting.loans_of_day(spark, data_dir, LOAN_DATE)


def loans_past_due(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracting.loans_past_due(spark, data_dir, REPORT_TIME)


def open_loan_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracting.open_loan_states(spark, data_dir, REPORT_TIME)


def desk_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return querying.desk_reports(
        spark, data_dir, WILDCARD_TERM, DELIVERY_SERVICE, *DESK_TIMES
    )


def late_return_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return predicting.late_return_risk(spark, data_dir, RISK_CUTOFF)


def fine_payment_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    return predicting.fine_payment_likelihood(spark, data_dir, RISK_CUTOFF)


def loan_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return predicting.loan_demand_forecast(spark, data_dir, FORECAST_START)


def recommend_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return predicting.recommend_authors(spark, data_dir, TASTE_CUTOFF)


def remove_members(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return updating.remove_members(spark, data_dir, root, RUN_DATE)


def apply_all_requests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return updating.apply_all_requests(spark, data_dir, root, RUN_DATE)


def replay_all_requests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return updating.replay_all_requests(spark, data_dir, root, RUN_DATE)


def member_version_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return updating.member_version_changes(spark, data_dir, root, RUN_DATE)


def stream_member_archive(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return following.stream_member_archive(spark, data_dir, root, RUN_DATE)


def stream_all_requests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return following.stream_all_requests(spark, data_dir, root, RUN_DATE)


def archive_after_removals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return exporting.archive_after_removals(spark, data_dir, root, RUN_DATE)


def archive_settled_loans(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return maintaining.archive_settled_loans(spark, data_dir, root, HISTORY_CUTOFF)
