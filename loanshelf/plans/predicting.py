"""Jobs that train and apply models on the loan history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanshelf.models import forecast, recommendations, risk, segments
from loanshelf.sources.store import open_database

# By default, loans and fines in this trailing window are scored, and all earlier ones are used for training.
_SCORED_PERIOD = timedelta(days=30)


def late_return_risk(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Predict which loans will be returned late, to help target reminders."""
    return risk.late_return_risk(
        open_database(spark, data_dir), cutoff or date.today() - _SCORED_PERIOD
    )


def fine_payment_likelihood(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Predict which fines will receive a payment within 30 days, to help prioritize collections."""
    return risk.fine_payment_likelihood(
        open_database(spark, data_dir), cutoff or date.today() - _SCORED_PERIOD
    )


def loan_demand_forecast(
    spark: SparkSession, data_dir: str, start: date | None = None
) -> DataFrame:
    """Forecast four weeks of daily loans per item type, alongside the actual counts."""
    return forecast.loan_demand_forecast(
        open_database(spark, data_dir), start or date.today()
    )


def recommend_authors(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Recommend ten authors to each borrower, excluding authors they have already borrowed."""
    return recommendations.recommend_authors(
        open_database(spark, data_dir), cutoff or date.today() + timedelta(1)
    )


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster borrowers into five segments by borrowing behavior."""
    return segments.member_segments(open_database(spark, data_dir))
