"""Late-return risk and fine payment models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, log

from loanshelf.functions.conditions import is_true
from loanshelf.functions.dates import is_late, is_open
from loanshelf.models.logistic import (
    centered_age_in_decades,
    predict_from_member_history,
)
from loanshelf.reports.accounts import with_fine_date
from loanshelf.schema import ITEM_TYPES
from loanshelf.sources.database import Database


def late_return_risk(db: Database, cutoff: date) -> DataFrame:
    """Predict the probability that each loan made on or after ``cutoff`` is returned late or never.

    The model is trained on loans due before ``cutoff`` and uses only features available at checkout: the member's age,
    their late-return history up to the cutoff, and the item type.
    """

    def enrich_loans(loans: DataFrame) -> DataFrame:
        item_types = db.catalog_items.select("item_id", "item_type_id")
        return loans.join(item_types, "item_id", "left").join(
            db.members.select("member_id", "dob"), "member_id", "left"
        )

    train_df = db.loans.filter(
        (col("date_taken_out") < cutoff) & (col("due_date") < cutoff)
    )
    score_df = db.loans.filter(col("date_taken_out") >= cutoff)
    features = [
        centered_age_in_decades("date_taken_out"),
        *(col("item_type_id") == code for code in ITEM_TYPES),
    ]
    predictions = predict_from_member_history(
        enrich_loans(train_df).withColumn("label", is_open() | is_late()),
        enrich_loans(score_df),
        features,
        "late_probability",
    )
    return predictions.select("loan_id", "member_id", "late_probability")


def fine_payment_likelihood(
    db: Database, cutoff: date, window_days: int = 30
) -> DataFrame:
    """Predict the probability that each fine dated on or after ``cutoff`` receives any payment within ``window_days``.

    The model is trained on fines whose payment window closed before ``cutoff``, so later payments can't leak in. The
    features are the fine amount and the member's age and payment history.
    """
    first_payments = (
        db.repayments.filter(
            (col("amount_repaid") > 0) & (col("repayment_date") < cutoff)
        )
        .groupBy("overdue_fine_id")
        .agg(F.min("repayment_date").alias("first_paid"))
    )
    fines = with_fine_date(db.overdue_fines, db).join(
        db.members.select("member_id", "dob"), "member_id", "left"
    )
    train_df = (
        fines.filter(col("fine_date") < cutoff - timedelta(window_days))
        .join(first_payments, "overdue_fine_id", "left")
        .withColumn(
            "label", is_true(datediff("first_paid", "fine_date") <= window_days)
        )
    )
    features = [centered_age_in_decades("fine_date"), log("overdue_fine")]
    predictions = predict_from_member_history(
        train_df, fines.filter(col("fine_date") >= cutoff), features, "pay_probability"
    )
    return predictions.select("overdue_fine_id", "member_id", "pay_probability")
