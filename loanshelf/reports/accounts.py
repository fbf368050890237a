"""Reports on member balances, fines and payments."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
    year,
    zeroifnull,
)

from loanshelf.functions.conditions import first_true_name
from loanshelf.functions.dates import (
    as_of_timestamp,
    days_overdue,
    is_open,
    is_overdue,
    month_start,
)
from loanshelf.functions.money import (
    DAILY_RATE,
    cast_to_total,
    fee_for_days,
    sum_amounts,
)
from loanshelf.operators.frames import union_all
from loanshelf.operators.ordered import OrderedGroups, running_count, running_sum
from loanshelf.schema import CARD, CASH
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize


def with_fine_date(fines: DataFrame, db: Database) -> DataFrame:
    """Add ``fine_date`` to ``fines``: the loan's return date, or null if the loan is missing or still open."""
    return fines.join(
        db.loans.select("loan_id", col("date_returned").alias("fine_date")),
        "loan_id",
        "left",
    )


def member_accounts(
    db: Database, as_of: datetime | None = None, daily_rate: Decimal = DAILY_RATE
) -> DataFrame:
    """Summarise each member's loans, accrued fees, fines and payments. ``unreferenced`` members can be deleted."""
    as_of_ts = as_of_timestamp(as_of)
    loans = db.loans.groupBy("member_id").agg(
        count("*").alias("total_loans"),
        count_if(is_open()).alias("open_loans"),
        count_if(is_overdue(as_of_ts)).alias("overdue_loans"),
        F.sum(when(is_overdue(as_of_ts), days_overdue(as_of_ts))).alias("overdue_days"),
        F.max("date_taken_out").alias("last_loan_date"),
    )
    fines = db.overdue_fines.groupBy("member_id").agg(
        F.sum("overdue_fine").alias("fines_charged"),
        F.sum("outstanding_balance").alias("booked_balance"),
    )
    payments = db.repayments.groupBy("member_id").agg(
        F.sum("amount_repaid").alias("paid_total")
    )
    is_unreferenced = (
        col("total_loans").isNull()
        & col("fines_charged").isNull()
        & col("paid_total").isNull()
    )
    return (
        db.members.join(loans, "member_id", "left")
        .join(fines, "member_id", "left")
        .join(payments, "member_id", "left")
        .select(
            "member_id",
            *(
                zeroifnull(name).alias(name)
                for name in ("total_loans", "open_loans", "overdue_loans")
            ),
            cast_to_total(fee_for_days(col("overdue_days"), daily_rate)).alias(
                "accrued_fees"
            ),
            "last_loan_date",
            *(
                cast_to_total(name).alias(name)
                for name in ("fines_charged", "booked_balance", "paid_total")
            ),
            is_unreferenced.alias("unreferenced"),
        )
    )


def member_statements(db: Database) -> DataFrame:
    """Return each member's fines and their payments, regardless of payer, numbered by date with a running balance."""
    fines = with_fine_date(db.overdue_fines, db).select(
        lit("fine").alias("entry_kind"),
        col("overdue_fine_id").alias("entry_id"),
        "member_id",
        col("fine_date").alias("entry_date"),
        col("overdue_fine").alias("amount"),
    )
    debtors = db.overdue_fines.select(
        "overdue_fine_id", col("member_id").alias("debtor_id")
    )
    payments = db.repayments.join(debtors, "overdue_fine_id").select(
        lit("payment").alias("entry_kind"),
        col("repayment_id").alias("entry_id"),
        col("debtor_id").alias("member_id"),
        col("repayment_date").alias("entry_date"),
        (-col("amount_repaid")).alias("amount"),
    )
    entries = materialize(union_all([fines, payments]))
    by_member = OrderedGroups(
        entries, keys=["member_id"], order=["entry_date", "entry_kind", "entry_id"]
    )
    lines = by_member.before(
        by_member.rows,
        earlier_lines=running_count(),
        opening_balance=running_sum("amount"),
    )
    return lines.select(
        "entry_kind",
        "entry_id",
        "member_id",
        (col("earlier_lines") + 1).alias("line_no"),
        "entry_date",
        "amount",
        cast_to_total(col("opening_balance") + col("amount")).alias("running_balance"),
    )


def fine_aging(db: Database, as_of_date: date | None = None) -> DataFrame:
    """Aggregate unpaid fines, debtors and balance by days from the late return to ``as_of_date`` (default: today)."""
    age = datediff(lit(as_of_date or date.today()), "fine_date")
    age_bands = {
        "0-30": age <= 30,
        "31-90": age <= 90,
        "91-365": age <= 365,
        "over 365": age > 365,
    }
    return (
        with_fine_date(db.overdue_fines.filter(col("outstanding_balance") > 0), db)
        .groupBy(first_true_name(age_bands, otherwise="unknown").alias("age_band"))
        .agg(
            count("*").alias("fines"),
            count_distinct("member_id").alias("debtors"),
            sum_amounts("outstanding_balance").alias("balance"),
        )
    )


def monthly_takings(db: Database) -> DataFrame:
    """Return net fine revenue by month and payment method, with the refunds included and a year-to-date total."""
    amount = col("amount_repaid")
    method = col("repayment_method_id")
    monthly_totals = db.repayments.groupBy(
        month_start("repayment_date").alias("month_start")
    ).agg(
        count("*").alias("payments"),
        sum_amounts(when(method == CASH, amount)).alias("cash"),
        sum_amounts(when(method == CARD, amount)).alias("card"),
        sum_amounts(when(~method.isin(CASH, CARD), amount)).alias("other_methods"),
        sum_amounts(when(amount < 0, amount)).alias("refunds"),
    )
    ytd_window = Window.partitionBy(year("month_start")).orderBy("month_start")
    revenue = col("cash") + col("card") + col("other_methods")
    return monthly_totals.withColumn(
        "year_to_date", cast_to_total(F.sum(revenue).over(ytd_window))
    )
