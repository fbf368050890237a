"""Reports on circulation and item usage over time."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from loanshelf.changes.checkouts import evaluate_checkouts
from loanshelf.functions.dates import loan_duration_days, is_late, is_open, month_start
from loanshelf.functions.id_sets import bit_at, id_bits, id_block
from loanshelf.functions.money import DAILY_RATE, cast_to_total, fee_for_days
from loanshelf.functions.text import code_label
from loanshelf.operators.frames import fill_missing_periods, top_n_per_group
from loanshelf.operators.joins import lookup_by_keys
from loanshelf.reports.lookups import typed_items
from loanshelf.schema import ITEM_TYPES
from loanshelf.sources.database import Database

# Must be below 63 so that a day bitmask never reaches the sign bit.
_DAYS_PER_WORD = 62
# Each HyperLogLog sketch has 2**14 registers.
_SKETCH_BITS = 14
_PERCENTILES = (50, 90, 99)


def daily_loan_stock(db: Database, daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Return daily checkouts, returns, open and overdue loans, and accrued fees, from the first to the last checkout.

    Loans are not exploded into one row per day. Each emits deltas on three dates, and the daily counts are running
    sums of those deltas. Fees use the same sums: overdue loans times the row's date, minus the sum of their due dates.
    The unpartitioned windows process one row per calendar day, regardless of the number of loans.
    """

    def running_total(col_name: str) -> Column:
        return F.sum(col_name).over(Window.orderBy("stock_date"))

    remaining_checkouts = F.sum("taken_out").over(Window.orderBy(desc("stock_date")))
    is_in_range = (running_total("taken_out") > 0) & (remaining_checkouts > 0)
    deltas = (
        _daily_stock_deltas(db)
        .withColumn("is_in_range", is_in_range)
        .filter("is_in_range")
        .drop("is_in_range")
    )
    overdue_days = running_total("overdue") * unix_date("stock_date") - running_total(
        "due_days"
    )
    return fill_missing_periods(deltas, "stock_date", "day").select(
        "stock_date",
        "taken_out",
        "brought_back",
        running_total("out").alias("loans_out"),
        running_total("overdue").alias("loans_overdue"),
        cast_to_total(fee_for_days(overdue_days, daily_rate)).alias("accrued_fees"),
    )


def _daily_stock_deltas(db: Database) -> DataFrame:
    """Return daily checkouts and returns, with deltas for open loans, overdue loans and the sum of their due dates."""
    loan_count = col("count")
    due_days = col("count") * unix_date("due_date")
    overdue_from = greatest("date_taken_out", "due_date")
    on_loan_flag = (is_open() | (col("date_returned") > col("date_taken_out"))).cast(
        "int"
    )
    overdue_flag = (is_open() | (col("date_returned") > overdue_from)).cast("int")
    counters = ("taken_out", "brought_back", "out", "overdue", "due_days")

    def build_event(event_date: Column, **deltas: Column) -> Column:
        return struct(
            event_date.alias("stock_date"),
            *(deltas.get(name, lit(0)).alias(name) for name in counters),
        )

    events = array(
        build_event(
            col("date_taken_out"), taken_out=loan_count, out=on_loan_flag * loan_count
        ),
        build_event(
            overdue_from,
            overdue=overdue_flag * loan_count,
            due_days=overdue_flag * due_days,
        ),
        build_event(
            col("date_returned"),
            brought_back=loan_count,
            out=-on_loan_flag * loan_count,
            overdue=-overdue_flag * loan_count,
            due_days=-overdue_flag * due_days,
        ),
    )
    return (
        db.loans.groupBy("date_taken_out", "due_date", "date_returned")
        .count()
        .select(inline(events))
        .filter(col("stock_date").isNotNull())
        .groupBy("stock_date")
        .agg(*(F.sum(name).alias(name) for name in counters))
    )


def circulation_summary(db: Database) -> DataFrame:
    """Aggregate loans, borrowers, late returns and loan duration by month and item type, with ``All`` subtotals.

    Borrowers are counted exactly using bitmaps, which, unlike distinct counts, can be merged into the subtotals.
    """
    measures = {
        "total_loans": count("*"),
        "still_open": count_if(is_open()),
        "returned_late": count_if(is_late()),
        "days_kept": F.sum(loan_duration_days()),
        "timed_loans": count(loan_duration_days()),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    item_type = coalesce(code_label("item_type_id", ITEM_TYPES), lit("Unknown"))
    mean_duration = try_divide("days_kept", "timed_loans").alias("mean_days_kept")
    return (
        db.loans.join(typed_items(db), "item_id", "left")
        .groupBy(
            month_start("date_taken_out").alias("month"),
            "item_type_id",
            id_block("member_id"),
        )
        .agg(
            id_bits("member_id").alias("members"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .withColumn(
            "loan_month", explode(array(date_format("month", "yyyy-MM"), lit("All")))
        )
        .withColumn("item_type", explode(array(item_type, lit("All"))))
        .groupBy("loan_month", "item_type", "id_block")
        .agg(bit_or("members").alias("members"), *sums)
        .groupBy("loan_month", "item_type")
        .agg(F.sum(bit_count("members")).alias("borrowers"), *sums)
        .select(
            "loan_month",
            "item_type",
            "total_loans",
            "borrowers",
            "still_open",
            "returned_late",
            mean_duration,
        )
    )


def most_borrowed_items(db: Database, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most borrowed items per year and item type, breaking ties by most distinct borrowers."""
    item_counts = db.loans.groupBy(
        F.year("date_taken_out").alias("loan_year"), "item_id"
    ).agg(
        count("*").alias("total_loans"), count_distinct("member_id").alias("borrowers")
    )
    order = [desc("total_loans"), desc("borrowers"), "item_id"]
    ranked = top_n_per_group(
        item_counts.join(typed_items(db), "item_id"),
        ["loan_year", "item_type"],
        order,
        top_n,
    )
    return ranked.select(
        "loan_year",
        "item_type",
        "place",
        "item_id",
        "item_title",
        "total_loans",
        "borrowers",
    )


def item_utilisation(db: Database, year: int) -> DataFrame:
    """Return each item's days on loan as a fraction of its days in the collection during ``year``.

    The days of the year are stored as a six-word bitmap. A bitwise OR over an item's loans avoids double-counting
    overlapping days, and is a regular aggregate that needs no sort.
    """
    first_day = date(year, 1, 1)
    days_in_year = date(year, 12, 31).timetuple().tm_yday
    words = range(math.ceil(days_in_year / _DAYS_PER_WORD))

    def mask_before(date_col: str, word: int) -> Column:
        """Return one word of the bitmask of days before ``date_col``. A null date covers the whole year."""
        day_offset = (
            least(datediff(date_col, lit(first_day)), lit(days_in_year))
            - word * _DAYS_PER_WORD
        )
        bit_offset = greatest(least(day_offset, lit(_DAYS_PER_WORD)), lit(0))
        return bit_at(bit_offset) - 1

    def mask_between(start_col: str, end_col: str, word: int) -> Column:
        return mask_before(end_col, word).bitwiseAND(
            bitwise_not(mask_before(start_col, word))
        )

    loan_masks = db.loans.groupBy("item_id").agg(
        array(
            [
                bit_or(mask_between("date_taken_out", "date_returned", word))
                for word in words
            ]
        ).alias("on_loan"),
        F.max("date_taken_out").alias("last_loan_date"),
    )
    held_masks = [mask_between("date_added", "date_removed", word) for word in words]
    days_on_loan = sum(
        bit_count(held_masks[word].bitwiseAND(col("on_loan")[word])) for word in words
    )
    items = db.catalog_items.join(loan_masks, "item_id", "left").withColumns(
        {
            "days_held": sum(map(bit_count, held_masks)),
            "days_on_loan": zeroifnull(days_on_loan),
        }
    )
    utilisation = try_divide("days_on_loan", "days_held").alias("utilisation")
    return items.select(
        "item_id", "days_held", "days_on_loan", utilisation, "last_loan_date"
    )


def unmet_demand(db: Database, requests: DataFrame) -> DataFrame:
    """Return catalogue items for which checkout ``requests`` would be rejected, with their expected return dates."""
    evaluated = evaluate_checkouts(db, requests).filter(
        col("outcome").isin("lent", "not_available")
    )
    is_rejected = col("outcome") == "not_available"
    member_demand = evaluated.groupBy("item_id", "member_id").agg(
        count_if(is_rejected).alias("refused_requests"),
        F.min(when(is_rejected, col("requested_at"))).alias("first_refused_at"),
        F.max(when(~is_rejected, col("due_date"))).alias("served_until"),
    )
    item_demand = member_demand.groupBy("item_id").agg(
        F.sum("refused_requests").alias("refused_requests"),
        count_if(col("served_until").isNull()).alias("waiting_members"),
        F.min("first_refused_at").alias("first_refused_at"),
        F.max("served_until").alias("served_until"),
    )
    latest_due_dates = (
        db.loans.filter(is_open())
        .groupBy("item_id")
        .agg(F.max("due_date").alias("out_until"))
    )
    expected_return = coalesce("served_until", "out_until").alias("expected_back")
    return (
        item_demand.filter(col("refused_requests") > 0)
        .join(lookup_by_keys(db.catalog_items, requests, "item_id"), "item_id")
        .join(lookup_by_keys(latest_due_dates, requests, "item_id"), "item_id", "left")
        .select(
            "item_id",
            "item_title",
            "refused_requests",
            "waiting_members",
            "first_refused_at",
            expected_return,
        )
    )


def approx_active_borrowers(db: Database) -> DataFrame:
    """Estimate distinct borrowers per month and over the trailing 12 months, using one HyperLogLog sketch per month.

    The standard error is below 1%. The loans are scanned once, and only sketches are shuffled.
    """
    monthly_sketches = db.loans.groupBy(
        month_start("date_taken_out").alias("month")
    ).agg(
        count("*").alias("loans"),
        hll_sketch_agg("member_id", _SKETCH_BITS).alias("sketch"),
    )
    is_same_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month", col("months_later")).alias("month_start"))
        .agg(
            F.max(when(is_same_month, col("loans"))).alias("total_loans"),
            F.max(when(is_same_month, hll_sketch_estimate("sketch"))).alias(
                "borrowers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("borrowers_12_months"),
        )
        .filter(col("total_loans").isNotNull())
    )


def loan_length_quantiles(db: Database) -> DataFrame:
    """Return the median and upper percentiles of loan duration in days, per item type and year.

    Durations are whole days, so a histogram is exact, as well as smaller and faster to merge than a quantile sketch.
    """
    group_cols = ["item_type_id", "loan_year"]
    histogram = (
        db.loans.select(
            "item_id",
            F.year("date_taken_out").alias("loan_year"),
            loan_duration_days().alias("days"),
        )
        .dropna()
        .join(typed_items(db), "item_id")
        .groupBy(*group_cols, "days")
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(group_window.orderBy("days")),
            "returned_loans": F.sum("count").over(group_window),
        }
    )
    quantiles = (
        F.min(
            when(col("rank") * 100 >= col("returned_loans") * percent, col("days"))
        ).alias(f"p{percent}_days")
        for percent in _PERCENTILES
    )
    return ranked.groupBy(*group_cols, "returned_loans").agg(*quantiles)
