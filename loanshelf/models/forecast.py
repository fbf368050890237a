"""Loan demand forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    datediff,
    dayofweek,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from loanshelf.reports.lookups import typed_items
from loanshelf.sources.database import Database

# Use whole weeks so that every weekday is equally represented in each period.
_RECENT_DAYS = 28
_YEAR_DAYS = 364
# Pseudo-count of loans that shrinks the seasonal factor towards 1 (no change).
_SEASON_PRIOR_LOANS = 200


def loan_demand_forecast(
    db: Database, start: date, horizon_days: int = 28, half_life_days: int = _YEAR_DAYS
) -> DataFrame:
    """Return forecast and actual daily loans per item type for ``horizon_days``, trained on all loans before ``start``.

    The forecast is the daily mean of the last four weeks, multiplied by a seasonal factor (the change after the same
    weeks in all prior years) and allocated by historical weekday and item type shares. A loan's weight halves every
    ``half_life_days``. The window functions run over one row per item type and day, regardless of loan volume.
    """
    if not 0 < horizon_days <= _YEAR_DAYS:
        raise ValueError(f"days must be between 1 and {_YEAR_DAYS}, not {horizon_days}")
    end_date = start + timedelta(horizon_days - 1)
    daily_counts = (
        db.loans.filter(col("date_taken_out") <= end_date)
        .join(typed_items(db), "item_id")
        .groupBy("item_type_id", col("date_taken_out").alias("loan_date"))
        .count()
    )
    date_spine = explode(sequence(lit(start), lit(end_date))).alias("loan_date")
    grid = (
        db["item_types"]
        .select("item_type_id", date_spine)
        .join(daily_counts, ["item_type_id", "loan_date"], "full")
    )

    # Year and day offsets count backwards from the day before the start date.
    age_days = datediff(lit(start), "loan_date") - 1
    year_offset = floor(age_days / _YEAR_DAYS)
    day_offset = age_days % _YEAR_DAYS
    in_baseline = day_offset < _RECENT_DAYS
    in_horizon = day_offset >= _YEAR_DAYS - horizon_days
    years_with_data = collect_set(
        when(
            in_baseline & (day_offset >= _RECENT_DAYS - 7) & (year_offset > 0),
            year_offset,
        )
    )
    grid = grid.withColumn("years", years_with_data.over(Window.partitionBy()))

    def sum_weighted_loans(
        condition: Column, days_ago: Column, *partition_cols: Column | str
    ) -> Column:
        """Sum the time-decayed historical loans that match ``condition``, partitioned by ``partition_cols``."""
        weighted = when(
            (age_days >= 0) & condition,
            col("count") * F.pow(0.5, days_ago / half_life_days),
        )
        return zeroifnull(
            F.sum(weighted.cast("decimal(28,12)")).over(
                Window.partitionBy(*partition_cols)
            )
        ).cast("double")

    def share_by(key: Column | str) -> Column:
        return zeroifnull(
            try_divide(
                sum_weighted_loans(lit(True), age_days, key),
                sum_weighted_loans(lit(True), age_days),
            )
        )

    def sum_prior_years(in_period: Column, years_ago: Column) -> Column:
        return sum_weighted_loans(
            in_period & array_contains("years", years_ago), (years_ago - 1) * _YEAR_DAYS
        )

    horizon_loans = sum_prior_years(in_horizon, year_offset + 1) * (
        _RECENT_DAYS / horizon_days
    )
    seasonal_factor = (horizon_loans + _SEASON_PRIOR_LOANS) / (
        sum_prior_years(in_baseline, year_offset) + _SEASON_PRIOR_LOANS
    )
    weekly_loans = (
        sum_weighted_loans(age_days < _RECENT_DAYS, lit(0))
        * (7 / _RECENT_DAYS)
        * seasonal_factor
    )
    forecast = (
        weekly_loans * share_by(dayofweek("loan_date")) * share_by("item_type_id")
    )
    return grid.select(
        "item_type_id",
        "loan_date",
        zeroifnull("count").alias("actual_loans"),
        forecast.alias("forecast_loans"),
    ).filter(col("loan_date") >= start)
