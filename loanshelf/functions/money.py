"""Fee, balance and total expressions using exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from loanshelf.functions.dates import days_late, is_late
from loanshelf.schema import FEE, TOTAL

# Fee charged for each day that a loan is late.
DAILY_RATE = Decimal("0.10")


def fee_for_days(days: Column, daily_rate: Decimal = DAILY_RATE) -> Column:
    return days * lit(Decimal(str(daily_rate)))


def late_fee(daily_rate: Decimal = DAILY_RATE) -> Column:
    """Compute the fee for a late return; null if the loan isn't late or the fee overflows the ``FEE`` type."""
    return when(is_late(), fee_for_days(days_late(), daily_rate).try_cast(FEE))


def assessed_fee(daily_rate: Decimal = DAILY_RATE) -> Column:
    """Return the loan's computed late fee, falling back to its existing ``overdue_fee``."""
    return coalesce(late_fee(daily_rate), "overdue_fee")


def balance_after(repaid: Column) -> Column:
    """Compute a fine's outstanding balance. It may be negative and may need more precision than either operand."""
    return (col("overdue_fine") - repaid).cast(TOTAL)


def cast_to_total(amount: Column | str) -> Column:
    """Cast an amount to the ``TOTAL`` type, treating null as zero."""
    return zeroifnull(amount).cast(TOTAL)


def sum_amounts(amount: Column | str) -> Column:
    """Sum an amount exactly, returning zero if there are no rows."""
    return cast_to_total(F.sum(amount))
