"""Helpers for combining boolean columns. All of them treat a null condition as false."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def is_true(condition: Column | str) -> Column:
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return is_true(reduce(operator.or_, conditions))


def first_true_name(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none is true."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()),
        lit(otherwise),
    )


def all_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as a sorted, comma-separated string; empty if none is true."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
