"""General-purpose DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from loanshelf.schema import Table

MIN_SLICE_ROWS_SETTING = "spark.loanshelf.minSliceRows"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def empty_dataframe(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types, which the optimiser prunes from any plan."""
    null_exprs = (
        f"CAST(NULL AS {type_name}) AS {name}"
        for name, type_name in column_types.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a group isn't worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, "10000"))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all shuffle partitions.

    Use this before a step that multiplies rows, since Spark would otherwise size tasks by their input.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop redelivered requests, which are exact duplicates across all columns."""
    return requests.distinct()


def apply_column_defaults(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order, filling missing columns with defaults. Explicit nulls are kept."""
    input_columns = set(rows.columns)
    return rows.select(
        [
            (
                field.name
                if field.name in input_columns
                else lit(field.default).cast(field.type).alias(field.name)
            )
            for field in table.fields
        ]
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark limits each group to ``n`` rows before the shuffle, so a large group doesn't end up in one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def fill_missing_periods(counts: DataFrame, period_col: str, unit: str) -> DataFrame:
    """Add a row of zeros for each missing day or month (``unit``) between the first and last value of ``period_col``.

    ``counts`` has one row per period, so its size is bounded by the calendar and an unpartitioned window is safe.
    """
    step = expr(f"INTERVAL 1 {unit}")
    gap_end = coalesce(
        (lead(period_col).over(Window.orderBy(period_col)) - step).cast("date"),
        period_col,
    )
    periods = explode(sequence(period_col, "_until", step))
    filled = counts.withColumn("_until", gap_end).withColumn("_period", periods)
    is_original = col("_period") == col(period_col)
    values = [
        when(is_original, col(name)).otherwise(0).alias(name)
        for name in counts.columns
        if name != period_col
    ]
    return filled.select(col("_period").alias(period_col), *values)
