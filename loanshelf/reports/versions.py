"""Table profiles, control totals and diffs between database versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, when, zeroifnull

from loanshelf.functions.conditions import all_true_names
from loanshelf.functions.money import sum_amounts
from loanshelf.operators.compare import compare_rows
from loanshelf.operators.frames import union_all
from loanshelf.schema import MEMBERS, STORED_TABLES, TOTAL, Table
from loanshelf.sources.database import Database
from loanshelf.sources.store import Snapshot

_AMOUNT_COLUMNS = {
    "loans": "overdue_fee",
    "overdue_fines": "outstanding_balance",
    "repayments": "amount_repaid",
}
_TO_NUMERIC_FUNCTIONS = {"date": "unix_date", "string": "length"}
_CHANGE_KINDS = ("inserted", "updated", "deleted")


def describe_tables(db: Database, tables: Sequence[Table]) -> DataFrame:
    """Return the data type, row count and null count for each column of the given tables."""
    db.open_all(tables)
    profile_df = union_all(
        _profile_table(table.name, db[table.name]) for table in tables
    ).select(inline("entries"))
    return profile_df.toDF(
        "table_name", "column_name", "column_type", "row_count", "null_count"
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    entries = ", ".join(
        f"struct('{name}', '{column}', '{type_name}', count(*), count(*) - count({column}))"
        for column, type_name in df.dtypes
    )
    return df.selectExpr(f"array({entries}) AS entries")


def control_totals(db: Database, tables: Sequence[Table]) -> DataFrame:
    """Return each column's row count, null count and exact sum. Dates are summed as epoch days, strings by length."""

    def compute_totals(table: Table) -> DataFrame:
        entries = ", ".join(
            f"struct('{table.name}', '{column}', count(*), count(*) - count({column}), "
            f"CAST(zeroifnull(sum(CAST({_TO_NUMERIC_FUNCTIONS.get(type_name, '')}({column}) AS DECIMAL(28, 2)))) AS DECIMAL(38, 2)))"
            for column, type_name in db[table.name].dtypes
        )
        return db[table.name].selectExpr(f"array({entries}) AS entries")

    totals_df = union_all(map(compute_totals, tables)).select(inline("entries"))
    return totals_df.toDF(
        "table_name", "column_name", "row_count", "null_count", "value_total"
    )


def member_changes(old: Snapshot, new: Snapshot) -> DataFrame:
    """Return the members that differ between two versions, with the changed columns and the old and new email."""
    change_conditions = {
        name: ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
        for name in MEMBERS.columns
    }
    return compare_rows(*new.differing_from(old, "members")).select(
        "member_id",
        "change_kind",
        when(col("change_kind") == "updated", all_true_names(change_conditions)).alias(
            "changed_columns"
        ),
        col("old.email").alias("old_email"),
        col("new.email").alias("new_email"),
    )


def table_changes(old: Snapshot, new: Snapshot) -> DataFrame:
    """Summarize each stored table in ``new``: row count, max ID, total amount and change counts since ``old``."""

    def diff_table(table: Table) -> DataFrame:
        diff_df = compare_rows(*new.differing_from(old, table.name))
        return diff_df.select(lit(table.name).alias("table_name"), "change_kind")

    summary_df = union_all(
        _summarize_table(table, new[table.name]) for table in STORED_TABLES
    )
    counts = union_all(map(diff_table, STORED_TABLES)).groupBy("table_name")
    counts = counts.agg(
        *(count_if(col("change_kind") == kind).alias(kind) for kind in _CHANGE_KINDS)
    )
    return summary_df.join(counts, "table_name", "left").select(
        "table_name",
        "rows_total",
        *(zeroifnull(kind).alias(f"rows_{kind}") for kind in _CHANGE_KINDS),
        "highest_id",
        "amount_total",
    )


def _summarize_table(table: Table, df: DataFrame) -> DataFrame:
    amount_column = _AMOUNT_COLUMNS.get(table.name)
    return df.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("rows_total"),
        F.max(table.key).alias("highest_id"),
        (sum_amounts(amount_column) if amount_column else lit(None).cast(TOTAL)).alias(
            "amount_total"
        ),
    )
