"""Row-level diffs between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from loanshelf.functions.conditions import first_true_name


def compare_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per ``inserted``, ``deleted`` or ``updated`` key, with the old and new rows as structs.

    The key is the first column. Values are cast to the schema of ``new_df`` and compared with exact, null-safe equality.
    """
    key_col = new_df.columns[0]
    before = old_df.select(
        key_col, struct(*new_df.columns).cast(new_df.schema.toNullable()).alias("old")
    )
    after = new_df.select(key_col, struct(*new_df.columns).alias("new"))
    change_kind = first_true_name(
        {"inserted": col("old").isNull(), "deleted": col("new").isNull()},
        otherwise="updated",
    )
    return (
        before.join(after, key_col, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .withColumn("change_kind", change_kind)
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, ignoring order but counting duplicates."""
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    return (
        signed.groupBy(left.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter(col("_surplus") != 0)
        .isEmpty()
    )
