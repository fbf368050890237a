"""Lookups that enrich loans with member names and item labels.

These are plain inner joins to tables with a unique join key, so adaptive query execution handles skewed members or
items. Rows with an unknown member, item or code are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanshelf.functions.text import code_label, full_name
from loanshelf.schema import ITEM_STATUSES, ITEM_TYPES
from loanshelf.sources.database import Database


def typed_items(db: Database) -> DataFrame:
    """Return items with a known type, adding its label as ``item_type``."""
    valid_items = db.catalog_items.filter(col("item_type_id").isin(*ITEM_TYPES))
    return valid_items.withColumn("item_type", code_label("item_type_id", ITEM_TYPES))


def labelled_items(db: Database) -> DataFrame:
    """Return items with a known type and status, adding the ``item_type`` and ``item_status`` labels."""
    valid_items = typed_items(db).filter(col("item_status_id").isin(*ITEM_STATUSES))
    return valid_items.withColumn(
        "item_status", code_label("item_status_id", ITEM_STATUSES)
    )


def member_names(db: Database) -> DataFrame:
    return db.members.select("member_id", full_name().alias("full_name"))


def with_full_name(df: DataFrame, db: Database) -> DataFrame:
    return df.join(member_names(db), "member_id")
