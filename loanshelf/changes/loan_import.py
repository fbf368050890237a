"""Import loans that already have ids, such as those exported by another branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanshelf.functions.conditions import first_true_name
from loanshelf.functions.rules import violates_rules
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import (
    skew_safe_semi_join,
    skew_safe_anti_join,
    lookup_by_keys,
    with_match_flag,
)
from loanshelf.operators.parallel import run_concurrently
from loanshelf.schema import LOANS
from loanshelf.sources.csv_files import UNREADABLE_LINE
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange, Snapshot

REJECTED_LOANS = "refused_loans"


def import_loans(db: Snapshot, rows: DataFrame) -> dict[str, TableChange]:
    """Append valid ``rows`` from ``read_csv_table`` to the loans table, and quarantine the rest with a reason.

    The import is idempotent: rows that already exist are skipped, and rows previously rejected for the same reason
    are not recorded again. Rows that share an id but differ in content are rejected.

    Invalid ids are computed first from the key columns alone. As long as there are few, full rows are never shuffled.
    """
    rows = materialize(rows)

    def find_orphan_keys(key: str, parent: DataFrame) -> DataFrame:
        return materialize(
            rows.select(key)
            .distinct()
            .join(lookup_by_keys(parent, rows, key), key, "left_anti")
        )

    new_rows, unknown_members, unknown_items = run_concurrently(
        db.spark,
        lambda: _get_new_rows(rows, db.loans),
        lambda: find_orphan_keys("member_id", db.members),
        lambda: find_orphan_keys("item_id", db.catalog_items),
    )
    flagged = with_match_flag(
        with_match_flag(new_rows, "lacks_member", unknown_members),
        "lacks_item",
        unknown_items,
    )
    reason = first_true_name(
        {
            "unreadable": col(UNREADABLE_LINE).isNotNull(),
            "invalid": violates_rules(LOANS.fields, except_for="range"),
            "duplicate_id": col("shares_id"),
            "unknown_member": col("lacks_member"),
            "unknown_item": col("lacks_item"),
        }
    )
    evaluated = flagged.select(*rows.columns, reason.alias("reason"))
    rejected = evaluated.filter(col("reason").isNotNull())
    return {
        "loans": TableChange(
            append=evaluated.filter(col("reason").isNull()).select(LOANS.columns)
        ),
        REJECTED_LOANS: TableChange(
            append=rejected.subtract(db.table_or_empty(REJECTED_LOANS, like=rejected))
        ),
    }


def _get_new_rows(rows: DataFrame, loans: DataFrame) -> DataFrame:
    """Return distinct ``rows`` not already in ``loans``, with ``shares_id`` set if another row or loan has their id."""
    existing = lookup_by_keys(loans, rows, "loan_id").withColumn(
        UNREADABLE_LINE, lit(None).cast("string")
    )
    duplicate_ids = materialize(_find_duplicate_ids(union_all([rows, existing])))
    variants = skew_safe_semi_join(
        union_all([rows, existing]), duplicate_ids, "loan_id"
    ).distinct()
    new_variants = variants.subtract(
        skew_safe_semi_join(existing, duplicate_ids, "loan_id")
    )
    flagged_variants = materialize(
        with_match_flag(new_variants, "shares_id", _find_duplicate_ids(variants))
    )
    return union_all(
        [
            skew_safe_anti_join(rows, duplicate_ids, "loan_id").withColumn(
                "shares_id", lit(False)
            ),
            flagged_variants,
        ]
    )


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return df.groupBy("loan_id").count().filter(col("count") > 1).select("loan_id")
