"""Enforce the declared constraints on unvalidated tables by moving violating rows to quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loanshelf.functions.rules import violates_rules
from loanshelf.functions.text import normalize_text
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import skew_safe_join
from loanshelf.operators.parallel import map_concurrently
from loanshelf.schema import CODES, STORED_TABLES, Field, Table
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import TableChange

# In priority order: a quarantined row gets the first reason that applies.
QUARANTINE_REASONS = ("invalid", "email_taken", "missing_parent", "parent_quarantined")
_INVALID, _TAKEN, _MISSING_PARENT, _PARENT_QUARANTINED = range(len(QUARANTINE_REASONS))


def quarantine_table_name(table: Table) -> str:
    return f"quarantined_{table.name}"


def enforce_constraints(db: Database) -> dict[str, TableChange]:
    """Split each stored table into valid rows and quarantined rows with a ``reason``. No values are modified.

    Tables are validated in dependency order, parents first, and only keys are propagated to child tables. Full rows are
    moved once, at the end.
    """
    quarantined_keys: dict[str, DataFrame] = {}
    while pending := [
        table for table in STORED_TABLES if table.name not in quarantined_keys
    ]:
        ready = [
            table
            for table in pending
            if all(
                field.parent in quarantined_keys
                for field in _non_code_foreign_keys(table)
            )
        ]
        results = map_concurrently(
            db.spark,
            lambda table: materialize(
                _find_rows_to_quarantine(db, table, quarantined_keys)
            ),
            ready,
        )
        quarantined_keys |= {table.name: keys for table, keys in zip(ready, results)}

    changes = {}
    for table in STORED_TABLES:
        df, keys = db[table.name], quarantined_keys[table.name]
        changes[table.name] = TableChange(delete=keys)
        changes[quarantine_table_name(table)] = TableChange(
            append=df.join(keys, table.key)
        )
    return changes


def quarantined_rows(db: Database) -> DataFrame:
    """Return the table name, row key and reason for every quarantined row."""
    dfs = (
        db[quarantine_table_name(table)].select(lit(table.name), table.key, "reason")
        for table in STORED_TABLES
    )
    return union_all(df.toDF("table_name", "row_key", "reason") for df in dfs)


def _non_code_foreign_keys(table: Table) -> list[Field]:
    return [field for field in table.foreign_keys if field.parent not in CODES]


def _find_rows_to_quarantine(
    db: Database, table: Table, quarantined_keys: dict[str, DataFrame]
) -> DataFrame:
    df = db[table.name]
    is_invalid = violates_rules(table.fields, except_for="range")
    violations = [df.filter(is_invalid).select(table.key, lit(_INVALID).alias("fault"))]
    for field in table.fields:
        if field.unique:
            candidates = df.filter(~is_invalid).select(
                table.key, normalize_text(field.name).alias("value")
            )
            first_occurrences = candidates.groupBy("value").agg(
                F.min(table.key).alias(table.key)
            )
            duplicates = candidates.join(first_occurrences, table.key, "left_anti")
            violations.append(duplicates.select(table.key, lit(_TAKEN).alias("fault")))
    for field in _non_code_foreign_keys(table):
        missing_keys = (
            df.select(field.name)
            .distinct()
            .join(db[field.parent], field.name, "left_anti")
        )
        keys_with_reasons = [
            (missing_keys, _MISSING_PARENT),
            (quarantined_keys[field.parent], _PARENT_QUARANTINED),
        ]
        invalid_parent_keys = union_all(
            keys.select(field.name, lit(reason_code).alias("fault"))
            for keys, reason_code in keys_with_reasons
        )
        violations.append(
            skew_safe_join(df, invalid_parent_keys, field.name, how="inner").select(
                table.key, "fault"
            )
        )
    return (
        union_all(violations)
        .groupBy(table.key)
        .agg(lit(list(QUARANTINE_REASONS))[F.min("fault")].alias("reason"))
    )
