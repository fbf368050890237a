"""Validate the constraints declared in ``schema``. Each ``check_`` function lists violations; the audit counts them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from loanshelf import schema
from loanshelf.functions.conditions import any_of
from loanshelf.functions.id_sets import id_bits, id_block
from loanshelf.functions.rules import rule_violations, size_limit, value_size
from loanshelf.functions.text import email_key, normalize_text
from loanshelf.operators.frames import union_all
from loanshelf.operators.joins import skew_safe_join, skew_safe_semi_join
from loanshelf.schema import CODES, FEEDS, STORED_TABLES, Field, Table
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize

_INPUTS = (*STORED_TABLES, *FEEDS)
_MEMBER_TABLES = (schema.MEMBERS, schema.ARCHIVED_MEMBERS)


def _collect_violations(
    db: Database, checks: Mapping[Table, Sequence[tuple[Column, Column]]]
) -> DataFrame:
    """Return the table name, row key and details of each violation. A check is a (condition, details struct) pair.

    Each table is scanned once, and valid rows are filtered out before any explode or shuffle.
    """

    def find_violations(table: Table) -> DataFrame:
        violations = array_compact(
            array([when(condition, details) for condition, details in checks[table]])
        )
        invalid_df = db[table.name].filter(
            any_of(condition for condition, _ in checks[table])
        )
        return invalid_df.select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
            inline(violations),
        )

    tables_to_check = [table for table in checks if checks[table]]
    db.open_all(tables_to_check)
    return union_all(map(find_violations, tables_to_check)).distinct()


def _column_name(field: Field) -> Column:
    return lit(field.name).alias("column_name")


def _is_missing(table: Table, field: Field) -> Column:
    """Return a condition that is true where a required field is null.

    In the member feed, registrations require the member fields, while other requests require only the id.
    """
    is_null = col(field.name).isNull()
    if table == schema.MEMBER_REQUESTS and field in schema.MEMBERS.fields:
        is_registration = col("request_kind") == "add"
        return is_null & (
            is_registration if field in schema.MEMBER_FIELDS else ~is_registration
        )
    return is_null


def check_not_null(db: Database, tables: Sequence[Table] = _INPUTS) -> DataFrame:
    """Return one row per missing required value."""

    def build_null_checks(table: Table) -> list[tuple[Column, Column]]:
        return [
            (_is_missing(table, field), struct(_column_name(field)))
            for field in table.fields
            if field.required
        ]

    return _collect_violations(
        db, {table: build_null_checks(table) for table in tables}
    )


def check_email_format(db: Database, tables: Sequence[Table] = _INPUTS) -> DataFrame:
    """Return emails that don't match the declared format. Null emails pass this check."""
    check = rule_violations(schema.MEMBERS.field("email"))["format"], struct("email")
    return _collect_violations(
        db, {table: [check] for table in tables if "email" in table.columns}
    )


def _bounded_fields(table: Table) -> list[Field]:
    """Return the fields whose type allows larger values than their target column.

    Payment request amounts are checked against the repayments table, where they are written.
    """
    if table == schema.PAYMENT_REQUESTS:
        return [schema.REPAYMENTS.field("amount_repaid")]
    return [field for field in table.fields if field.max_length]


def check_value_bounds(db: Database, tables: Sequence[Table] = _INPUTS) -> DataFrame:
    """Report string length and decimal precision violations. Values are omitted because they may be passwords."""

    def build_size_check(field: Field) -> tuple[Column, Column]:
        size = value_size(field, col(field.name))
        limit = lit(size_limit(field))
        return size > limit, struct(
            _column_name(field), size.alias("actual_size"), limit.alias("size_limit")
        )

    return _collect_violations(
        db,
        {
            table: [build_size_check(field) for field in _bounded_fields(table)]
            for table in tables
        },
    )


def check_primary_keys(db: Database, tables: Sequence[Table] = _INPUTS) -> DataFrame:
    """Return null or duplicate primary keys, including across current and archived members (``all_members``).

    ``distinct_rows`` is 1 when the rows sharing a key are exact duplicates.
    """
    db.open_all(tables)
    dfs = {table.name: db[table.name] for table in tables}
    return _find_invalid_keys(
        {**dfs, "all_members": union_all([db.members, db.archived_members])}
    )


def _find_invalid_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and duplicate values in each table's first column, with their total and distinct row counts.

    The first pass shuffles only key bitmaps, to find id blocks with more rows than distinct keys. Full rows are
    compared only within those blocks, and tables without violations aren't scanned again.
    """
    keyed_dfs = {
        name: df.withColumnRenamed(df.columns[0], "row_key")
        for name, df in tables.items()
    }
    has_invalid_keys = F.count("*") > zeroifnull(bit_count(id_bits("row_key")))
    blocks = union_all(
        df.groupBy(id_block("row_key")).agg(
            lit(name).alias("table_name"), has_invalid_keys.alias("is_crowded")
        )
        for name, df in keyed_dfs.items()
    )
    blocks = materialize(blocks.filter("is_crowded"))

    def count_identical_rows(name: str) -> DataFrame:
        df = keyed_dfs[name].select("*", id_block("row_key"))
        df = skew_safe_semi_join(
            df, blocks.filter(col("table_name") == name), "id_block"
        )
        return (
            df.groupBy(df.columns)
            .count()
            .select(lit(name).alias("table_name"), "row_key", "count")
        )

    affected_tables = [
        row.table_name for row in blocks.select("table_name").distinct().collect()
    ]
    return (
        union_all(
            [
                count_identical_rows(next(iter(keyed_dfs))).limit(0),
                *map(count_identical_rows, affected_tables),
            ]
        )
        .groupBy("table_name", "row_key")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter((col("row_count") > 1) | col("row_key").isNull())
    )


def check_unique_email(db: Database, nulls_distinct: bool = False) -> DataFrame:
    """Return members with duplicate emails within their table. Nulls compare equal unless ``nulls_distinct`` is set."""
    members = union_all(
        db[table.name].select(
            lit(table.name).alias("table_name"), "member_id", "email", email_key()
        )
        for table in _MEMBER_TABLES
    )
    if nulls_distinct:
        members = members.filter(col("email").isNotNull())
    groups = members.groupBy("table_name", "email_key").agg(
        F.count("*").alias("group_size"), F.min("member_id").alias("first_member_id")
    )
    duplicate_groups = groups.filter(col("group_size") > 1)
    return skew_safe_join(
        members, duplicate_groups, "table_name", "email_key", how="inner"
    ).drop("email_key")


def _find_orphan_rows(db: Database, df: DataFrame, field: Field) -> DataFrame:
    """Return rows whose foreign key is non-null and has no match in the parent table."""
    if field.parent in CODES:
        return df.filter(rule_violations(field)["reference"])
    return df.filter(col(field.name).isNotNull()).join(
        db[field.parent], field.name, "left_anti"
    )


def check_foreign_keys(db: Database) -> DataFrame:
    """Return one row per foreign key violation in the stored tables."""
    return union_all(
        _find_orphan_rows(db, db[table.name], field).select(
            lit(table.name).alias("table_name"),
            _column_name(field),
            col(table.key).alias("row_key"),
            col(field.name).cast("bigint").alias("missing_id"),
        )
        for table in STORED_TABLES
        for field in table.foreign_keys
    )


def audit_constraints(db: Database) -> DataFrame:
    """Count the stored rows that violate each declared constraint, including constraints with no violations."""
    db.open_all(STORED_TABLES)
    invalid_keys = materialize(
        _find_invalid_keys({table.name: db[table.name] for table in STORED_TABLES})
    )
    return union_all(
        counts
        for table in STORED_TABLES
        for counts in _count_violations(db, table, invalid_keys)
    )


def _count_violations(
    db: Database, table: Table, invalid_keys: DataFrame
) -> Iterable[DataFrame]:
    def aggregate_counts(
        df: DataFrame, count_exprs: Mapping[tuple[str, str], Column]
    ) -> DataFrame:
        """Evaluate each aggregate over ``df``, returning one row per rule and column."""
        entries = [
            struct(
                lit(table.name),
                lit(rule),
                lit(column),
                zeroifnull(count).alias("violations"),
            )
            for (rule, column), count in count_exprs.items()
        ]
        counts_df = df.agg(array(entries).alias("entries")).select(inline("entries"))
        return counts_df.toDF("table_name", "rule_name", "column_name", "violations")

    table_df = db[table.name]
    # Skip range checks: the column type already enforces the limit on stored amounts.
    row_level_counts = {
        (rule, field.name): count_if(is_violated)
        for field in table.fields
        for rule, is_violated in rule_violations(field).items()
        if rule != "range"
    }
    yield aggregate_counts(table_df, row_level_counts)
    yield aggregate_counts(
        invalid_keys.filter(col("table_name") == table.name),
        {("primary_key", table.key): F.sum("row_count")},
    )
    for field in table.fields:
        if field.unique:
            duplicates = (
                table_df.groupBy(normalize_text(field.name))
                .count()
                .filter(col("count") > 1)
            )
            yield aggregate_counts(duplicates, {("unique", field.name): F.sum("count")})
        if field.parent and field.parent not in CODES:
            orphans = _find_orphan_rows(db, table_df.groupBy(field.name).count(), field)
            yield aggregate_counts(orphans, {("reference", field.name): F.sum("count")})
