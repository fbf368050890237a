"""Spark SQL interface to the tables, views and reports.

    SELECT * FROM loans_by_date WHERE loan_date = DATE '2023-02-19'
    SELECT member_id, open_loan_count(member_id) FROM members
    SELECT * FROM overdue_loans(localtimestamp()) ORDER BY date_taken_out DESC

The functions are SQL UDFs, so Catalyst inlines them: a scalar function called for every row of a table is planned as
one aggregate and one join. As with any subquery, a table function does not guarantee row order. All views and
functions registered here are temporary and session-scoped.
"""

from __future__ import annotations

from loanshelf.functions.dates import is_open
from loanshelf.functions.money import DAILY_RATE
from loanshelf.functions.text import code_label
from loanshelf.functions.wildcards import title_contains_sql
from loanshelf.reports.loans import (
    ACCRUED_FEE_TYPE,
    NOTICE_DAYS,
    count_by_date,
    loan_history_details,
)
from loanshelf.reports.lookups import typed_items, with_full_name
from loanshelf.schema import AVAILABLE, CODE_TABLES, ITEM_TYPES, STORED_TABLES
from loanshelf.sources.database import Database

_VIEWS = {
    "loan_history_details": loan_history_details,
    "loans_by_date": lambda db: count_by_date(db.loans),
    "typed_items": typed_items,
    "open_loan_details": lambda db: (
        with_full_name(db.loans.filter(is_open()), db)
        .join(db.catalog_items, "item_id")
        .withColumn("item_type", code_label("item_type_id", ITEM_TYPES))
    ),
}

_AVAILABLE_PER_TYPE = f"""SELECT item_type_id, count(*) AS items FROM catalog_items
    WHERE item_status_id = {AVAILABLE} AND item_type_id IS NOT NULL GROUP BY item_type_id"""
# Up to this many type codes, use a map lookup to avoid shuffling the calling query. Above it, fall back to a join.
_MAX_MAPPED_TYPES = 256
_JOINED_AVAILABLE_COUNT = f"""(type_code INT) RETURNS INT
    RETURN SELECT count(*) FROM catalog_items WHERE item_type_id <=> type_code AND item_status_id = {AVAILABLE}"""

# Function name -> (required views, SQL definition). Null-safe equality (<=>) lets Spark split a skewed join key
# (see operators.joins); the stored columns are never null, so a null argument still returns a count of 0.
_FUNCTIONS = {
    "open_loan_count": (
        ["loans"],
        """(member BIGINT) RETURNS INT
        RETURN SELECT count(*) FROM loans WHERE member_id <=> member AND date_returned IS NULL""",
    ),
    "available_item_count": (
        ["catalog_items"],
        f"""(type_code INT) RETURNS INT
        RETURN zeroifnull(try_element_at(
            (SELECT map_from_entries(collect_list(struct(*))) FROM ({_AVAILABLE_PER_TYPE})), type_code
        ))""",
    ),
    "search_catalog": (
        ["catalog_items"],
        f"""(term STRING) RETURNS TABLE
        RETURN SELECT * FROM catalog_items WHERE {title_contains_sql("term")}""",
    ),
    "loans_due_soon": (
        ["open_loan_details"],
        f"""(as_of TIMESTAMP_NTZ, days INT DEFAULT {NOTICE_DAYS}) RETURNS TABLE
        RETURN SELECT loan_id, full_name AS member_name, item_title, due_date
        FROM open_loan_details
        WHERE due_date <= as_of + make_dt_interval(days)""",
    ),
    "member_loan_history": (
        ["loans", "typed_items"],
        """(member BIGINT) RETURNS TABLE
        RETURN SELECT loan_id, item_title, item_type, date_taken_out, due_date, date_returned
        FROM loans JOIN typed_items USING (item_id)
        WHERE member_id = member""",
    ),
    "overdue_loans": (
        ["open_loan_details"],
        f"""(as_of TIMESTAMP_NTZ, daily_rate DECIMAL(8,4) DEFAULT {DAILY_RATE}) RETURNS TABLE
        RETURN SELECT loan_id, full_name, item_title, item_type, date_taken_out, due_date,
            CAST(datediff(CAST(as_of AS DATE), due_date) * daily_rate AS {ACCRUED_FEE_TYPE}) AS overdue_fee
        FROM open_loan_details
        WHERE due_date < as_of AND item_type IS NOT NULL""",
    ),
}


def register_views(db: Database, *names: str) -> None:
    """Register the named tables and views as temporary views."""
    for name in names:
        (_VIEWS[name](db) if name in _VIEWS else db[name]).createOrReplaceTempView(name)


def register_functions(db: Database, *names: str) -> None:
    """Register the named SQL functions and the views they depend on."""
    register_views(db, *{view for name in names for view in _FUNCTIONS[name][0]})
    for name in names:
        db.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{_definition(db, name)}"
        )


def _definition(db: Database, name: str) -> str:
    if (
        name == "available_item_count"
        and db.spark.sql(_AVAILABLE_PER_TYPE).count() > _MAX_MAPPED_TYPES
    ):
        return _JOINED_AVAILABLE_COUNT
    return _FUNCTIONS[name][1]


def register_all(db: Database) -> None:
    """Register the nine tables and every view and function. Call again to point them at another version."""
    register_views(
        db, *(table.name for table in (*STORED_TABLES, *CODE_TABLES)), *_VIEWS
    )
    register_functions(db, *_FUNCTIONS)
