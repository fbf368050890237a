"""Builders for small test tables. All names, addresses, emails and passwords are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from loanshelf.plans import march_2023
from loanshelf.plans.registry import all_jobs
from loanshelf.schema import DATE, FEEDS, SEARCH_TERMS, STORED_TABLES, TABLES
from loanshelf.sql_files import equivalent_sql

INPUT_TABLES = [table.name for table in (*STORED_TABLES, *FEEDS, SEARCH_TERMS)]
# All jobs keyed by name, with any date or other arguments bound to fixed values.
JOBS = {name: getattr(march_2023, name, job) for name, job in all_jobs().items()}


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_row(table: str, **values) -> dict:
    """Build a row, defaulting unspecified columns to null. Dates and decimals may be passed as strings."""
    unknown_columns = set(values) - set(TABLES[table].columns)
    assert not unknown_columns, unknown_columns

    def cast_value(value, data_type):
        if isinstance(value, str) and data_type == DATE:
            return day(value)
        return (
            Decimal(value)
            if value is not None and isinstance(data_type, DecimalType)
            else value
        )

    return {
        field.name: cast_value(values.get(field.name), field.type)
        for field in TABLES[table].fields
    }


def member_fields(number: int) -> dict:
    return {
        "first_name": f"First{number}",
        "last_name": f"Last{number}",
        "address1": f"{number} Test Street",
        "address2": "Testville",
        "post_code": "T1",
        "dob": "1990-01-01",
        "email": f"m{number}@example.org",
        "username": f"user{number}",
        "password": "made-up",
        "date_joined": "2020-01-15",
    }


def member(member_id: int, **values) -> dict:
    return make_row(
        "members", **{"member_id": member_id, **member_fields(member_id), **values}
    )


def item(item_id: int, **values) -> dict:
    defaults = {
        "item_title": f"Title {item_id}",
        "item_type_id": 1,
        "author": "Author",
        "year_of_publication": 2000,
        "date_added": "2010-01-01",
        "item_status_id": 1,
    }
    return make_row("catalog_items", **{"item_id": item_id, **defaults, **values})


def loan(loan_id: int, member_id: int = 1, item_id: int = 1, **values) -> dict:
    defaults = {
        "date_taken_out": "2023-02-01",
        "due_date": "2023-02-15",
        "overdue_fee": "0",
    }
    return make_row(
        "loans",
        loan_id=loan_id,
        member_id=member_id,
        item_id=item_id,
        **{**defaults, **values},
    )


def fine(
    fine_id: int, loan_id: int = 1, member_id: int = 1, amount: str = "0.30", **values
) -> dict:
    defaults = {
        "overdue_fine": amount,
        "amount_repaid": "0",
        "outstanding_balance": amount,
    }
    return make_row(
        "overdue_fines",
        overdue_fine_id=fine_id,
        loan_id=loan_id,
        member_id=member_id,
        **{**defaults, **values},
    )


def repayment(repayment_id: int, fine_id: int, amount: str, **values) -> dict:
    defaults = {
        "member_id": 1,
        "amount_repaid": amount,
        "repayment_date": "2023-02-20",
        "repayment_method_id": 1,
    }
    return make_row(
        "repayments",
        repayment_id=repayment_id,
        overdue_fine_id=fine_id,
        **{**defaults, **values},
    )


def request_row(feed: str, seq: int, **values) -> dict:
    return make_row(
        feed, **{"seq": seq, "requested_at": datetime(2023, 3, 1, 9), **values}
    )


def acquisition_request(seq: int, title: str | None, **values) -> dict:
    defaults = {
        "item_type_id": "1",
        "author": "Author",
        "year_of_publication": "2000",
        "date_added": "2023-03-01",
        "item_status_id": "1",
    }
    return request_row("item_requests", seq, item_title=title, **{**defaults, **values})


def registration(seq: int, **values) -> dict:
    return request_row(
        "member_requests", seq, request_kind="add", **{**member_fields(seq), **values}
    )


def member_update_request(seq: int, member_id: int | None, **values) -> dict:
    return request_row(
        "member_requests", seq, request_kind="update", member_id=member_id, **values
    )


def member_removal_request(seq: int, member_id: int | None) -> dict:
    return request_row(
        "member_requests", seq, request_kind="remove", member_id=member_id
    )


def checkout_request(
    seq: int, member_id: int | None, item_id: int | None, **values
) -> dict:
    defaults = {"date_taken_out": "2023-03-01", "due_date": "2023-03-15"}
    return request_row(
        "checkout_requests",
        seq,
        member_id=member_id,
        item_id=item_id,
        **{**defaults, **values},
    )


def return_request(
    seq: int, loan_id: int | None, date_returned: date | str | None
) -> dict:
    return request_row(
        "return_requests", seq, loan_id=loan_id, date_returned=date_returned
    )


def payment_request(
    seq: int, fine_id: int | None, amount: str | None, **values
) -> dict:
    defaults = {
        "member_id": 1,
        "repayment_date": "2023-03-01",
        "repayment_method_id": 1,
    }
    return request_row(
        "payment_requests",
        seq,
        overdue_fine_id=fine_id,
        amount_repaid=amount,
        **{**defaults, **values},
    )


def append_input_file(input_dir: Path | str, table: str, rows: list[dict]) -> Path:
    """Append rows to a table in the input directory as a new Parquet file."""
    path = Path(input_dir) / f"{table}.parquet" / f"{uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table].struct)), path
    )
    return path


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        append_input_file(input_dir, name, tables.get(name, []))
    return str(input_dir)


def connect_duckdb(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(input_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_dicts(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by the first selected column."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_dicts(frame.select(list(columns) or "*"))
        ),
        key=lambda row: row[0],
    )


def collect_column(frame: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by the DataFrame's first column."""
    return [
        row[name]
        for row in sorted(
            collect_dicts(frame), key=lambda row: next(iter(row.values()))
        )
    ]


def to_multiset(rows: DataFrame | Iterable[dict]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""

    def normalize_value(value):
        if isinstance(value, float):
            return f"{value:.9g}"
        return tuple(value) if isinstance(value, list) else value

    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple((name, normalize_value(row[name])) for name in sorted(row))
        for row in rows
    )


def run_reference_sql(job_name: str, input_dir: Path | str) -> pa.Table:
    """Run the job's reference SQL in DuckDB against the input directory."""
    return connect_duckdb(input_dir).sql(equivalent_sql(job_name)).to_arrow_table()
