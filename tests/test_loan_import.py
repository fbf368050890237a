from decimal import Decimal

import pytest

from loanshelf.plans.maintaining import load_loan_files
from loanshelf.sources.database import SchemaError
from loanshelf.sources.store import open_database
from tests import rows
from tests.rows import day, tuples

# The invalid rows are synthetic test data.
FULL_SCHEMA_CSV = """\
loan_id,member_id,item_id,date_taken_out,due_date,date_returned,overdue_fee
2,1,1,2023-01-01,2023-01-15,2023-01-18,0.30
2,1,1,2023-01-01,2023-01-15,2023-01-18,0.30
3,1,1,2023-01-01,2023-01-15,2023-01-10,
4,9,1,2023-01-01,2023-01-15,,0.00
5,1,9,2023-01-01,2023-01-15,,0.00
6,1,1,2023-01-01,,,0.00
7,1,1,2023-01-01,2023-01-15,yesterday,0.00
8,1,1,2023-01-01,2023-01-15,,1000.00
"""
PARTIAL_SCHEMA_CSV = """\
due_date,date_taken_out,item_id,member_id,loan_id
2023-02-15,2023-02-02,1,1,1
2023-02-15,2023-02-02,1,1,9
2023-02-15,2023-02-02,1,1,10
2023-02-16,2023-02-02,1,1,10
"""


def write_csv_files(tmp_path, *contents):
    paths = [tmp_path / f"{index}.csv" for index in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_text(content)
    return [str(path) for path in paths]


def test_import_maps_columns_by_name_validates_rows_and_is_idempotent(
    spark, folder, tmp_path, root
):
    data_dir = folder(
        members=[rows.member(1)], catalog_items=[rows.item(1)], loans=[rows.loan(1)]
    )
    paths = write_csv_files(tmp_path, FULL_SCHEMA_CSV, PARTIAL_SCHEMA_CSV)
    for _ in range(2):
        loans_df = load_loan_files(spark, data_dir, paths, root)
        assert tuples(
            loans_df, "loan_id", "date_taken_out", "date_returned", "overdue_fee"
        ) == [
            (1, day("2023-02-01"), None, 0),
            (2, day("2023-01-01"), day("2023-01-18"), Decimal("0.30")),
            (3, day("2023-01-01"), day("2023-01-10"), None),
            (9, day("2023-02-02"), None, 0),
        ]
        assert tuples(
            open_database(spark, root)["refused_loans"], "loan_id", "reason"
        ) == [
            (1, "duplicate_id"),
            (4, "unknown_member"),
            (5, "unknown_item"),
            (6, "invalid"),
            (7, "unreadable"),
            (8, "unreadable"),
            (10, "duplicate_id"),
            (10, "duplicate_id"),
        ]


@pytest.mark.parametrize(
    "header",
    ["loan_id,member_id", "loan_id,member_id,item_id,date_taken_out,due_date,branch"],
)
def test_mismatched_header_raises_schema_error(spark, folder, tmp_path, header):
    with pytest.raises(SchemaError):
        load_loan_files(spark, folder(), write_csv_files(tmp_path, f"{header}\n"))
