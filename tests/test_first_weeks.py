"""End-to-end test of a new library, from empty tables to reports, with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

from loanshelf.plans import auditing, maintaining, reporting, updating
from loanshelf.reports.sql_api import register_all
from loanshelf.sources.store import open_database
from tests import rows
from tests.rows import collect_column, day, collect_dicts, tuples

# (title, item_type_id, author, year_of_publication, item_status_id)
ITEMS = [
    ("A Map of Rivers", "1", "Author A", "1998", "1"),
    ("Winter Garden", "1", "Author B", "1991", "1"),
    ("Harbour", "3", "Author C", "1999", "4"),
    ("Clinical Review", "2", "Author D", "2011", "3"),
    ("Songs of Glass", "4", "Author E", "2002", "1"),
    ("Night Rivers", "4", "Author F", "1996", "1"),
    ("Years of Salt", "1", "Author G", "1999", "1"),
    ("Winter Garden, Part 2", "1", "Author B", "1997", "1"),
]


def to_decimals(*amounts: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, amounts))


def test_new_library_end_to_end(spark, folder, root):
    def open_latest_db():
        return open_database(spark, root)

    assert set(
        collect_column(maintaining.create_database(spark, folder(), root), "row_count")
    ) == {0, 2, 4}

    acquisitions = [
        rows.acquisition_request(
            seq,
            title,
            item_type_id=type_id,
            author=author,
            year_of_publication=year,
            item_status_id=status_id,
        )
        for seq, (title, type_id, author, year, status_id) in enumerate(ITEMS)
    ]
    assert collect_column(
        updating.add_items(spark, folder(item_requests=acquisitions), root), "item_id"
    ) == [*range(1, 9)]
    assert [
        row["item_id"]
        for row in collect_dicts(reporting.search_catalog(spark, root, "of"))
    ] == [5, 7, 1]

    registrations = [
        *map(rows.registration, range(1, 6)),
        rows.registration(6, username="user5"),
    ]
    registrations_df = updating.add_members(
        spark, folder(member_requests=registrations), root
    )
    assert collect_column(registrations_df, "member_id") == [*range(1, 7)]

    checkouts = [
        rows.checkout_request(
            11, 1, 2, date_taken_out="2023-01-31", due_date="2023-02-14"
        ),
        rows.checkout_request(
            12, 3, 6, date_taken_out="2022-12-29", due_date="2023-01-31"
        ),
        rows.checkout_request(
            13, 4, 8, date_taken_out="2023-02-19", due_date="2023-02-24"
        ),
    ]
    checkouts_df = updating.checkout_items(
        spark, folder(checkout_requests=checkouts), root
    )
    assert tuples(checkouts_df, "loan_id", "overdue_fee", "item_status_id") == [
        (1, 0, 2),
        (2, 0, 2),
        (3, 0, 2),
    ]

    updated_fields = {
        "last_name": "Married",
        "address1": "2 New Street",
        "post_code": "T2",
    }
    updating.patch_members(
        spark,
        folder(member_requests=[rows.member_update_request(14, 2, **updated_fields)]),
        root,
    )
    assert collect_dicts(open_latest_db().members.filter("member_id = 2")) == [
        rows.member(2, **updated_fields)
    ]

    assert collect_column(
        reporting.loans_due_soon(spark, root, datetime(2023, 2, 28)), "loan_id"
    ) == [1, 2, 3]
    assert reporting.loan_history_details(spark, root).isEmpty()

    returns = [
        rows.return_request(15, 1, "2023-02-17"),
        rows.return_request(16, 2, "2023-02-02"),
    ]
    updating.record_returns(spark, folder(return_requests=returns), root)
    assert collect_column(open_latest_db().loans, "overdue_fee") == [
        *to_decimals("0.30", "0.20", "0")
    ]
    assert tuples(open_latest_db().overdue_fines) == [
        (1, 1, 1, *to_decimals("0.30", "0", "0.30")),
        (2, 2, 3, *to_decimals("0.20", "0", "0.20")),
    ]
    assert collect_column(open_latest_db().catalog_items, "item_status_id") == [
        1,
        1,
        4,
        3,
        1,
        1,
        1,
        2,
    ]
    history = tuples(
        reporting.loan_history_details(spark, root),
        "loan_id",
        "item_type",
        "item_status",
    )
    assert history == [(1, "Book", "Available"), (2, "Other Media", "Available")]

    assert tuples(reporting.loans_on_date(spark, root, date(2023, 2, 19))) == [(1,)]
    assert collect_column(reporting.loans_by_date(spark, root), "total_loans") == [
        1,
        1,
        1,
    ]

    payments = [
        rows.payment_request(
            17,
            1,
            "0.20",
            member_id=1,
            repayment_date="2022-03-06",
            repayment_method_id=2,
        ),
        rows.payment_request(18, 2, "0.20", member_id=3, repayment_date="2022-03-01"),
    ]
    repayments_df = updating.record_repayments(
        spark, folder(payment_requests=payments), root
    )
    assert tuples(repayments_df, "repayment_id", "fine_balance") == [
        (1, Decimal("0.10")),
        (2, 0),
    ]

    updating.remove_members(
        spark,
        folder(member_requests=[rows.member_removal_request(19, 6)]),
        root,
        run_date=date(2023, 3, 6),
    )
    assert collect_column(open_latest_db().members, "member_id") == [1, 2, 3, 4, 5]
    assert collect_dicts(open_latest_db().archived_members) == [
        rows.member(6, username="user5", date_left="2023-03-06")
    ]

    assert tuples(reporting.member_loan_history(spark, root, member_id=3)) == [
        (
            2,
            "Night Rivers",
            "Other Media",
            day("2022-12-29"),
            day("2023-01-31"),
            day("2023-02-02"),
        )
    ]
    overdue_df = reporting.overdue_loans(spark, root, datetime(2023, 3, 6, 12))
    assert tuples(overdue_df, "loan_id", "full_name", "overdue_fee") == [
        (3, "First4 Last4", 1)
    ]
    register_all(open_latest_db())
    assert tuple(
        spark.sql("SELECT open_loan_count(1), available_item_count('1')").first()
    ) == (0, 3)
    assert set(
        collect_column(auditing.audit_constraints(spark, root), "violations")
    ) == {0}
