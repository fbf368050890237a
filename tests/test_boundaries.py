"""Boundary-value tests for reports and data quality checks, using small inputs and hand-computed expected results.

Each job gets an input directory containing only the tables it needs. By default, a loan is taken out on
2023-02-01 and due on 2023-02-15, and a fine is 0.30 and unpaid. Reports are as of 2023-03-06.
"""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.rows import (
    JOBS,
    acquisition_request,
    checkout_request,
    append_input_file,
    collect_dicts,
    fine,
    item,
    loan,
    member,
    member_update_request,
    payment_request,
    repayment,
)

BLANK_DATE = "1900-01-01"
ALL_INPUTS = "members archived_members catalog_items item_requests member_requests payment_requests".split()


def make_dated_loan(loan_id, member_id, item_id, taken_out, returned=None, **values):
    return loan(
        loan_id,
        member_id,
        item_id,
        date_taken_out=taken_out,
        date_returned=returned,
        **values,
    )


CASES = {
    "open_loan_counts": (
        {
            "members": [member(1, date_left="2022-01-01"), member(2)],
            "loans": [loan(1, 1, 99), loan(2, 2, date_returned=BLANK_DATE), loan(3, 9)],
        },
        [(1, 1), (2, 0)],
    ),
    "available_item_counts": (
        {
            "catalog_items": [
                item(1, date_removed="2020-01-01"),
                item(2),
                item(3, item_status_id=2),
                item(4, item_type_id=5),
            ]
        },
        [(1, 2), (2, 0), (3, 0), (4, 0)],
    ),
    "coerce_item_requests": (
        {
            "item_requests": [
                *[
                    acquisition_request(
                        1, "A", item_type_id=" +007 ", year_of_publication="-2147483648"
                    )
                ]
                * 2,
                acquisition_request(
                    2,
                    "B",
                    item_type_id="1\t",
                    year_of_publication="2147483648",
                    date_added="2023-02-29",
                ),
                acquisition_request(3, "C", item_status_id=None, date_removed=""),
            ]
        },
        [
            (1, 7, -2147483648, "2023-03-01", 1, None, ""),
            (
                2,
                None,
                None,
                None,
                1,
                None,
                "date_added,item_type_id,year_of_publication",
            ),
            (3, 1, 2000, "2023-03-01", None, None, "date_removed"),
        ],
    ),
    "open_loans_per_request": (
        {
            "loans": [loan(1, 7), loan(2, 7), loan(3, 8, date_returned=BLANK_DATE)],
            "checkout_requests": [
                checkout_request(1, 7, None),
                checkout_request(1, 7, None),
                checkout_request(2, 8, 1),
                checkout_request(3, None, 1),
            ],
        },
        [(1, 7, 2), (2, 8, 0), (3, None, 0)],
    ),
    "availability_per_item": (
        {
            "catalog_items": [
                item(1),
                item(2, item_status_id=2),
                item(3, item_type_id=9),
                item(4, item_type_id=2, item_status_id=4),
            ]
        },
        [(1, 1, 1), (2, 1, 1), (3, 9, 1), (4, 2, 0)],
    ),
    "desk_reports": (
        {
            "members": [member(1)],
            "catalog_items": [
                item(1, item_title="Lantern"),
                item(2, item_title="Lntern", item_type_id=9),
            ],
            "loans": [
                *(
                    loan(key, due_date=due)
                    for key, due in enumerate(
                        ["2023-02-28", "2023-03-01", "2023-03-15", "2023-03-16"]
                    )
                ),
                loan(4, 1, 2),
                loan(5, 3, 1),
            ],
        },
        [
            *(
                (report, key, "Lantern")
                for report, key in [("search", 1), ("history", 5), ("overdue", 0)]
            ),
            *(("due_soon", key, "Lantern") for key in (0, 1, 2)),
            ("due_soon", 4, "Lntern"),
        ],
    ),
    "check_email_format": (
        {
            "members": [
                member(key, email=email)
                for key, email in enumerate(["a@b.c", None, "@@\n..", "a@b.", ""])
            ],
            "archived_members": [member(1, email="a@.c")],
            "member_requests": [member_update_request(7, 1, email="@b.c")] * 2,
        },
        [
            ("members", 3, "a@b."),
            ("members", 4, ""),
            ("archived_members", 1, "a@.c"),
            ("member_requests", 7, "@b.c"),
        ],
    ),
    "check_foreign_keys": (
        {
            "members": [member(1)],
            "catalog_items": [item(1, item_type_id=0)],
            "loans": [loan(1), loan(2, 8, 9)],
            "overdue_fines": [fine(1, 2)],
            "repayments": [repayment(1, 5, "1", repayment_method_id=3)],
        },
        [
            ("catalog_items", "item_type_id", 1, 0),
            ("loans", "member_id", 2, 8),
            ("loans", "item_id", 2, 9),
            ("repayments", "overdue_fine_id", 1, 5),
            ("repayments", "repayment_method_id", 1, 3),
        ],
    ),
    "check_value_bounds": (
        {
            **dict.fromkeys(ALL_INPUTS, []),
            "members": [member(1, username="📗" * 20, post_code="x" + " " * 20)],
            "payment_requests": [
                payment_request(1, 1, "99999999.99"),
                *[payment_request(2, 1, "-100000000")] * 2,
            ],
        },
        [
            ("members", 1, "post_code", 21, 20),
            ("payment_requests", 2, "amount_repaid", 9, 8),
        ],
    ),
    "duplicate_catalog_items": (
        {
            "catalog_items": [
                item(key, item_title=title)
                for key, title in enumerate(["Été", "ÉTÉ  ", " Été", "Ete", "été"])
            ]
        },
        [(1, 0, 3, "ÉTÉ  ", "Author"), (4, 0, 3, "été", "Author")],
    ),
    "reconcile_item_status": (
        {
            "catalog_items": [
                item(1),
                item(2),
                item(3, date_removed=BLANK_DATE),
                item(4, item_status_id=4),
                item(5, item_status_id=9),
            ],
            "loans": [
                loan(1, 1, 1, due_date="2023-03-06"),
                loan(2, 1, 2, due_date="2023-03-07"),
                loan(3, 1, 4),
            ],
        },
        [
            (1, 1, 3, 1, "2023-03-06"),
            (2, 1, 2, 1, "2023-03-07"),
            (3, 1, 4, 0, None),
            (5, 9, 1, 0, None),
        ],
    ),
    "reconcile_fines": (
        {
            "loans": [loan(1, date_returned="2023-02-18"), loan(2)],
            "overdue_fines": [
                fine(1),
                fine(2, 1, 5),
                fine(3, 2, outstanding_balance="0"),
                fine(4, 9),
                fine(5, 9),
            ],
            "repayments": [
                repayment(1, 1, "0.10"),
                repayment(2, 1, "-0.10"),
                repayment(3, 4, "0.50", member_id=9),
            ],
        },
        [
            (2, "double,member", "0.00", "0.30"),
            (3, "amount,balance", "0.00", "0.30"),
            (4, "no_loan,repaid", "0.50", "-0.20"),
            (5, "double,no_loan", "0.00", "0.30"),
        ],
    ),
    "suspect_repayments": (
        {
            "loans": [loan(1, date_returned="2023-02-20")],
            "overdue_fines": [fine(1)],
            "repayments": [
                repayment(1, 1, "0.15"),
                repayment(2, 1, "0.15"),
                repayment(3, 1, "0.01", member_id=2),
                repayment(4, 1, "-0.01", repayment_date="2023-02-19"),
                repayment(5, 9, "0", member_id=2),
            ],
        },
        [
            (2, False, True, False, False, False),
            (3, False, False, True, False, True),
            (4, True, False, False, True, False),
            (5, True, False, False, False, False),
        ],
    ),
    "overlapping_loans": (
        {
            "loans": [
                make_dated_loan(9, 1, 1, "2023-01-01", "2023-01-05"),
                make_dated_loan(8, 1, 1, "2023-01-05", "2023-01-09"),
                make_dated_loan(7, 2, 1, "2023-01-06", "2023-01-09"),
                make_dated_loan(6, 2, 1, "2023-01-08"),
                make_dated_loan(5, 1, 1, "2023-02-01", BLANK_DATE),
                make_dated_loan(1, 1, 2, "2023-01-01", "2023-01-01"),
                make_dated_loan(2, 1, 2, "2023-01-01"),
            ]
        },
        [(7, 1, 8, False), (6, 1, 7, True), (5, 1, 6, False)],
    ),
    "full_loan_history": (
        {
            "members": [member(1, first_name="", last_name="B ")],
            "catalog_items": [item(1, item_type_id=3), item(2, item_type_id=5)],
            "loans": [loan(1), loan(2), loan(3, 1, 2), loan(4, 2, 1)],
            "overdue_fines": [fine(1), fine(2, 1, 9)],
        },
        [
            (
                1,
                1,
                2,
                " B ",
                "Title 1",
                "DVD",
                "2023-02-01",
                "2023-02-15",
                None,
                2,
                "0.60",
            ),
            (
                2,
                1,
                1,
                " B ",
                "Title 1",
                "DVD",
                "2023-02-01",
                "2023-02-15",
                None,
                0,
                None,
            ),
        ],
    ),
    "due_reminders": (
        {
            "members": [member(1, email=None)],
            "catalog_items": [item(key) for key in (4, 6, 11, 12)],
            "loans": [
                loan(20 - day, 1, day, due_date=date(2023, 3, day))
                for day in (1, 4, 6, 11, 12)
            ],
        },
        [(1, "First1 Last1", None, 2, 1, "0.20", [16, 14, 9], "Title 4")],
    ),
    "member_accounts": (
        {
            "members": [member(1), member(2), member(3)],
            "loans": [loan(key, due_date=date(2023, 3, key)) for key in (3, 6, 7)]
            + [loan(9, date_returned=BLANK_DATE)],
            "overdue_fines": [fine(1), fine(2, outstanding_balance="-1")],
            "repayments": [repayment(1, 1, "0", member_id=2)],
        },
        [
            (1, 4, 3, 2, "0.30", "2023-02-01", "0.60", "-0.70", "0.00", False),
            (2, 0, 0, 0, "0.00", None, "0.00", "0.00", "0.00", False),
            (3, 0, 0, 0, "0.00", None, "0.00", "0.00", "0.00", True),
        ],
    ),
    "member_statements": (
        {
            "loans": [loan(1, date_returned="2023-02-20")],
            "overdue_fines": [fine(5), fine(6, 9, amount="1")],
            "repayments": [repayment(1, 5, "2", member_id=7), repayment(2, 99, "1")],
        },
        [
            ("fine", 6, 1, 1, None, "1.00", "1.00"),
            ("fine", 5, 1, 2, "2023-02-20", "0.30", "1.30"),
            ("payment", 1, 1, 3, "2023-02-20", "-2.00", "-0.70"),
        ],
    ),
    "member_change_log": (
        {
            "members": [member(1), member(2)],
            "member_requests": [
                member_update_request(
                    1,
                    1,
                    last_name="Last1",
                    password="made-up-2",
                    date_left="2023-03-01",
                ),
                *[member_update_request(2, 1, email="M1@example.org")] * 2,
                member_update_request(3, 1, email="m2@example.org", last_name="Taken"),
                member_update_request(4, 1, last_name="x" * 51),
                member_update_request(5, 1, email="new@example.org"),
                member_update_request(6, 2, email="NEW@example.org"),
            ],
        },
        [
            (1, "date_left", 1, None, "2023-03-01", None),
            (2, "email", 1, "m1@example.org", "M1@example.org", 5),
            (5, "email", 1, "M1@example.org", "new@example.org", None),
        ],
    ),
    "fine_aging": (
        {
            "loans": [
                loan(age, date_returned=date(2023, 3, 6) - timedelta(age))
                for age in (-1, 30, 31, 90, 91, 365, 366)
            ],
            "overdue_fines": [
                *(fine(age, age) for age in (-1, 30, 31, 90, 91, 365, 366, 999)),
                fine(0, 30, 2, "0"),
            ],
        },
        [
            *((bucket, 2, 1, "0.60") for bucket in ("0-30", "31-90", "91-365")),
            *((bucket, 1, 1, "0.30") for bucket in ("over 365", "unknown")),
        ],
    ),
    "monthly_takings": (
        {
            "repayments": [
                repayment(1, 1, "5", repayment_date="2022-10-31"),
                repayment(
                    2, 1, "-1", repayment_date="2022-12-01", repayment_method_id=2
                ),
                repayment(
                    3, 1, "2", repayment_date="2022-12-31", repayment_method_id=0
                ),
                repayment(4, 1, "3", repayment_date="2023-01-01"),
            ]
        },
        [
            ("2022-10-01", 1, "5.00", "0.00", "0.00", "0.00", "5.00"),
            ("2022-12-01", 2, "0.00", "-1.00", "2.00", "-1.00", "6.00"),
            ("2023-01-01", 1, "3.00", "0.00", "0.00", "0.00", "3.00"),
        ],
    ),
    "membership_by_month": (
        {
            "members": [
                member(1, date_left="2020-03-31"),
                member(2, date_left=BLANK_DATE),
            ],
            "archived_members": [member(1, date_joined="2010-01-01"), member(3)],
        },
        [("2020-01-01", 3, 1, 2), ("2020-02-01", 0, 0, 2), ("2020-03-01", 0, 1, 1)],
    ),
    "member_retention": (
        {
            "members": [member(1)],
            "archived_members": [member(1, date_joined="2010-01-01"), member(2)],
            "loans": [
                *(
                    make_dated_loan(key, 1, 1, day)
                    for key, day in enumerate(
                        ["2019-12-31", "2020-01-01", "2020-01-31", "2020-03-01"]
                    )
                ),
                make_dated_loan(8, 2, 1, "2020-03-31"),
                make_dated_loan(9, 9, 1, "2020-02-01"),
            ],
        },
        [("2020-01-01", 0, 2, 1, 0.5), ("2020-01-01", 2, 2, 2, 1.0)],
    ),
    "daily_loan_stock": (
        {
            "loans": [
                make_dated_loan(1, 1, 1, "2023-02-14", "2023-02-17"),
                make_dated_loan(2, 1, 1, "2023-02-17", "2023-02-15"),
                make_dated_loan(3, 1, 1, "2023-02-17"),
            ]
        },
        [
            ("2023-02-14", 1, 0, 1, 0, "0.00"),
            ("2023-02-15", 0, 1, 1, 1, "0.00"),
            ("2023-02-16", 0, 0, 1, 1, "0.10"),
            ("2023-02-17", 2, 1, 1, 1, "0.20"),
        ],
    ),
    "circulation_summary": (
        {
            "catalog_items": [item(1)],
            "loans": [
                make_dated_loan(1, 1, 1, "2023-01-31", "2023-02-16"),
                make_dated_loan(2, 1, 9, "2023-02-01", BLANK_DATE),
                loan(3, 1, 9),
            ],
        },
        [
            *(
                (*group_key, 1, 1, 0, 1, 16.0)
                for group_key in [
                    ("2023-01", "Book"),
                    ("2023-01", "All"),
                    ("All", "Book"),
                ]
            ),
            *(
                (*group_key, 2, 1, 1, 0, None)
                for group_key in [
                    ("2023-02", "Unknown"),
                    ("2023-02", "All"),
                    ("All", "Unknown"),
                ]
            ),
            ("All", "All", 3, 1, 1, 1, 16.0),
        ],
    ),
    "most_borrowed_items": (
        {
            "catalog_items": [item(key, item_title="T") for key in range(1, 13)],
            "loans": [
                *(loan(key, 1, key) for key in range(1, 14)),
                loan(20, 1, 11),
                loan(21, 2, 12),
            ],
        },
        [
            (2023, "Book", 1, 12, "T", 2, 2),
            (2023, "Book", 2, 11, "T", 2, 1),
            *((2023, "Book", key + 2, key, "T", 1, 1) for key in range(1, 9)),
        ],
    ),
    "item_utilisation": (
        {
            "catalog_items": [
                item(1, date_removed="2022-01-11"),
                item(2, date_added="2022-12-31"),
                item(3, date_removed=BLANK_DATE),
            ],
            "loans": [
                make_dated_loan(1, 1, 1, "2021-12-01", "2022-01-03"),
                make_dated_loan(2, 1, 1, "2022-01-02", "2022-01-05"),
                make_dated_loan(3, 1, 1, "2022-01-07", "2022-01-07"),
                make_dated_loan(4, 1, 1, "2022-01-10"),
                loan(5, 1, 2),
            ],
        },
        [
            (1, 10, 5, 0.5, "2022-01-10"),
            (2, 1, 0, 0.0, "2023-02-01"),
            (3, 0, 0, None, None),
        ],
    ),
    "unmet_demand": (
        {
            "members": [member(1), member(2)],
            "catalog_items": [item(1), item(2, item_status_id=2), item(3)],
            "loans": [
                loan(1, 1, 2),
                loan(2, 1, 2, due_date="2023-04-01", date_returned=BLANK_DATE),
            ],
            "checkout_requests": [
                checkout_request(*request)
                for request in [
                    (1, 9, 1),
                    (2, 1, 1),
                    (3, 1, 1),
                    (4, 2, 1),
                    (5, 2, 2),
                    (5, 2, 2),
                    (6, 1, 3),
                ]
            ],
        },
        [
            # Member 9 does not exist, so member 1 gets the item and is not counted as waiting despite a second request.
            (1, "Title 1", 2, 1, "2023-03-01 09:00:00", "2023-03-15"),
            # The duplicate request counts once, and the loan with a blank return date is not treated as open.
            (2, "Title 2", 1, 1, "2023-03-01 09:00:00", "2023-02-15"),
        ],
    ),
    "authors_borrowed_next": (
        {
            "catalog_items": [
                item(key, author=author)
                for key, author in enumerate(["A", "a ", "É", "Z"])
            ],
            "loans": [
                loan(key, 1, item_id) for key, item_id in enumerate([0, 1, 9, 2, 0, 3])
            ]
            + [loan(9, 2, 3)],
        },
        [("a", 1, "z", 1, 1), ("a", 2, "é", 1, 1), ("é", 1, "a", 1, 1)],
    ),
    "approx_frequent_authors": (
        {
            "catalog_items": [
                item(key, author=author)
                for key, author in enumerate(["A", "B", "b ", "C"])
            ],
            "loans": [loan(key, 1, key if key < 5 else 0) for key in range(2_001)],
        },
        [("a", 1_997, 2_000), ("b", 2, 2_000)],
    ),
    "apply_repayments_cumulative": (
        {
            "members": [member(1)],
            "overdue_fines": [
                fine(1, amount_repaid="0.05"),
                fine(2, outstanding_balance="9"),
            ],
            "payment_requests": [
                payment_request(1, 1, "0.20"),
                payment_request(1, 1, "0.20"),
                payment_request(2, 1, "0.20"),
                payment_request(3, 2, None),
            ],
        },
        [(1, 2, "0.45", "-0.15"), (2, 0, "0.00", "9.00")],
    ),
    "enforce_constraints": (
        {
            "members": [
                member(1, email=None, username="x" * 21),
                member(2, email=None),
                member(3, email=None),
            ],
            "archived_members": [member(9, email=None)],
            "catalog_items": [item(1), item(2, item_status_id=5)],
            "loans": [loan(1, 2, 1), loan(2, 2, 2), loan(3, 9, 2)],
            "overdue_fines": [fine(1, 1, 2), fine(2, 2, 2)],
            "repayments": [
                repayment(1, 2, "1", member_id=2),
                repayment(2, 7, "1", repayment_method_id=3),
            ],
        },
        [
            ("members", 1, "invalid"),
            ("members", 3, "email_taken"),
            ("catalog_items", 2, "invalid"),
            ("loans", 2, "parent_quarantined"),
            ("loans", 3, "missing_parent"),
            ("overdue_fines", 2, "parent_quarantined"),
            ("repayments", 1, "parent_quarantined"),
            ("repayments", 2, "invalid"),
        ],
    ),
    "archive_settled_loans": (
        {
            "loans": [
                loan(key, date_returned=day)
                for key, day in enumerate(
                    [*["2022-02-28"] * 3, "2022-03-01", BLANK_DATE, None]
                )
            ],
            "overdue_fines": [
                fine(key, key // 2, outstanding_balance=balance)
                for key, balance in enumerate(["0", "0", "0", "-1"])
            ],
            "repayments": [
                repayment(key, key // 2, "0.25", member_id=9) for key in range(5)
            ],
        },
        [
            (0, 1, 1, "2022-02-28", 2, 4, "0.60", "1.00"),
            (2, 1, 1, "2022-02-28", 0, 0, "0.00", "0.00"),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_boundary_cases_match_expected_rows(
    spark, tmp_path_factory, with_other_cases, name
):
    def run_job(name):
        input_dir = tmp_path_factory.mktemp(name)
        for table, rows in CASES[name][0].items():
            append_input_file(input_dir, table, rows)
        return collect_dicts(JOBS[name](spark.newSession(), str(input_dir)))

    actual = [
        tuple(
            str(value) if isinstance(value, date | Decimal) else value
            for value in row.values()
        )
        for row in with_other_cases(run_job)
    ]
    assert sorted(actual, key=repr) == sorted(CASES[name][1], key=repr)
