"""Edge-case tests for business rules, each using a minimal dataset."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from loanshelf.plans import maintaining, reporting, updating
from loanshelf.reports import loans as loan_reports
from loanshelf.sources.store import VersionedStore, open_database
from tests import rows
from tests.rows import collect_column, day, collect_dicts, tuples

MINIMAL_TABLES = {"members": [rows.member(1)], "catalog_items": [rows.item(1)]}


def test_due_soon_includes_fifth_day_and_overdue_loans(spark, folder):
    due_dates = ["2023-02-27", "2023-03-05", "2023-03-06"]
    data_dir = folder(
        **MINIMAL_TABLES,
        loans=[
            rows.loan(loan_id, due_date=due_date)
            for loan_id, due_date in enumerate(due_dates)
        ],
    )
    as_of = datetime(2023, 2, 28)
    assert collect_column(
        reporting.loans_due_soon(spark, data_dir, as_of), "loan_id"
    ) == [0, 1]
    assert collect_column(
        reporting.loans_due_soon(spark, data_dir, as_of, include_overdue=False),
        "loan_id",
    ) == [1]


def test_loan_is_overdue_just_after_midnight_on_due_date(spark, folder):
    data_dir = folder(**MINIMAL_TABLES, loans=[rows.loan(1, due_date="2023-03-06")])

    def get_overdue_fees(as_of, **options):
        return collect_column(
            reporting.overdue_loans(spark, data_dir, as_of, **options), "overdue_fee"
        )

    assert get_overdue_fees(datetime(2023, 3, 6)) == []
    assert get_overdue_fees(datetime(2023, 3, 6, 0, 0, 1)) == [0]
    assert get_overdue_fees(datetime(2023, 3, 16), daily_rate=Decimal("0.25")) == [
        Decimal("2.50")
    ]


def test_overdue_report_defaults_to_current_time(spark, folder):
    loans = [
        rows.loan(days, due_date=date.today() + timedelta(days)) for days in (-3, 3)
    ]
    db = open_database(spark, folder(**MINIMAL_TABLES, loans=loans))
    assert collect_column(loan_reports.overdue_loans(db), "loan_id") == [-3]


def test_history_view_excludes_unfined_loans_by_default(spark, folder):
    loans = [
        rows.loan(1, date_returned="2023-02-18"),
        rows.loan(2, date_returned="2023-02-10"),
        rows.loan(3),
    ]
    db = open_database(
        spark, folder(**MINIMAL_TABLES, loans=loans, overdue_fines=[rows.fine(1)])
    )
    assert collect_column(loan_reports.loan_history_details(db), "loan_id") == [1]
    assert sorted(
        collect_column(
            loan_reports.loan_history_details(db, include_unfined=True), "loan_id"
        )
    ) == [1, 2, 3]


def test_payment_overwrites_repaid_amount_unless_cumulative(spark, folder, root):
    payments = [
        rows.payment_request(1, 1, "0.20"),
        rows.payment_request(2, 1, "0.10"),
        rows.payment_request(3, 2, "0.50"),
    ]
    data_dir = folder(
        **MINIMAL_TABLES,
        overdue_fines=[rows.fine(1), rows.fine(2)],
        payment_requests=payments,
    )
    balances = collect_column(
        updating.record_repayments(spark, data_dir), "fine_balance"
    )
    assert balances == [Decimal("0.20"), Decimal("0.20"), Decimal("-0.20")]
    for _ in range(2):
        cumulative_df = updating.apply_repayments_cumulative(spark, data_dir, root)
        assert tuples(cumulative_df) == [
            (1, 2, Decimal("0.30"), 0),
            (2, 1, Decimal("0.50"), Decimal("-0.20")),
        ]


def test_redelivered_request_is_deduplicated_across_batches(spark, folder, root):
    tables = {**MINIMAL_TABLES, "overdue_fines": [rows.fine(1)]}
    payments = [rows.payment_request(seq, 1, "0.10") for seq in (1, 2, 3)]
    updating.record_repayments(
        spark, folder(**tables, payment_requests=payments[:2]), root
    )
    result_df = updating.record_repayments(
        spark, folder(payment_requests=payments[1:]), root
    )
    assert tuples(result_df, "seq", "repayment_id") == [(2, 2), (3, 3)]
    assert collect_column(open_database(spark, root).repayments, "repayment_id") == [
        1,
        2,
        3,
    ]


def test_return_correction_does_not_duplicate_fine_or_release_item(spark, folder, root):
    data_dir = folder(
        catalog_items=[rows.item(1, item_status_id=2)],
        loans=[
            rows.loan(1, date_returned="2023-02-18", overdue_fee="0.30"),
            rows.loan(2),
        ],
        overdue_fines=[rows.fine(1)],
        return_requests=[rows.return_request(1, 1, "2023-02-20")],
    )
    assert tuples(updating.record_returns(spark, data_dir, root)) == [
        (1, day("2023-02-20"), Decimal("0.50"), None, Decimal("0.30"), 2)
    ]


def test_return_date_boundary_values(spark, folder, root):
    due_date = day("2023-02-15")
    return_dates = [
        due_date,
        due_date + timedelta(9_999),
        due_date + timedelta(10_000),
        day("1900-01-01"),
    ]
    data_dir = folder(
        catalog_items=[rows.item(key, item_status_id=2) for key in range(4)],
        loans=[rows.loan(key, item_id=key) for key in range(4)],
        return_requests=[
            rows.return_request(key, key, return_date)
            for key, return_date in enumerate(return_dates)
        ],
    )
    result_df = updating.record_returns(spark, data_dir, root)
    assert tuples(
        result_df, "loan_id", "overdue_fee", "new_fine_id", "item_status_id"
    ) == [
        (0, 0, None, 1),
        (1, Decimal("999.90"), 1, 1),
        (3, 0, None, 2),
    ]
    assert tuples(open_database(spark, root)["refused_requests"], "seq", "reason") == [
        (2, "too_late")
    ]


def test_rejected_checkout_does_not_block_item_and_preset_return_date_has_no_side_effects(
    spark, folder, root
):
    checkouts = [
        rows.checkout_request(1, 99, 1),
        rows.checkout_request(2, 1, 1, date_returned="2023-03-20"),
        rows.checkout_request(3, 1, 1),
    ]
    result_df = updating.checkout_items(
        spark, folder(**MINIMAL_TABLES, checkout_requests=checkouts), root
    )
    assert collect_column(result_df, "outcome") == [
        "unknown_member",
        "lent",
        "not_available",
    ]
    saved_db = open_database(spark, root)
    assert tuples(saved_db.loans, "date_returned", "overdue_fee") == [
        (day("2023-03-20"), 0)
    ]
    assert collect_column(saved_db.catalog_items, "item_status_id") == [2]
    assert saved_db.overdue_fines.isEmpty()


def test_registration_validation_rules(spark, folder, root):
    cases = [
        ({"email": None}, "added"),
        ({"email": None}, "email_taken"),
        ({"email": "a@b.c", "username": "u" * 21}, "invalid"),
        ({"email": "a@b.c", "username": "📗" * 20}, "added"),
        ({"email": "A@B.C  "}, "email_taken"),
        ({"email": "a@b"}, "invalid"),
        ({"email": "@b.c"}, "invalid"),
        ({"email": "m40@example.org"}, "added"),
    ]
    requests = [
        rows.registration(seq, **overrides) for seq, (overrides, _) in enumerate(cases)
    ]
    result_df = updating.add_members(
        spark,
        folder(archived_members=[rows.member(40)], member_requests=requests),
        root,
    )
    assert collect_column(result_df, "outcome") == [outcome for _, outcome in cases]
    assert [
        member_id for member_id in collect_column(result_df, "member_id") if member_id
    ] == [41, 42, 43]

    rejected_requests = [
        json.loads(payload)
        for payload in collect_column(
            open_database(spark, root)["refused_requests"], "request"
        )
    ]
    assert [request["seq"] for request in rejected_requests] == [1, 2, 4, 5, 6]
    assert not any("password" in request for request in rejected_requests)


def test_null_emails_do_not_conflict_with_nulls_distinct(spark, folder):
    data_dir = folder(
        members=[rows.member(key, email=None) for key in (1, 2, 3)],
        archived_members=[rows.member(4, email=None)],
        loans=[rows.loan(1, member_id=3)],
        member_requests=[
            rows.registration(0, email=None),
            *(rows.member_removal_request(key, key) for key in (1, 2, 3)),
        ],
    )
    assert collect_column(
        updating.add_members(spark, data_dir, nulls_distinct=True), "outcome"
    ) == ["added"]
    removals_df = updating.remove_members(spark, data_dir, nulls_distinct=True)
    assert collect_column(removals_df, "outcome") == [
        "archived",
        "archived",
        "referenced",
    ]


def test_catalog_deduplicates_on_title_and_author_not_isbn(spark, folder):
    requests = [
        rows.acquisition_request(1, "TITLE 1 ", isbn="other"),
        rows.acquisition_request(2, " Title 1"),
        rows.acquisition_request(3, "Title 1", author="Another", item_type_id="Book"),
        rows.acquisition_request(4, "Title 1", author="Another"),
    ]
    result_df = updating.add_items(
        spark, folder(**MINIMAL_TABLES, item_requests=requests)
    )
    assert collect_column(result_df, "outcome") == [
        "duplicate",
        "added",
        "invalid",
        "added",
    ]


def test_member_removal_is_blocked_by_references_and_archive_conflicts(spark, folder):
    data_dir = folder(
        members=[
            rows.member(1),
            rows.member(2),
            rows.member(3, date_left="2022-01-01"),
        ],
        archived_members=[rows.member(9, email="M2@example.org")],
        loans=[rows.loan(1, date_returned="2023-02-10")],
        member_requests=[
            rows.member_removal_request(seq, member_id)
            for seq, member_id in enumerate([1, 2, 3, 3, None])
        ],
    )
    assert tuples(
        updating.remove_members(spark, data_dir, run_date=date(2023, 4, 1))
    ) == [
        (0, "referenced", 1, None),
        (1, "archive_conflict", 2, None),
        (2, "archived", 3, date(2023, 4, 1)),
        (3, "unknown_member", 3, None),
        (4, "unknown_member", None, None),
    ]


def test_maintenance_jobs_are_idempotent(spark, awkward, awkward_dir, root):
    null_fee_rows = [
        row
        for row in collect_dicts(maintaining.assess_late_fees(spark, awkward_dir, root))
        if row["new_fee"] is None
    ]
    assert null_fee_rows and rows.to_multiset(
        maintaining.assess_late_fees(spark, awkward_dir, root)
    ) == rows.to_multiset(null_fee_rows)
    backfilled_count = maintaining.backfill_fines(spark, awkward_dir, root).count()
    assert (
        backfilled_count
        and maintaining.backfill_fines(spark, awkward_dir, root).isEmpty()
    )
    assert not maintaining.refresh_balances(spark, awkward_dir, root).isEmpty()
    assert maintaining.refresh_balances(spark, awkward_dir, root).isEmpty()

    saved_db = VersionedStore(spark, root).open()
    assert saved_db.loans.count() == len(awkward["loans"])
    assert (
        saved_db.overdue_fines.count()
        == len(awkward["overdue_fines"]) + backfilled_count
    )
