"""Tests for running successive batch and streaming jobs against the same store root."""

from datetime import date
from decimal import Decimal

import pytest

from loanshelf.plans import (
    auditing,
    extracting,
    following,
    maintaining,
    march_2023,
    updating,
)
from loanshelf.schema import STORED_TABLES
from loanshelf.sources.database import read_table
from loanshelf.sources.store import VersionedStore
from tests import rows
from tests.rows import to_multiset, collect_column, tuples


@pytest.fixture
def one_payment(folder):
    return folder(
        members=[rows.member(1)],
        overdue_fines=[rows.fine(1)],
        payment_requests=[rows.payment_request(1, 1, "0.10")],
    )


def test_recreating_database_preserves_processed_request_log(spark, one_payment, root):
    expected = [(1, 1, Decimal("0.10"), Decimal("0.20"))]
    assert (
        tuples(updating.apply_repayments_cumulative(spark, one_payment, root))
        == expected
    )
    for target_root in (root, f"{root}-copy"):
        maintaining.create_database(spark, root, target_root)
        assert (
            tuples(
                updating.apply_repayments_cumulative(spark, one_payment, target_root)
            )
            == expected
        )
        assert VersionedStore(spark, target_root).open().repayments.count() == 1


def test_export_round_trips_and_masks_passwords_by_default(
    spark, one_payment, root, tmp_path
):
    rows.append_input_file(
        one_payment, "payment_requests", [rows.payment_request(2, 1, "-99999999.99")]
    )
    updating.apply_repayments_cumulative(spark, one_payment, root)
    for table in STORED_TABLES:
        exported_df = extracting.export_table(
            spark, root, table.name, with_passwords=True
        )
        exported_df.write.parquet(f"{tmp_path}/{table.name}.parquet")
        assert to_multiset(read_table(spark, str(tmp_path), table.name)) == to_multiset(
            VersionedStore(spark, root).open()[table.name]
        )
    assert collect_column(
        extracting.fine_balances(spark, str(tmp_path)), "balance"
    ) == [Decimal("100000000.19")]
    assert collect_column(
        extracting.export_table(spark, root, "members"), "password"
    ) == ["********"]


def test_modifying_input_files_does_not_affect_existing_versions(spark, folder, root):
    checkouts = [rows.checkout_request(1, 1, 1)]
    data_dir = folder(
        members=[rows.member(1)],
        catalog_items=[rows.item(1)],
        checkout_requests=checkouts,
    )
    first_file = rows.append_input_file(data_dir, "loans", [rows.loan(1)])
    updating.checkout_items(spark, data_dir, root)
    first_file.write_bytes(
        rows.append_input_file(data_dir, "loans", [rows.loan(2)]).read_bytes()
    )
    assert [
        collect_column(VersionedStore(spark, root).open(version).loans, "loan_id")
        for version in (1, 2)
    ] == [[1], [1, 2]]


def test_streaming_and_batch_jobs_can_be_interleaved(spark, folder, root):
    data_dir = folder(
        members=[rows.member(1), rows.member(2), rows.member(3)],
        catalog_items=[rows.item(key, item_status_id=2) for key in (1, 2)],
        loans=[rows.loan(1, 1, 1), rows.loan(2, 1, 2)],
        return_requests=[rows.return_request(1, 1, "2023-02-18")],
        payment_requests=[rows.payment_request(2, 1, "0.10", member_id=2)],
        member_requests=[
            rows.member_removal_request(3, 2),
            rows.member_removal_request(4, 3),
        ],
    )
    rate = Decimal("0.20")
    store = VersionedStore(spark, root)
    assert tuples(
        following.stream_fines(spark, data_dir, root, rate), "loan_id", "overdue_fine"
    ) == [(1, 3 * rate)]
    assert tuples(following.stream_item_release(spark, data_dir, root, rate)) == [
        (1, 1, 1),
        (2, 2, 0),
    ]
    assert collect_column(
        updating.record_repayments(spark, data_dir, root), "fine_balance"
    ) == [Decimal("0.50")]
    archive_df = following.stream_member_archive(spark, data_dir, root)
    assert tuples(archive_df, "member_id", "date_left") == [(3, date.today())]

    # Other jobs have run since, so the first fine and item release are final: clearing the return date reverts neither.
    duplicate_return = rows.return_request(1, 1, "2023-02-18")
    cleared_return = rows.return_request(5, 1, "1900-01-01")
    rows.append_input_file(
        data_dir,
        "return_requests",
        [duplicate_return, cleared_return, rows.return_request(6, 2, "2023-02-16")],
    )
    assert tuples(
        following.stream_fines(spark, data_dir, root, rate), "loan_id", "overdue_fine"
    ) == [(2, rate)]
    snapshot = store.open()
    assert collect_column(snapshot.overdue_fines, "outstanding_balance") == [
        Decimal("0.50"),
        rate,
    ]
    assert collect_column(snapshot.catalog_items, "item_status_id") == [1, 1]
    assert collect_column(snapshot.loans, "date_returned") == [
        date(1900, 1, 1),
        date(2023, 2, 16),
    ]
    assert tuples(snapshot["refused_requests"], "seq", "reason") == [(3, "referenced")]
    assert collect_column(store.open(2).overdue_fines, "outstanding_balance") == [
        3 * rate
    ]

    updating.record_returns(spark, data_dir, root)
    updating.remove_members(spark, data_dir, root)
    assert store.versions() == [1, 2, 3, 4, 5]


def test_open_loan_counts_reflect_writes_by_other_jobs(spark, folder, root):
    data_dir = folder(
        members=[rows.member(1)],
        catalog_items=[rows.item(1), rows.item(2)],
        checkout_requests=[rows.checkout_request(1, 1, 1)],
    )
    assert collect_column(
        following.stream_open_loan_counts(spark, data_dir, root), "open_loans"
    ) == [1]
    updating.checkout_items(
        spark,
        folder(
            checkout_requests=[
                rows.checkout_request(1, 1, 1),
                rows.checkout_request(2, 1, 2),
            ]
        ),
        root,
    )
    assert collect_column(
        following.stream_open_loan_counts(spark, data_dir, root), "open_loans"
    ) == [2]


def test_compaction_produces_plain_parquet_and_exact_control_totals(
    spark, one_payment, root
):
    updating.record_repayments(spark, one_payment, root)
    totals = {
        row[:2]: row[2:] for row in tuples(maintaining.compact_database(spark, root))
    }
    assert len(totals) == 54 and totals["loans", "loan_id"] == (0, 0, 0)
    assert totals["overdue_fines", "outstanding_balance"] == (1, 0, Decimal("0.20"))
    assert totals["repayments", "repayment_date"] == (1, 0, 19_417)
    assert (totals["members", "first_name"], totals["members", "telephone"]) == (
        (1, 0, 6),
        (1, 1, 0),
    )

    snapshot = VersionedStore(spark, root).compact()
    assert snapshot.version == 3
    for name, files in snapshot.tables.items():
        [part] = files.parts
        assert to_multiset(spark.read.parquet(f"{root}/{part}")) == to_multiset(
            snapshot.store.open(2)[name]
        )


def test_enforced_tables_pass_audit_and_ids_are_not_reused(
    spark, awkward, awkward_dir, root
):
    first_result = to_multiset(
        maintaining.enforce_constraints(spark, awkward_dir, root)
    )
    assert auditing.audit_constraints(spark, root).filter("violations > 0").isEmpty()
    assert (
        to_multiset(maintaining.enforce_constraints(spark, awkward_dir, root))
        == first_result
    )
    snapshot = VersionedStore(spark, root).compact()
    for table in STORED_TABLES:
        quarantined_df = snapshot[f"quarantined_{table.name}"].drop("reason")
        assert to_multiset(snapshot[table.name]) + to_multiset(
            quarantined_df
        ) == to_multiset(awkward[table.name])
        assert snapshot.highest_id(table.name) == max(
            row[table.key] for row in awkward[table.name]
        )


def test_archived_loans_do_not_block_member_removal_and_ids_are_not_reused(
    spark, folder, root
):
    data_dir = folder(
        members=[rows.member(1), rows.member(2)],
        catalog_items=[rows.item(1)],
        loans=[rows.loan(7, date_returned="2021-01-01")],
        overdue_fines=[rows.fine(1, 7, outstanding_balance="0")],
        repayments=[rows.repayment(1, 1, "0.30")],
        member_requests=[rows.member_removal_request(1, 1)],
        checkout_requests=[rows.checkout_request(2, 2, 1)],
    )
    for _ in range(2):
        assert tuples(
            march_2023.archive_settled_loans(spark, data_dir, root),
            "loan_id",
            "payments",
        ) == [(7, 1)]
    maintaining.compact_database(spark, root)
    assert collect_column(
        updating.remove_members(spark, data_dir, root), "outcome"
    ) == ["archived"]
    assert collect_column(
        updating.checkout_items(spark, data_dir, root), "loan_id"
    ) == [8]
