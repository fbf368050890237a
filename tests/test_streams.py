"""Tests that streams reach the same final state regardless of request order, batching, duplicates or interruptions."""

import os
import random
import time
from decimal import Decimal
from threading import Event

import pytest

from loanshelf.plans import following, maintaining, updating
from loanshelf.sources.store import VersionedStore
from loanshelf.streaming import counts
from loanshelf.streaming.returns import return_stream
from loanshelf.streaming.service import run_polling_loop
from tests import rows
from tests.rows import to_multiset, collect_column, collect_dicts, tuples

FEEDS_BY_STREAM = {
    "stream_checkouts": ["checkout_requests"],
    "stream_fines": ["return_requests"],
    "stream_item_release": ["return_requests"],
    "stream_returns": ["return_requests"],
    "stream_repayments": ["payment_requests"],
    "stream_member_archive": ["member_requests"],
    "stream_member_patches": ["member_requests"],
    "stream_loans_by_date": ["loans"],
    "stream_open_loan_counts": ["checkout_requests", "return_requests"],
    "stream_desk_traffic": ["checkout_requests", "return_requests", "payment_requests"],
}
# Streams that apply the same changes as the corresponding batch job, mapped to the request type they process.
FULL_COVERAGE_STREAMS = {
    "stream_checkouts": None,
    "stream_returns": None,
    "stream_repayments": None,
    "stream_member_archive": "remove",
    "stream_member_patches": "update",
}
# The (table, column) of the surrogate key that each stream assigns in arrival order.
GENERATED_ID_COLUMNS = {
    "stream_checkouts": ("loans", "loan_id"),
    "stream_fines": ("overdue_fines", "overdue_fine_id"),
    "stream_returns": ("overdue_fines", "overdue_fine_id"),
    "stream_repayments": ("repayments", "repayment_id"),
}


def to_multiset_without_column(records, column):
    return to_multiset(
        {key: value for key, value in row.items() if key != column} for row in records
    )


def test_late_arriving_checkout_reassigns_loan(spark, folder, root):
    data_dir = folder(
        members=[rows.member(1), rows.member(2)],
        catalog_items=[rows.item(1)],
        checkout_requests=[rows.checkout_request(9, 1, 1)],
    )
    assert tuples(
        following.stream_checkouts(spark, data_dir, root), "loan_id", "member_id"
    ) == [(1, 1)]
    rows.append_input_file(
        data_dir, "checkout_requests", [rows.checkout_request(5, 2, 1)]
    )
    assert tuples(
        following.stream_checkouts(spark, data_dir, root), "loan_id", "member_id"
    ) == [(1, 2)]
    assert tuples(
        VersionedStore(spark, root).open()["refused_requests"], "seq", "reason"
    ) == [(9, "not_available")]


def test_return_corrections_retract_and_restore_fine_and_item_release(
    spark, folder, root
):
    data_dir = folder(
        catalog_items=[rows.item(1, item_status_id=2)],
        loans=[rows.loan(1), rows.loan(2, item_id=2)],
    )

    def process_returns(*requests):
        rows.append_input_file(data_dir, "return_requests", list(requests))
        snapshot = return_stream().catch_up(VersionedStore(spark, root), data_dir)
        fines = tuples(
            snapshot.overdue_fines, "overdue_fine_id", "loan_id", "overdue_fine"
        )
        return collect_column(snapshot.catalog_items, "item_status_id"), fines

    assert process_returns(rows.return_request(1, 1, "2023-02-18")) == (
        [1],
        [(1, 1, Decimal("0.30"))],
    )
    retracted_state = process_returns(
        rows.return_request(2, 1, "1900-01-01"), rows.return_request(3, 2, "2023-02-16")
    )
    assert retracted_state == ([2], [(2, 2, Decimal("0.10"))])
    assert process_returns(rows.return_request(4, 1, "2023-02-20")) == (
        [1],
        [(1, 1, Decimal("0.50")), (2, 2, Decimal("0.10"))],
    )


def test_late_arriving_removal_restores_member_with_same_email(spark, folder, root):
    members = [
        rows.member(1, email="home@example.org"),
        rows.member(2, email="HOME@example.org"),
    ]
    data_dir = folder(
        members=members, member_requests=[rows.member_removal_request(9, 1)]
    )
    assert collect_column(
        following.stream_member_archive(spark, data_dir, root), "member_id"
    ) == [1]
    rows.append_input_file(
        data_dir, "member_requests", [rows.member_removal_request(5, 2)]
    )
    assert collect_column(
        following.stream_member_archive(spark, data_dir, root), "member_id"
    ) == [2]
    assert collect_dicts(VersionedStore(spark, root).open().members) == members[:1]


def test_late_arriving_patch_reverts_other_members_patch_on_email_conflict(
    spark, folder, root
):
    members = [rows.member(1), rows.member(2)]
    data_dir = folder(
        members=members,
        member_requests=[
            rows.member_update_request(9, 1, email="new@example.org", last_name="Moved")
        ],
    )
    assert collect_column(
        following.stream_member_patches(spark, data_dir, root), "last_name"
    ) == ["Moved"]
    rows.append_input_file(
        data_dir,
        "member_requests",
        [rows.member_update_request(5, 2, email="NEW@example.org")],
    )
    assert tuples(
        following.stream_member_patches(spark, data_dir, root), "member_id", "last_seq"
    ) == [(2, 5)]
    assert to_multiset(VersionedStore(spark, root).open().members) == to_multiset(
        [members[0], {**members[1], "email": "NEW@example.org"}]
    )


def test_requests_are_processed_exactly_once_after_failure_before_publish(
    spark, folder, root, monkeypatch
):
    data_dir = folder(
        members=[rows.member(1)],
        overdue_fines=[rows.fine(1)],
        payment_requests=[rows.payment_request(2, 1, "0.10")],
    )
    store = VersionedStore(spark, root)
    store.open_or_adopt(data_dir)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(VersionedStore, "publish", raise_interrupted)
        following.stream_repayments(spark, data_dir, root)
    rows.append_input_file(
        data_dir,
        "payment_requests",
        [rows.payment_request(1, 1, "0.20"), rows.payment_request(2, 1, "0.10")],
    )
    expected = [(1, 2, Decimal("0.30"), Decimal("0.10"), Decimal("0.20"))]
    assert tuples(following.stream_repayments(spark, data_dir, root)) == expected
    assert tuples(following.stream_repayments(spark, data_dir, root)) == expected
    assert store.versions() == [1, 2]


def test_switching_between_batch_and_streaming_does_not_reprocess_requests(
    spark, folder, root
):
    payments = [rows.payment_request(1, 1, "0.10")]
    data_dir = folder(
        members=[rows.member(1)],
        overdue_fines=[rows.fine(1)],
        payment_requests=payments,
    )
    updating.record_repayments(spark, data_dir, root)
    assert following.stream_repayments(spark, data_dir, root).isEmpty()
    maintaining.assess_late_fees(spark, data_dir, root)

    maintaining.compact_database(spark, root)
    rows.append_input_file(
        data_dir, "payment_requests", [rows.payment_request(2, 1, "0.20")]
    )
    assert collect_column(
        following.stream_repayments(spark, data_dir, root), "payments"
    ) == [1]
    updating.record_repayments(spark, data_dir, root)
    assert collect_column(
        VersionedStore(spark, root).open().repayments, "repayment_id"
    ) == [1, 2]


def test_file_with_old_modification_time_is_processed(spark, folder, root):
    data_dir = folder(checkout_requests=[rows.checkout_request(2, 1, 1)])
    following.stream_desk_traffic(spark, data_dir, root)
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        rows.append_input_file(
            data_dir, "checkout_requests", [rows.checkout_request(1, 1, 1)]
        ),
        (one_year_ago, one_year_ago),
    )
    assert collect_column(
        following.stream_desk_traffic(spark, data_dir, root), "requests"
    ) == [2]


def test_polling_loop_processes_new_files(spark, folder, root):
    data_dir = folder()
    stop_event = Event()
    totals = []

    def catch_up():
        rows.append_input_file(data_dir, "loans", [rows.loan(len(totals))])
        snapshot = counts.catch_up_loans_by_date(
            VersionedStore(spark, root), data_dir, files_per_batch=1
        )
        totals.extend(collect_column(snapshot[counts.LOANS_BY_DATE], "total_loans"))
        if len(totals) == 2:
            stop_event.set()

    run_polling_loop(catch_up, stop_event, pause_seconds=0)
    assert totals == [1, 2]


def test_missing_feed_raises_and_empty_feed_returns_no_rows(spark, tmp_path, root):
    with pytest.raises(FileNotFoundError):
        following.stream_desk_traffic(spark, str(tmp_path), root)
    for feed in FEEDS_BY_STREAM["stream_desk_traffic"]:
        (tmp_path / f"{feed}.parquet").mkdir()
    assert following.stream_desk_traffic(spark, str(tmp_path), root).isEmpty()
