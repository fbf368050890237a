"""Check that multi-feed runs produce the same tables as the sequential reference implementation."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from loanshelf.changes import removals
from loanshelf.changes.replay import members
from loanshelf.operators.frames import MIN_SLICE_ROWS_SETTING
from loanshelf.plans import maintaining, march_2023, updating
from loanshelf.sources.store import VersionedStore
from tests import rows
from tests.awkward import generate_edge_case_tables
from tests.brute_force import ReferenceLibrary
from tests.rows import to_multiset, collect_dicts, tuples

AMOUNT_COLUMNS = {
    "loans": "overdue_fee",
    "overdue_fines": "outstanding_balance",
    "repayments": "amount_repaid",
}


def assert_saved_tables_match(spark, root: str, expected: ReferenceLibrary) -> None:
    saved_db = VersionedStore(spark, root).open()
    rejections = Counter(
        (row["feed"], row["seq"], row["reason"])
        for row in collect_dicts(saved_db["refused_requests"])
    )
    assert rejections == Counter(
        (*request_key, reason) for request_key, reason in expected.refusals.items()
    )
    for name, table in expected.tables.items():
        assert to_multiset(saved_db[name]) == to_multiset(table.values()), name


def expected_change_summary(
    before: ReferenceLibrary, after: ReferenceLibrary
) -> list[dict]:
    return [
        {
            "table_name": name,
            "rows_total": len(new),
            "rows_inserted": len(new.keys() - old.keys()),
            "rows_updated": sum(
                old[key] != new[key] for key in old.keys() & new.keys()
            ),
            "rows_deleted": len(old.keys() - new.keys()),
            "highest_id": max(new, default=None),
            "amount_total": (
                sum(row[AMOUNT_COLUMNS[name]] or 0 for row in new.values())
                if name in AMOUNT_COLUMNS
                else None
            ),
        }
        for (name, old), new in zip(before.tables.items(), after.tables.values())
    ]


def test_feed_by_feed_run_is_atomic_and_idempotent(
    spark, awkward, awkward_dir, root, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(removals, "remove_members", raise_interrupted)
        march_2023.apply_all_requests(spark, awkward_dir, root)
    store = VersionedStore(spark, root)
    assert store.versions() == [1]
    assert to_multiset(store.open().loans) == to_multiset(awkward["loans"])

    expected = ReferenceLibrary(awkward).feed_by_feed(awkward)
    for _ in range(2):
        assert to_multiset(
            march_2023.apply_all_requests(spark, awkward_dir, root)
        ) == to_multiset(expected_change_summary(ReferenceLibrary(awkward), expected))
    assert store.versions() == [1, 2]
    assert_saved_tables_match(spark, root, expected)


def chained_requests() -> dict[str, list[dict]]:
    """Build a scenario in which each request depends on the previous one.

    An email address is reassigned twice, then its final owner borrows an item and pays a fine.
    """
    return {
        "members": [rows.member(1), rows.member(2)],
        "item_requests": [rows.acquisition_request(6, "New")],
        "member_requests": [
            rows.registration(0, email="m1@example.org"),
            rows.member_update_request(1, 1, email="moved@example.org"),
            rows.member_update_request(2, 2, email="M1@example.org"),
            rows.member_removal_request(3, 2),
            rows.registration(4, email="m1@example.org"),
            rows.member_removal_request(12, 3),
        ],
        "checkout_requests": [
            rows.checkout_request(5, 3, 1),
            rows.checkout_request(7, 3, 1),
            rows.checkout_request(11, 1, 1),
        ],
        "return_requests": [rows.return_request(9, 1, "2023-03-18")],
        "payment_requests": [
            rows.payment_request(8, 1, "0.10"),
            rows.payment_request(10, 1, "0.20", member_id=3),
        ],
    }


REPLAY_SCENARIOS = {
    "chained": chained_requests,
    "awkward": lambda: generate_edge_case_tables(seed=2),
    "empty": dict,
}


@pytest.mark.parametrize("case", REPLAY_SCENARIOS)
def test_replay_matches_reference_in_sequence_order(
    spark, tmp_path_factory, with_other_cases, case
):
    def run_replay(case):
        tables = REPLAY_SCENARIOS[case]()
        case_dir = tmp_path_factory.mktemp(case)
        root = str(case_dir / "store")
        return (
            tables,
            root,
            to_multiset(
                march_2023.replay_all_requests(
                    spark, rows.write_tables(case_dir, **tables), root
                )
            ),
        )

    tables, root, summary = with_other_cases(run_replay)
    expected = ReferenceLibrary(tables).in_call_order(tables)
    assert_saved_tables_match(spark, root, expected)
    assert summary == to_multiset(
        expected_change_summary(ReferenceLibrary(tables), expected)
    )


def test_cascading_rejections_do_not_reevaluate_unrelated_requests(
    spark, folder, root, monkeypatch
):
    """Each member requests the previous member's email, which stays taken because that member's update is rejected."""
    chained_updates = [
        rows.member_update_request(key, key, email=f"m{key - 1}@example.org")
        for key in range(1, 51)
    ]
    unrelated_updates = [
        rows.member_update_request(key, key, email=f"new{key}@example.org")
        for key in range(100, 300)
    ]
    tables = {
        "members": [rows.member(key) for key in range(300)],
        "member_requests": [
            *chained_updates,
            *unrelated_updates,
            *map(rows.registration, range(300, 400)),
        ],
    }
    original_reevaluate = members._judged_again
    reevaluated_counts = []
    monkeypatch.setattr(
        members,
        "_judged_again",
        lambda outcomes_df: reevaluated_counts.append(outcomes_df.count())
        or original_reevaluate(outcomes_df),
    )
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "100")
    march_2023.replay_all_requests(session, folder(**tables), root)
    assert_saved_tables_match(
        spark, root, ReferenceLibrary(tables).in_call_order(tables)
    )
    assert reevaluated_counts == [350] + [50] * 50


def test_circulation_replay_applies_each_return_as_a_separate_batch(
    spark, awkward, awkward_dir, root
):
    updating.replay_circulation(spark, awkward_dir, root)
    # This job only accepts returns for loans that are already stored. Any other loan ID is treated like a null ID.
    reference = ReferenceLibrary(awkward)
    returns = awkward["return_requests"]
    returns = [
        row if row["loan_id"] in reference.loans else {**row, "loan_id": None}
        for row in returns
    ]
    reference.in_call_order(
        {"checkout_requests": awkward["checkout_requests"], "return_requests": returns}
    )
    assert_saved_tables_match(spark, root, reference)


def test_circulation_replay_corrects_closed_loan_and_keeps_fine(spark, folder, root):
    returns = [
        rows.return_request(1, 1, "2023-03-20"),
        rows.return_request(2, 1, "2023-02-11"),
    ]
    data_dir = folder(
        loans=[rows.loan(1, date_returned="2023-02-10")], return_requests=returns
    )
    updating.replay_circulation(spark, data_dir, root, daily_rate=Decimal("0.20"))
    saved_db = VersionedStore(spark, root).open()
    assert tuples(saved_db.loans, "date_returned", "overdue_fee") == [
        (date(2023, 2, 11), Decimal("6.60"))
    ]
    assert tuples(saved_db.overdue_fines, "loan_id", "overdue_fine") == [
        (1, Decimal("6.60"))
    ]


def test_streaming_applies_batches_incrementally(spark, awkward, folder, root):
    feeds = [name for name in awkward if name.endswith("_requests")]
    first_batch = {feed: awkward[feed][::2] for feed in feeds}
    data_dir = folder(**{**awkward, **first_batch})
    march_2023.stream_all_requests(spark, data_dir, root)
    for feed in feeds:
        rows.append_input_file(data_dir, feed, awkward[feed])
    summary_df = march_2023.stream_all_requests(spark, data_dir, root)

    second_batch = {
        feed: [request for request in awkward[feed] if request not in first_batch[feed]]
        for feed in feeds
    }
    expected = (
        ReferenceLibrary(awkward).feed_by_feed(first_batch).feed_by_feed(second_batch)
    )
    assert_saved_tables_match(spark, root, expected)
    assert to_multiset(summary_df) == to_multiset(
        expected_change_summary(ReferenceLibrary(awkward), expected)
    )
    assert VersionedStore(spark, root).versions() == [1, 2, 3]
    after_first_batch = ReferenceLibrary(awkward).feed_by_feed(first_batch)
    assert to_multiset(maintaining.compare_versions(spark, root)) == to_multiset(
        expected_change_summary(after_first_batch, expected)
    )


def test_member_version_diff_matches_feed_changes(spark, awkward, awkward_dir, root):
    old = ReferenceLibrary(awkward).members
    new = (
        ReferenceLibrary(awkward)
        .feed_by_feed({"member_requests": awkward["member_requests"]})
        .members
    )
    expected = [
        {
            "member_id": key,
            "change_kind": (
                "inserted"
                if key not in old
                else "deleted" if key not in new else "updated"
            ),
            "changed_columns": (
                ",".join(
                    sorted(
                        column
                        for column in old[key]
                        if old[key][column] != new[key][column]
                    )
                )
                if key in old and key in new
                else None
            ),
            "old_email": old.get(key, {}).get("email"),
            "new_email": new.get(key, {}).get("email"),
        }
        for key in old.keys() | new.keys()
        if old.get(key) != new.get(key)
    ]
    assert {row["change_kind"] for row in expected} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert to_multiset(
        march_2023.member_version_changes(spark, awkward_dir, root)
    ) == to_multiset(expected)
    assert to_multiset(VersionedStore(spark, root).open(1).members) == to_multiset(
        old.values()
    )
