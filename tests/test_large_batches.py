"""Check that a batch with too many keys to broadcast shuffles only the matching stored rows, not the whole table."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from loanshelf.changes import circulation, claims, patches, payments, returns
from loanshelf.operators import joins
from loanshelf.operators.compare import compare_rows
from loanshelf.plans import march_2023
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import (
    MAX_OVERLAY_ROWS_SETTING,
    TableChange,
    VersionedStore,
)
from tests.brute_force import ReferenceLibrary
from tests.rows import to_multiset, item, loan, member, tuples, write_tables
from tests.test_full_runs import assert_saved_tables_match, expected_change_summary

STORED, NAMED = 1_000, 20


def create_no_broadcast_session(spark, max_overlay_rows: int = STORED):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_OVERLAY_ROWS_SETTING, str(max_overlay_rows))
    return session


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    keys = range(STORED)
    amounts = dict.fromkeys(
        ["overdue_fine", "amount_repaid", "outstanding_balance"], Decimal(1)
    )
    return write_tables(
        tmp_path_factory.mktemp("stored"),
        members=[member(key) for key in keys],
        catalog_items=[item(key) for key in keys],
        loans=[loan(key) for key in keys],
        overdue_fines=[
            {"overdue_fine_id": key, "loan_id": key, "member_id": key, **amounts}
            for key in keys
        ],
    )


@pytest.fixture
def largest_shuffle(capsys):
    """Provide a function that executes a DataFrame and returns its row count and that of its largest shuffle."""

    def measure_shuffle(df) -> tuple[int, float]:
        row_count = len(df.collect())
        df.explain("formatted")
        return row_count, max(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
                ),
            )
        )

    return measure_shuffle


def sample_request_batch(table_df):
    key_col = col(table_df.columns[0])
    return materialize(
        table_df.filter(key_col % (STORED // NAMED) == 0).withColumn("seq", key_col)
    )


def lent_items(db):
    checkouts_df = sample_request_batch(db.catalog_items)
    return circulation.get_final_item_statuses(
        db.catalog_items, checkouts_df, releases=checkouts_df.limit(0)
    )


def returned_loans(db):
    returns_df = sample_request_batch(db.loans).withColumn("outcome", lit("returned"))
    return circulation.build_loan_change(
        db.loans, returns_df.limit(0), returns_df, Decimal("0.10")
    ).upsert


STEPS = {
    "items": lent_items,
    "loans": returned_loans,
    "members": lambda db: patches.apply_member_patches(
        db.members, sample_request_batch(db.members)
    ),
    "fines": lambda db: payments.apply_payments_to_fines(
        db.overdue_fines, sample_request_batch(db.overdue_fines)
    ),
    "fined": lambda db: returns.get_fined_loan_ids(db, sample_request_batch(db.loans)),
}


@pytest.mark.parametrize("step", STEPS)
def test_change_shuffles_only_matching_rows(spark, data_dir, largest_shuffle, step):
    assert largest_shuffle(
        STEPS[step](Database.from_folder(create_no_broadcast_session(spark), data_dir))
    ) == (NAMED, NAMED)


def test_uniqueness_check_shuffles_only_requested_values(
    spark, data_dir, largest_shuffle
):
    members_df = Database.from_folder(
        create_no_broadcast_session(spark), data_dir
    ).members
    existing_emails_df = members_df.filter("member_id > 0").select("email")
    assert largest_shuffle(
        claims.get_first_claims(
            sample_request_batch(members_df), existing_emails_df, "seq"
        )
    ) == (1, NAMED)


@pytest.mark.parametrize("max_overlay_rows", [STORED, 1])
def test_version_diff_shuffles_only_changed_rows(
    spark, data_dir, root, largest_shuffle, max_overlay_rows
):
    store = VersionedStore(create_no_broadcast_session(spark, max_overlay_rows), root)
    loans_df = store.open_or_adopt(data_dir).loans
    for change in [
        TableChange(
            upsert=loans_df.filter("loan_id IN (1, 2)").withColumn("item_id", lit(-1))
        ),
        TableChange(delete=loans_df.filter("loan_id IN (2, 3)")),
        TableChange(
            append=loans_df.filter("loan_id = 0").withColumn("loan_id", lit(STORED))
        ),
    ]:
        latest_db = store.publish(store.open().stage({"loans": change}))
    all_changes = [(1, "updated"), (2, "deleted"), (3, "deleted"), (STORED, "inserted")]
    for version, expected_changes in {
        1: all_changes,
        2: all_changes[1:],
        3: all_changes[3:],
    }.items():
        diff_df = compare_rows(*latest_db.differing_from(store.open(version), "loans"))
        assert tuples(diff_df, "loan_id", "change_kind") == expected_changes
        assert largest_shuffle(diff_df)[1] <= 5


def test_oversized_overlay_is_applied_without_full_table_shuffle(
    spark, data_dir, root, largest_shuffle
):
    initial_db = VersionedStore(spark, root).open_or_adopt(data_dir)
    initial_db.store.publish(
        initial_db.stage(
            {"loans": TableChange(delete=sample_request_batch(initial_db.loans))}
        )
    )
    saved_db = VersionedStore(
        create_no_broadcast_session(spark, max_overlay_rows=1), root
    ).open()
    row_count, max_shuffle_rows = largest_shuffle(saved_db.loans)
    assert row_count == STORED - NAMED and max_shuffle_rows <= NAMED


@pytest.mark.parametrize(
    "key", ["number", "CAST(number AS STRING)", "struct(number, 'text')"]
)
def test_bitmap_collisions_do_not_affect_join_results(spark, monkeypatch, key):
    monkeypatch.setattr(joins, "_BITMAP_BITS", 131)
    edge_values = [None, -(2**63), 2**63 - 1]
    table_df, keys_df = (
        spark.createDataFrame([*zip(numbers * 2)], "number long").selectExpr(
            f"{key} AS key", "number"
        )
        for numbers in (
            [*range(-200, 200), *edge_values],
            [*range(-300, 300, 17), *edge_values],
        )
    )
    candidates_df = joins.prefilter_by_keys(table_df, keys_df, "key")
    matched_df = joins.skew_safe_semi_join(table_df, keys_df, "key")
    assert matched_df.count() < candidates_df.count() < table_df.count() / 2
    assert to_multiset(
        joins.skew_safe_semi_join(candidates_df, keys_df, "key").drop("key")
    ) == to_multiset(matched_df.drop("key"))
    unmatched_df = table_df.join(keys_df, "key", "left_anti")
    assert to_multiset(
        joins.exclude_by_keys(table_df, keys_df, "key").drop("key")
    ) == to_multiset(unmatched_df.drop("key"))


def test_replay_matches_reference_with_bitmap_collisions_and_overlay_compaction(
    spark, awkward, awkward_dir, root, monkeypatch
):
    monkeypatch.setattr(joins, "_BITMAP_BITS", 31)
    summary_df = march_2023.replay_all_requests(
        create_no_broadcast_session(spark, max_overlay_rows=1), awkward_dir, root
    )
    expected = ReferenceLibrary(awkward).in_call_order(awkward)
    assert to_multiset(summary_df) == to_multiset(
        expected_change_summary(ReferenceLibrary(awkward), expected)
    )
    assert_saved_tables_match(spark, root, expected)
