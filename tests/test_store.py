import shutil
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error, year

from loanshelf.plans import maintaining
from loanshelf.schema import LOANS, STORED_TABLES
from loanshelf.sources.database import Database, SchemaError, read_table
from loanshelf.sources.scratch import materialize, scratch_scope, shared_folder
from loanshelf.sources.store import (
    MAX_OVERLAY_ROWS_SETTING,
    TableChange,
    VersionedStore,
    VersionConflictError,
)
from tests.rows import to_multiset, collect_dicts, loan, tuples


@pytest.fixture
def store(spark, root):
    return VersionedStore(spark, root)


def create_notes_df(spark, **text_by_key):
    values = ", ".join(f"('{key}', '{text}')" for key, text in text_by_key.items())
    return spark.sql(f"SELECT * FROM VALUES {values} AS notes(key, text)")


def commit_change(store, **change_kwargs):
    return store.publish(store.open().stage({"notes": TableChange(**change_kwargs)}))


def test_create_database_copies_input_and_returns_column_profile(
    spark, awkward, awkward_dir, store
):
    profile = collect_dicts(maintaining.create_database(spark, awkward_dir, store.root))
    snapshot = store.open()
    assert len(profile) == 60
    for table in STORED_TABLES:
        assert to_multiset(snapshot[table.name]) == to_multiset(awkward[table.name])
        for field in table.fields:
            assert {
                "table_name": table.name,
                "column_name": field.name,
                "column_type": field.type.simpleString(),
                "row_count": len(awkward[table.name]),
                "null_count": sum(
                    row[field.name] is None for row in awkward[table.name]
                ),
            } in profile
    assert tuples(snapshot["repayment_methods"]) == [(1, "Cash"), (2, "Card")]
    assert all(
        store.root in path
        for name in snapshot.tables
        for path in snapshot[name].inputFiles()
    )


@pytest.mark.parametrize(
    "fault", ["due_date is missing", "due_date is string, not date"]
)
def test_missing_column_or_type_mismatch_raises_schema_error(
    spark, awkward_dir, tmp_path, fault
):
    loans_df = read_table(spark, awkward_dir, "loans")
    invalid_df = (
        loans_df.drop("due_date")
        if "missing" in fault
        else loans_df.withColumn("due_date", lit("soon"))
    )
    invalid_df.write.parquet(str(tmp_path / "loans.parquet"))
    with pytest.raises(SchemaError, match=fault):
        Database.from_folder(spark, str(tmp_path)).loans.count()
    with pytest.raises(SchemaError, match=fault):
        maintaining.assess_late_fees(spark, str(tmp_path))


@pytest.mark.parametrize("is_trial", [False, True])
def test_store_can_be_initialized_from_partitioned_input(
    spark, awkward, awkward_dir, tmp_path, root, is_trial
):
    loans_df = read_table(spark, awkward_dir, "loans").withColumn(
        "year", year("date_taken_out")
    )
    loans_df.filter("member_id <= 2").write.partitionBy(
        "year", "date_taken_out"
    ).parquet(str(tmp_path / "loans.parquet"))
    imported_df = (
        VersionedStore(spark, None if is_trial else root)
        .open_or_adopt(str(tmp_path))
        .loans
    )
    assert imported_df.columns == LOANS.columns
    assert to_multiset(imported_df) == to_multiset(
        loan for loan in awkward["loans"] if loan["member_id"] <= 2
    )


def test_changes_accumulate_and_every_version_stays_readable(spark, store):
    commit_change(store, append=create_notes_df(spark, a="1", b="1", c="1"))
    commit_change(
        store,
        append=create_notes_df(spark, d="2"),
        upsert=create_notes_df(spark, a="2"),
        delete=create_notes_df(spark, b=""),
    )
    commit_change(
        store,
        upsert=create_notes_df(spark, b="3", d="3"),
        delete=create_notes_df(spark, a=""),
    )
    assert [
        dict(tuples(store.open(version)["notes"])) for version in store.versions()
    ] == [
        {"a": "1", "b": "1", "c": "1"},
        {"a": "2", "c": "1", "d": "2"},
        {"b": "3", "c": "1", "d": "3"},
    ]


def test_upsert_writes_only_changed_rows_until_compaction(spark, store):
    first = commit_change(store, append=create_notes_df(spark, a="1", b="1"))
    second = commit_change(store, upsert=create_notes_df(spark, a="2"))
    assert second.tables["notes"].parts == first.tables["notes"].parts
    assert [*map(tuples, second.differing_from(first, "notes"))] == [
        [("a", "1")],
        [("a", "2")],
    ]

    compacted = store.compact()
    assert compacted.tables["notes"].overlay is None
    assert [df.count() for df in compacted.differing_from(first, "notes")] == [2, 2]
    assert tuples(compacted["notes"]) == [("a", "2"), ("b", "1")]


def test_overlay_is_compacted_before_exceeding_row_limit(spark, folder, root):
    session = spark.newSession()
    session.conf.set(MAX_OVERLAY_ROWS_SETTING, "40")
    snapshot = VersionedStore(session, root).open_or_adopt(
        folder(loans=[loan(key) for key in range(100)])
    )
    overlay_sizes = []
    for first_id, last_id in [
        (90, 99),
        (80, 89),
        (70, 79),
        (69, 69),
        (60, 68),
        (20, 59),
    ]:
        deletes_df = session.range(first_id, last_id + 1).toDF("loan_id")
        snapshot = snapshot.store.publish(
            snapshot.stage({"loans": TableChange(delete=deletes_df)})
        )
        overlay_sizes.append(snapshot.tables["loans"].overlay_rows)
    assert overlay_sizes == [10, 20, 30, None, 9, None]
    assert (
        tuples(snapshot.loans, "loan_id") == [(key,) for key in range(20)]
        and snapshot.highest_id("loans") == 99
    )


def test_upsert_widens_column_type_to_avoid_overflow(spark, store):
    commit_change(
        store,
        append=spark.sql("SELECT 1 AS key, CAST(1.5 AS DECIMAL(10, 2)) AS balance"),
    )
    snapshot = commit_change(
        store,
        upsert=spark.sql(
            "SELECT 2 AS key, CAST(123456789.25 AS DECIMAL(18, 2)) AS balance"
        ),
    )
    assert tuples(snapshot["notes"]) == [
        (1, Decimal("1.50")),
        (2, Decimal("123456789.25")),
    ]


def test_failed_write_leaves_latest_version_unchanged(spark, store):
    snapshot = commit_change(store, append=create_notes_df(spark, a="1"))
    failing_df = spark.range(1).select(
        raise_error(lit("disk full")).cast("int").alias("key")
    )
    with pytest.raises(Exception, match="disk full"):
        store.publish(
            snapshot.stage(
                {
                    "notes": TableChange(replace=create_notes_df(spark, a="2")),
                    "other": TableChange(replace=failing_df),
                }
            )
        )
    assert store.versions() == [1]
    assert tuples(store.open()["notes"]) == [("a", "1")]


def test_second_concurrent_writer_raises_version_conflict(spark, store):
    staged_snapshots = [
        store.open().stage(
            {"notes": TableChange(append=create_notes_df(spark, a=text))}
        )
        for text in ("first", "second")
    ]
    store.publish(staged_snapshots[0])
    with pytest.raises(VersionConflictError):
        store.publish(staged_snapshots[1])
    assert tuples(store.open()["notes"]) == [("a", "first")]


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    commit_change(store, append=create_notes_df(spark, a="1"))
    copied_df = VersionedStore(
        spark, str(shutil.copytree(store.root, tmp_path / "copy"))
    ).open()["notes"]
    assert tuples(copied_df) == [("a", "1")]
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            scoped_path.is_relative_to(urlparse(shared_folder(spark)).path)
            and scoped_path.exists()
        )
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
