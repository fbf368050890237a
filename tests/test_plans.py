"""Tests for physical plan properties that can't be verified from results on small tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from loanshelf.changes.removals import find_removal_blockers
from loanshelf.operators.joins import skew_safe_join
from loanshelf.plans import reporting, updating
from loanshelf.reports.loans import full_loan_history
from loanshelf.sources.database import Database
from loanshelf.sources.scratch import materialize
from loanshelf.sources.store import Snapshot, VersionedStore
from tests.rows import JOBS, item

# Fully lazy jobs (the returned plan covers all their work) that could be implemented with a cross join or a Python UDF.
LAZY_JOBS = [
    "overdue_loans",
    "search_catalog",
    "desk_reports",
    "open_loans_per_request",
    "availability_per_item",
    "circulation_summary",
    "item_utilisation",
    "daily_loan_stock",
    "approx_active_borrowers",
    "overlapping_loans",
    "suspect_repayments",
    "loan_demand_forecast",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large tables: auto-broadcast is disabled and the skew threshold is 4 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_udf_or_cross_join(as_if_large, awkward_dir, plan_of, name):
    plan = plan_of(JOBS[name](as_if_large, awkward_dir))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


def test_overdue_report_uses_predicate_pushdown_and_column_pruning(
    as_if_large, awkward_dir, plan_of
):
    plan = plan_of(JOBS["overdue_loans"](as_if_large, awkward_dir))
    assert (
        "IsNull(date_returned)" in plan
        and "LessThanOrEqual(due_date,2023-03-06)" in plan
    )
    assert not re.search("password|isbn|Broadcast", plan)


@pytest.mark.parametrize("name", ["matching_titles", "desk_reports"])
def test_search_term_is_converted_to_regex_once_not_per_row(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert "l.ntern" in plan and "regexp_replace" not in plan


def test_skew_join_optimization_applies_when_joining_to_own_aggregate(
    as_if_large, plan_of
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997)
    df = as_if_large.range(60_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )
    joined_df = (
        skew_safe_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert len(joined_df.collect()) == 997
    assert "skew=true" in plan_of(joined_df)


def test_small_batch_is_broadcast_semi_joined_before_large_tables_are_shuffled(
    spark, awkward_dir, plan_of
):
    db = Database.from_folder(spark, awkward_dir)
    plan_tree = plan_of(find_removal_blockers(db, db["member_requests"])).split("\n\n")[
        0
    ]
    assert plan_tree.count("BroadcastHashJoin LeftSemi") == 4
    assert plan_tree.index("Union") < plan_tree.index("BroadcastHashJoin")


def test_loan_history_joins_members_without_reshuffling_loans(
    as_if_large, awkward_dir, plan_of
):
    plan = plan_of(full_loan_history(Database.from_folder(as_if_large, awkward_dir)))
    assert "Exchange" not in plan[: plan.index("Window")]


def test_top_n_limit_is_applied_before_shuffle(as_if_large, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(JOBS["authors_borrowed_next"](as_if_large, awkward_dir)),
    )


def test_table_with_overlay_reads_without_shuffle_and_gets_max_id_without_scan(
    as_if_large, awkward, awkward_dir, root, plan_of, monkeypatch
):
    updating.record_returns(as_if_large, awkward_dir, root)
    snapshot = VersionedStore(as_if_large, root).open()
    assert snapshot.tables["loans"].overlay
    assert "hashpartitioning(loan_id" not in plan_of(
        reporting.loans_by_date(as_if_large, root)
    )
    monkeypatch.delattr(Snapshot, "_scan")
    assert snapshot.highest_id("loans") == max(
        loan["loan_id"] for loan in awkward["loans"]
    )


def test_availability_avoids_join_on_low_cardinality_type_codes(
    as_if_large, awkward_dir, folder, plan_of
):
    assert "Join" not in plan_of(
        JOBS["availability_per_item"](as_if_large, awkward_dir)
    )
    high_cardinality_dir = folder(
        catalog_items=[item(key, item_type_id=key // 2) for key in range(1_000)]
    )
    availability_df = JOBS["availability_per_item"](as_if_large, high_cardinality_dir)
    assert (
        "Join" in plan_of(availability_df)
        and availability_df.where("available_of_type = 2").count() == 1_000
    )


def test_skewed_title_is_distributed_across_partitions(as_if_large, folder):
    data_dir = folder(
        catalog_items=[item(key, item_title="Same") for key in range(3_000)]
    )
    partition_counts = (
        JOBS["duplicate_catalog_items"](as_if_large, data_dir)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts) == 2_999
        and max(row["count"] for row in partition_counts) < 750
    )


def test_batch_search_materializes_pages_instead_of_all_matches(
    as_if_large, folder, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("loanshelf.reports.catalog.materialize", materialize_spy)
    terms = [
        {"term_id": key, "term": term}
        for key, term in enumerate(["", "%", "%%", "title"])
    ]
    data_dir = folder(
        catalog_items=[item(key) for key in range(500)], search_terms=terms
    )
    assert (
        JOBS["search_catalog_batch"](as_if_large, data_dir)
        .where("total_matches = 500")
        .count()
        == 80
    )
    assert [df.count() for df in materialized_dfs] == [2, 80]
