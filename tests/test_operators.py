import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    last,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loanshelf.operators.graphs import connected_components, page_rank
from loanshelf.operators.joins import (
    skew_safe_join,
    skew_safe_semi_join,
    skew_safe_anti_join,
)
from loanshelf.operators.numbering import with_row_number
from loanshelf.operators.ordered import (
    OrderedGroups,
    running_count,
    running_min,
    running_sum,
)
from tests.rows import to_multiset, collect_column, collect_dicts, tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are "hot" and a sixth are null. ``day`` has ties and nulls."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 6 != 1, (col("id") % 401).cast("string")
    )
    return spark.range(6_000, numPartitions=5).select(
        key.alias("key"),
        nullif(xxhash64("id") % 4, lit(0)).alias("day"),
        "id",
        nullif(F.hash("id") % 9, lit(0)).alias("amount"),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    df = spark.range(5_000).select(xxhash64("id").alias("seq")).repartition(partitions)
    numbered_rows = tuples(
        with_row_number(
            df, "number", order=["seq"], after=2**40, where=col("seq") % 3 != 0
        )
    )
    assert [number for seq, number in numbered_rows if seq % 3 == 0] == [None] * sum(
        seq % 3 == 0 for seq, _ in numbered_rows
    )
    row_numbers = [number for seq, number in numbered_rows if seq % 3 != 0]
    assert len(numbered_rows) == 5_000 and row_numbers == list(
        range(2**40 + 1, 2**40 + 1 + len(row_numbers))
    )


def test_row_numbering_skips_ranges_without_matching_rows(spark):
    df = spark.range(5_000).select("id", xxhash64("id").alias("padding"))
    numbered_df = with_row_number(
        df, "number", order=[desc("id")], where=col("id").isin(0, 4_999)
    )
    assert tuples(numbered_df.dropna(), "id", "number") == [(0, 2), (4_999, 1)]
    assert with_row_number(df.limit(0), "number", order=["id"]).isEmpty()


@pytest.mark.parametrize("direction", ["before", "after"])
def test_running_aggregates_match_native_window_functions(skewed, direction):
    groups = OrderedGroups(skewed, keys=["key"], order=["day", "id"])
    actual = getattr(groups, direction)(
        groups.rows.filter("id % 5 > 0"),
        rows=running_count(),
        total=running_sum("amount"),
        lowest=running_min("amount"),
        latest=groups.latest("amount"),
    )
    frame_bounds = (
        (Window.unboundedPreceding, -1)
        if direction == "before"
        else (1, Window.unboundedFollowing)
    )
    window = Window.partitionBy("key").orderBy("day", "id").rowsBetween(*frame_bounds)
    expected = skewed.filter("id % 5 > 0").select(
        "id",
        count("*").over(window).alias("rows"),
        zeroifnull(F.sum("amount").over(window)).alias("total"),
        F.min("amount").over(window).alias("lowest"),
        last(struct("day", "id", "amount")).over(window).alias("latest"),
    )
    assert (
        actual.select(expected.columns).orderBy("id").collect()
        == expected.orderBy("id").collect()
    )


def test_only_skewed_groups_are_split_into_balanced_slices(skewed):
    slice_counts = collect_dicts(
        OrderedGroups(skewed, keys=["key"], order=["day", "id"])
        .rows.groupBy("key", "_slice")
        .count()
    )
    assert max(row["count"] for row in slice_counts) < 6_000 / 8 / 2
    assert {row["key"] for row in slice_counts if row["_slice"] > 0} == {"hot", None}


def test_skew_safe_joins_are_null_safe(spark):
    left = spark.sql("SELECT * FROM VALUES (1, 'a'), (2, NULL), (3, 'b') AS t(id, key)")
    right = spark.sql("SELECT * FROM VALUES ('a', 10), (NULL, 20) AS t(key, value)")
    assert collect_column(skew_safe_join(left, right, "key"), "value") == [10, 20, None]
    assert collect_column(skew_safe_semi_join(left, right, "key"), "id") == [1, 2]
    assert collect_column(skew_safe_anti_join(left, right, "key"), "id") == [3]


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 50)),
        (-1, 2),
        (2, 3),
        (3, -1),
        (3, 2),
        (7, 7),
    ]
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys(range(10, 51), 10),
        **dict.fromkeys([-1, 2, 3], -1),
    }
    actual = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert to_multiset(actual) == to_multiset(
        {"node": node, "component": component_id}
        for node, component_id in expected.items()
    )


def test_page_rank_matches_for_broadcast_and_shuffle_joins(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    nodes = session.range(30).toDF("node")
    edges = session.range(80).selectExpr(
        "id % 23 AS source", "id * id % 30 AS target", "id % 4 + 1 AS weight"
    )
    broadcast_scores, shuffle_scores = (
        dict(page_rank(nodes, edges, 3, max_broadcast_nodes=threshold).collect())
        for threshold in (30, 29)
    )
    assert shuffle_scores == pytest.approx(broadcast_scores) and sum(
        shuffle_scores.values()
    ) == pytest.approx(1)
