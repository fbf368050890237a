import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from loanshelf.llm import jobs
from loanshelf.llm.count_min import MAX_COUNT, CountMinSketch
from loanshelf.llm.equivalent_sql import REPEATED_PASSAGES_SQL
from loanshelf.llm.substring_dedup import (
    SizingConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.brute_force import remove_duplicate_spans, split_words
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    run_reference_sql,
    table,
)

SIZING_CONFIGS = {
    "usual": SizingConfig(),
    "everything suspected": SizingConfig(
        chunk_bytes=1_000, shard_windows=300, sketch_width_bits=1, sketch_depth=1
    ),
    "overfull shards": SizingConfig(
        chunk_bytes=1_000, shard_windows=4, sketch_width_bits=6
    ),
    "crowded anchors": SizingConfig(
        sketch_width_bits=9, sketch_depth=2, anchor_windows=8
    ),
}


def assert_equals_brute_force(
    spark, rows, window, sizing=SizingConfig(), clashing=False
):
    result_df = find_repeated_passages(table(spark, rows, clashing), window, sizing)
    actual = [
        (*row[:3], split_words(row[3]))
        for row in collect_sorted_rows(
            result_df, "document.doc_id", "n_words", "n_removed", "text"
        )
    ]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(remaining_words),
            remaining_words,
        )
        for (doc_id, text), remaining_words in zip(
            rows, remove_duplicate_spans([text for _, text in rows], window)
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)


def test_sketch_never_underestimates_and_rarely_overestimates():
    hashes = np.append(
        np.random.default_rng(1).integers(0, 30_000, 20_000), [7] * 1_024
    ).astype(np.uint32)
    counts = Counter(hashes.tolist())
    true_counts = np.minimum(
        [counts[hash_value] for hash_value in hashes.tolist()], MAX_COUNT
    )

    def estimate_counts(width_bits):
        sketch = CountMinSketch(width_bits, depth=4)
        for partition in np.array_split(hashes, 7):
            sketch.merge(*np.unique(partition, return_counts=True))
        return sketch.estimate(hashes)

    narrow = estimate_counts(7)
    wide = estimate_counts(17)
    assert (
        (narrow >= true_counts).all()
        and (wide >= true_counts).all()
        and (wide > true_counts).mean() < 0.002
    )


@pytest.mark.parametrize("sizing", SIZING_CONFIGS)
def test_result_is_exact_regardless_of_sketch_accuracy(spark, sizing):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(1)
    passage = generate_text(0, 60).split()

    def sample_excerpt():
        start = rng.randint(0, 50)
        return " ".join(passage[start : start + rng.randint(5, 25)])

    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, rng.randint(0, 40))}\n{sample_excerpt()}\t {generate_text(-doc_id, 9)}",
        )
        for doc_id in range(1, 60)
    ]
    rows += [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 30))))
        for doc_id in range(60, 80)
    ]
    assert_equals_brute_force(
        spark,
        [*rows, (80, "c " * 12), (81, "d " * 13), (82, "e f " * 99)],
        12,
        SIZING_CONFIGS[sizing],
    )


@pytest.mark.parametrize("window", [1, 35])
def test_edge_case_rows_match_brute_force(spark, window):
    assert_equals_brute_force(spark, make_edge_case_rows(), window, clashing=True)


def test_removal_preserves_whitespace_and_columns(spark):
    rows = [
        (1, " Title\n\nx y  z\nend\n"),
        (2, "x y z"),
        (3, "X y z\r\n"),
        (4, None),
        (5, "so x\ty z"),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    docs = table(session, rows, clashing=True).withColumn(
        "seen", expr("map('at', TIMESTAMP '2020-01-01')")
    )
    deduplicated_df = remove_repeated_passages(docs, window=3)
    assert (
        deduplicated_df.dtypes == docs.dtypes
        and deduplicated_df.filter("seen['at'] != TIMESTAMP '2020-01-01'").isEmpty()
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, " Title\n\nend\n"),
        (3, "X y z\r\n"),
        (4, None),
        (5, "so "),
    ]
    spans = dict(
        collect_sorted_rows(
            find_repeated_passages(docs, window=3), "document.doc_id", "removed"
        )
    )
    assert spans[1] == [{"first_word": 1, "n_words": 3}] and spans[3] == []


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs = table(
        spark, [*[(1, generate_text(1, 40))] * 3_000, (2, generate_text(2, 40))]
    )
    result_df = find_repeated_passages(
        docs, sizing=SizingConfig(chunk_bytes=20_000)
    ).withColumn("task", spark_partition_id())
    partition_ids, removed_counts = zip(
        *collect_sorted_rows(result_df, "task", "n_removed")
    )
    assert (
        Counter(removed_counts) == {40: 3_000, 0: 1}
        and max(Counter(partition_ids).values()) < 2_000
    )


def test_empty_input(spark):
    assert find_repeated_passages(table(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample):
    assert collect_sorted_rows(
        jobs.repeated_passages(spark, sample)
    ) == run_reference_sql(REPEATED_PASSAGES_SQL, sample)


def test_texts_are_shuffled_once_and_no_stage_is_recomputed(spark, sample, capsys):
    result_df = find_repeated_passages(
        jobs.read_documents(spark, sample), sizing=SizingConfig(anchor_windows=20)
    )
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert [
        plan.count(operator)
        for operator in ("FileScan", "FlatMapGroupsInArrow", "FlatMapCoGroupsInArrow")
    ] == [1, 2, 2]
