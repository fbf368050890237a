import re

import pytest
from pyspark.sql.functions import length

from loanshelf.llm import jobs
from loanshelf.llm.equivalent_sql import EXACT_DUPLICATES_SQL
from loanshelf.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.brute_force import group_exact_duplicates
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    collect_sorted_rows,
    run_reference_sql,
    table,
)

ROWS = [
    *make_edge_case_rows(),
    (21, "a b"),
    (20, "ab "),
    (19, "ab"),
    (22, "A b"),
    (23, "a b"),
    (None, " ab"),
]


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: length(content) % 2], ids=["sha256", "colliding"]
)
def test_edge_cases_match_brute_force_even_with_hash_collisions(spark, digest):
    expected = [
        (row[0], group[0][0], len(group), index == 0)
        for group in group_exact_duplicates(ROWS)
        for index, row in enumerate(group)
    ]
    result_df = find_exact_duplicates(
        table(spark, ROWS, clashing=True), salts=2, digest=digest
    )
    assert collect_sorted_rows(result_df.drop("digest")) == sort_rows(expected)
    assert (19, 20, 4, False) in expected


def test_removes_duplicates_and_preserves_schema(spark):
    docs_df = table(spark, ROWS, clashing=True)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        group[0] for group in group_exact_duplicates(ROWS)
    )


def test_empty_input(spark):
    assert (
        find_exact_duplicates(table(spark, [])).isEmpty()
        and drop_exact_duplicates(table(spark, [])).isEmpty()
    )


def test_job_matches_reference_sql(spark, sample):
    assert collect_sorted_rows(jobs.exact_copies(spark, sample)) == run_reference_sql(
        EXACT_DUPLICATES_SQL, sample
    )


def test_plan_uses_partial_aggregation_and_no_python_udfs(spark, sample, capsys):
    drop_exact_duplicates(jobs.read_documents(spark, sample)).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Aggregate\(key=\[digest.*content.*partial_min", plan)) == 2
    assert not re.search("Python|Arrow|Pandas", plan)
