import pytest
from pyspark.sql.functions import col

from loanshelf.llm import documents
from tests.llm.corpus import make_edge_case_rows, sort_rows, collect_sorted_rows, table


@pytest.mark.parametrize(("max_broadcast_ids", "is_broadcast"), [(5, True), (4, False)])
def test_filter_by_doc_ids_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_ids, is_broadcast
):
    monkeypatch.setattr(documents, "_MAX_BROADCAST_IDS", max_broadcast_ids)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    ids_df = table(session, [(doc_id, None) for doc_id in (None, 1, 4, 4, 999)])
    result_df = documents.filter_by_doc_ids(
        table(session, make_edge_case_rows(), clashing=True), ids_df
    )
    assert (
        "BroadcastHashJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        row for row in make_edge_case_rows() if row[0] in (1, 4)
    )


def test_select_documents_by_key_returns_one_row_per_key_and_preserves_schema(spark):
    docs_df = table(spark, make_edge_case_rows(), clashing=True)
    keys_df = docs_df.filter(~col("doc_id").eqNullSafe(7)).select(
        documents.document_key().alias("key")
    )
    result_df = documents.select_documents_by_key(docs_df, keys_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(
        {row for row in make_edge_case_rows() if row[0] != 7}
    )
