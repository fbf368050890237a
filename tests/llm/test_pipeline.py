import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from loanshelf.llm import jobs
from loanshelf.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
)
from tests.llm.test_packing import validate_and_count_sequences, expected_pieces
from tests.llm.test_toxicity import (
    generate_duplicate_heavy_corpus,
    label_alternate_rows,
    generate_toxic_text,
)

SHARED_PASSAGE = generate_text(77, 55)
ROWS_BY_CATEGORY = {
    "clean": [(doc_id, generate_text(doc_id, 90) + "\n") for doc_id in range(100, 300)],
    "toxic": [(doc_id, generate_toxic_text(doc_id)) for doc_id in range(300, 350)],
    "exact copies": [
        (400, generate_text(100, 90)),
        (401, generate_text(101, 90).replace(" ", "")),
    ],
    "near copies": [
        (410, generate_text(410, 3_000)),
        (411, generate_text(410, 3_000) + " more"),
    ],
    "shared passage": [
        (doc_id, f"{generate_text(doc_id, 200)} {SHARED_PASSAGE}")
        for doc_id in (420, 421)
    ],
}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs_df = table(
        spark,
        [
            *make_edge_case_rows(),
            *(row for rows in ROWS_BY_CATEGORY.values() for row in rows),
        ],
        clashing=True,
    )
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(100, 350, 2)] + [
        (None, 1),
        (101, None),
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return data_dir


def test_each_stage_affects_only_expected_documents(spark, planted):
    docs_df, affected_ids_per_stage = jobs.read_documents(spark, planted), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, planted))
        assert output_df.dtypes == docs_df.dtypes
        affected_ids_per_stage.append(
            sorted(
                (
                    doc_id
                    for (doc_id,) in collect_sorted_rows(
                        docs_df.exceptAll(output_df), "doc_id"
                    )
                ),
                key=brute_force.nulls_last,
            )
        )
        docs_df = output_df
    assert affected_ids_per_stage == [
        list(range(300, 350)),
        [1, 2, 4, 400, 401, None],
        [411],
        [420, 421],
    ]
    assert collect_sorted_rows(docs_df.filter("doc_id = 420"), "text", "n_chars") == [
        (generate_text(420, 200) + " ", len(generate_text(420, 200)) + 1)
    ]

    packed_df = corpus_pipeline.run(spark, planted)
    expected = expected_pieces(collect_sorted_rows(docs_df, "doc_id", "text"), 2048)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)
    assert validate_and_count_sequences(packed_df, 2048)


def test_drops_toxic_documents_when_one_is_heavily_duplicated(spark, tmp_path):
    clean_rows, toxic_rows = generate_duplicate_heavy_corpus()
    label_alternate_rows(spark, clean_rows + toxic_rows).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    filtered_df = corpus_pipeline.drop_toxic(
        spark, table(spark, clean_rows + toxic_rows), str(tmp_path)
    )
    assert collect_sorted_rows(filtered_df) == sort_rows(clean_rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, planted, name):
    empty_df = materialize(jobs.read_documents(spark, planted).limit(0))
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, planted).isEmpty()
