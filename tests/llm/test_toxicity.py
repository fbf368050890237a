import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from loanshelf.llm import jobs
from loanshelf.llm.positive_unlabelled import non_negative_risk
from loanshelf.llm.toxicity import compute_text_digests, estimate_toxic_share, train
from tests.llm.corpus import (
    Rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    table,
)

# Made-up insults.
INSULTS = ["zorgle", "plonkish", "grubwit"]


def generate_toxic_text(seed: int) -> str:
    return " ".join(
        f"{generate_text(seed + offset, 30)} {random.Random(seed + offset).choice(INSULTS)},"
        for offset in (0, 999)
    )


def generate_duplicate_heavy_corpus(edited: bool = False) -> tuple[Rows, Rows]:
    """Return clean and toxic rows. A third of all rows are duplicates of one long text containing only one of the insults."""
    clean = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(1_000)]
    toxic = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} {INSULTS[doc_id % 3]}, {INSULTS[doc_id % 3]}",
        )
        for doc_id in range(1_000, 1_200)
    ]
    long_toxic_text = f"{INSULTS[0]}, {INSULTS[0]} {generate_text(5_000, 5_000)}"
    duplicates = [
        (2_000 + i, f"{long_toxic_text} {i if edited else '!' * i}") for i in range(600)
    ]
    return clean, toxic + duplicates


def label_alternate_rows(spark, rows: Rows):
    return spark.createDataFrame(
        [(doc_id, int(doc_id >= 1_000)) for doc_id, _ in rows[::2]],
        "doc_id long, toxic int",
    )


def test_risk_is_corrected_by_the_prior_and_never_negative():
    is_positive = np.array([True, False, False, False, False])
    assert non_negative_risk(np.array([30.0, 30, -30, -30, -30]), is_positive, 0.25)[
        0
    ] == pytest.approx(0, abs=1e-9)
    assert non_negative_risk(np.array([30.0, 30, 30, -30, -30]), is_positive, 0.25)[
        0
    ] == pytest.approx(0.25)
    # Classifying every unlabelled example as negative would give a negative risk. It is clamped, so their gradients are zero.
    risk, gradients = non_negative_risk(
        np.array([5.0, -5, -5, -5, -5]), is_positive, 0.25
    )
    assert risk >= 0 and not gradients[1:].any() and gradients[0] < 0


def test_detects_unlabelled_toxic_documents(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in range(100, 900)
    ]
    docs = table(spark, [*rows, *make_edge_case_rows()], clashing=True)
    confirmed = table(
        spark, [(doc_id, None) for doc_id in [None, 100, *range(100, 400, 5), 5_000]]
    )
    model = train(docs, confirmed, prior=0.2, max_confirmed=50, max_unlabelled=600)
    scores = collect_sorted_rows(docs.select("doc_id", model.score()))
    assert {doc_id for doc_id, score in scores if score >= 0.7} == set(
        range(100, 900, 5)
    )
    assert len(scores) == len(rows) + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )

    toxic_suffix_df = table(
        spark, [(1, f"{generate_text(1, 5_000)} {generate_toxic_text(1).upper()}")]
    )
    assert toxic_suffix_df.select(model.score()).first()[0] >= 0.7


@pytest.mark.parametrize("edited", [False, True])
def test_heavily_duplicated_toxic_text_does_not_mask_other_insults(spark, edited):
    clean, toxic = generate_duplicate_heavy_corpus(edited)
    docs = table(spark, clean + toxic)
    model = jobs.train_toxicity_model(docs, label_alternate_rows(spark, clean + toxic))
    flagged = collect_sorted_rows(
        docs.where(model.score() >= jobs.TOXICITY_THRESHOLD), "doc_id"
    )
    assert flagged == [(doc_id,) for doc_id, _ in toxic]


def test_duplicates_count_once_in_the_prior(spark):
    clean = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(8)]
    duplicates = [
        (
            1_000 + i,
            (
                generate_toxic_text(1).upper() + " ." * i
                if i % 4
                else generate_toxic_text(1)
            ),
        )
        for i in range(10)
    ]
    digests = compute_text_digests(table(spark, clean + duplicates))
    labels = label_alternate_rows(spark, clean + duplicates)
    assert estimate_toxic_share(digests, labels, col("toxic") == 1) == pytest.approx(
        1 / 5
    )


def test_all_informative_features_are_selected(spark):
    # Each toxic text contains one of 4,500 numeric codes that stand in for insults.
    toxic = [
        (doc_id, f"{doc_id % 4_500:04d} {generate_text(doc_id, 8)}")
        for doc_id in range(18_000)
    ]
    clean = [(doc_id, generate_text(doc_id, 9)) for doc_id in range(18_000, 120_000)]
    docs = table(spark, toxic + clean)
    model = train(
        docs,
        table(spark, toxic),
        prior=0.15,
        max_confirmed=18_000,
        max_unlabelled=120_000,
    )
    assert len(model.features) >= 2 * 4_500


def test_score_falls_back_to_the_prior_without_training_examples(spark):
    docs = table(spark, make_edge_case_rows())
    empty_df = table(spark, [])
    for model in (train(docs, empty_df, prior=0.1), train(empty_df, docs, prior=0.1)):
        assert collect_sorted_rows(docs.select(model.score())) == [
            (pytest.approx(0.1),)
        ] * len(make_edge_case_rows())
        assert empty_df.select(model.score()).isEmpty()


def test_held_out_precision_and_recall(spark, test_data):
    input_dir = str(test_data / "sf0.1")
    scored = (
        jobs.toxicity_scores(spark, input_dir)
        .join(jobs.read_labels(spark, input_dir), "doc_id")
        .toPandas()
    )
    assert (
        scored.held_out
        == [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id]
    ).all()
    held_out = scored[scored.held_out]
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.88


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    docs = jobs.read_documents(spark, sample)
    labels = jobs.read_labels(spark, sample)
    flipped_labels = labels.withColumn(
        "toxic", when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    model = jobs.train_toxicity_model(docs, labels)
    flipped_model = jobs.train_toxicity_model(docs.repartition(5), flipped_labels)
    assert np.array_equal(model.features, flipped_model.features) and np.array_equal(
        model.weights, flipped_model.weights
    )
