import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from loanshelf.llm import jobs
from loanshelf.llm.importance import ImportanceModel, fit, resample
from tests.llm.corpus import make_edge_case_rows, collect_sorted_rows, table


def test_log_weight_equals_log_likelihood_ratio(spark):
    raw_df = table(spark, [(1, "Good " * 100_000), (2, "bad " * 300_000)])
    target_df = table(spark, [(1, "good " * 10**6)])
    docs_df = table(spark, [(1, "good GOOD"), (2, "bad")])
    log_weights = dict(
        collect_sorted_rows(
            docs_df.select("doc_id", fit(raw_df, target_df).log_weight())
        )
    )
    # Document 1 has two unigrams and a bigram, each four times as likely under the target distribution.
    assert (
        log_weights[1] == pytest.approx(3 * np.log(4), rel=0.02) and log_weights[2] < -4
    )


def test_sampling_is_proportional_to_weights_and_deterministic(spark):
    docs_df = table(
        spark, [(doc_id, "word" if doc_id % 2 else "") for doc_id in range(40_000)]
    )
    model = ImportanceModel(np.log([3.0]))
    sampled_ids, repartitioned_ids, reseeded_ids = (
        collect_sorted_rows(resample(df, model, 0.03, seed).where("kept"), "doc_id")
        for df, seed in ((docs_df, 1), (docs_df.repartition(7), 1), (docs_df, 2))
    )
    assert (
        len(sampled_ids) == 1_200 and sampled_ids == repartitioned_ids != reseeded_ids
    )
    assert np.mean([doc_id % 2 for (doc_id,) in sampled_ids]) == pytest.approx(
        0.75, abs=0.04
    )


def test_edge_cases_and_empty_input(spark):
    docs_df = table(spark, make_edge_case_rows(), clashing=True)
    empty_df = table(spark, [])
    actual = sorted(
        collect_sorted_rows(
            resample(docs_df, fit(docs_df, empty_df), share=0.3),
            "rank",
            "kept",
            "log_weight",
        )
    )
    assert actual == [
        (rank, rank <= 4, pytest.approx(0, abs=1e-6))
        for rank in range(1, len(make_edge_case_rows()) + 1)
    ]
    assert resample(empty_df, fit(empty_df, empty_df), share=0.3).isEmpty()


def test_prefers_high_quality_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    docs_df = jobs.read_documents(spark, data_dir)
    labels_df = jobs.read_labels(spark, data_dir)
    model = fit(
        docs_df,
        docs_df.join(
            labels_df.where(~jobs.is_held_out() & (col("quality") == 1)),
            "doc_id",
            "left_semi",
        ),
    )
    held_out_pdf = (
        resample(docs_df, model, share=0.85)
        .join(labels_df.where(jobs.is_held_out()), "doc_id")
        .toPandas()
    )
    retention_rates = held_out_pdf.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.93 and retention_rates[0] <= 0.35


def test_job_sample_fraction_matches_high_quality_label_fraction(spark, sample):
    high_quality_fraction = (
        jobs.read_labels(spark, sample).agg(avg("quality")).first()[0]
    )
    is_sampled = jobs.quality_sample(spark, sample).toPandas().kept
    assert len(is_sampled) == jobs.read_documents(
        spark, sample
    ).count() and is_sampled.sum() == round(high_quality_fraction * len(is_sampled))
