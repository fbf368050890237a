"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, exact duplicates, near duplicates and repeated passages, in that order, then packs the rest.
Each stage takes ``(spark, docs, sf_dir)``; all but the last preserve the schema of ``docs``. Null texts are treated as
empty, and empty input is supported. ``sf_dir`` is the directory with ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanshelf.cli import main
from loanshelf.llm import exact_dedup, jobs, packing, simhash, substring_dedup
from loanshelf.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Labels are used only for training, not for filtering."""
    model = jobs.train_toxicity_model(docs, jobs.read_labels(spark, sf_dir))
    return docs.filter(model.score() < jobs.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest document, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute text lengths. Documents that lose all their words are dropped."""
    return substring_dedup.remove_repeated_passages(docs, jobs.REPEAT_WINDOW_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence and its token ids."""
    packed = packing.pack(jobs.build_training_pieces(docs), jobs.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate and pack the documents.

    Each intermediate result is materialized as Parquet in the shared directory and read back by the next stage.
    """
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    main(jobs={"run": run})
