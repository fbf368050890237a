"""Exact deduplication with a salted, skew-safe aggregation that uses only built-in functions.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group's canonical document is chosen
in three stages. Every stage groups by the digest *and* the full content, so a collision can't merge different texts:

1. Each task combines the duplicates in its own partition. This is the map-side half of the first aggregation: all rows
   of a task share one salt, so the task emits at most one row per text.
2. The partial results are merged per digest and salt. A hot key, such as a text that makes up a third of the corpus,
   is spread over ``salts`` tasks.
3. The per-salt results, at most ``salts`` per text, are merged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    spark_partition_id,
    struct,
)

from loanshelf.llm.documents import document_key, select_documents_by_key
from loanshelf.operators.joins import skew_safe_join
from loanshelf.sources.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest: Digest = sha256
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest``.

    Each group keeps the longest original text, with ties broken by the smallest ``doc_id``. Null, empty and blank texts
    form one group. Exactly one row per group is ``kept``, even if the canonical row is itself duplicated.
    """
    normalized = _normalize_contents(docs, digest)
    groups = _aggregate_duplicates(normalized, salts)
    canonical = materialize(groups.drop("content"))
    # The digest alone is a safe join key only after verifying that there are no digest collisions.
    if canonical.groupBy("digest").count().filter("count > 1").isEmpty():
        members = skew_safe_join(normalized.drop("content"), canonical, "digest")
    else:
        members = skew_safe_join(normalized, groups, "digest", "content").drop(
            "content"
        )

    members = materialize(members.withColumn("row_id", monotonically_increasing_id()))
    kept_ids = (
        members.filter("rank = best")
        .groupBy("best")
        .agg(F.min("row_id").alias("row_id"), lit(True).alias("kept"))
    )
    return members.join(kept_ids.drop("best"), "row_id", "left").select(
        col("rank.key.doc_id").alias("doc_id"),
        col("best.key.doc_id").alias("keep_id"),
        "group_size",
        col("kept").isNotNull().alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest: Digest = sha256
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` marks as kept, unchanged."""
    return select_documents_by_key(
        docs,
        _aggregate_duplicates(_normalize_contents(docs, digest), salts).select(
            "best.key"
        ),
    )


def _normalize_contents(docs: DataFrame, digest: Digest) -> DataFrame:
    text = coalesce("text", lit(""))
    content = reduce(lambda acc, char: replace(acc, lit(char)), _WHITE_SPACE, text)
    rank = struct((-length(text)).alias("shortness"), document_key().alias("key"))
    return docs.select(content.alias("content"), rank.alias("rank")).withColumn(
        "digest", digest(col("content"))
    )


def _aggregate_duplicates(normalized: DataFrame, salts: int) -> DataFrame:
    """Return the ``best`` rank and ``group_size`` per ``digest`` and ``content``. Salting doesn't affect the result."""
    salted = normalized.withColumn("salt", spark_partition_id() % salts)
    partial_agg = salted.groupBy("digest", "salt", "content").agg(
        F.min("rank").alias("best"), count("*").alias("n")
    )
    return partial_agg.groupBy("digest", "content").agg(
        F.min("best").alias("best"), F.sum("n").alias("group_size")
    )
