"""Column expressions and transformations shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from loanshelf.operators.joins import skew_safe_join

_MAX_BROADCAST_IDS = 2_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def clean_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), clean_text().alias("text"))


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    # Cast to the type the key has when read back from Parquet, so that joining the two needs no extra shuffle.
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    return key.cast("struct<has_no_id: boolean, doc_id: long, text_hash: long>")


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct so that their names can't collide with an operator's internal columns."""
    return struct(*(docs["`" + name.replace("`", "``") + "`"] for name in docs.columns))


def filter_by_doc_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids_df``.

    The texts are shuffled only if there are too many ids to broadcast.
    """
    distinct_ids = ids_df.select("doc_id").dropna().distinct()
    if ids_df.count() <= _MAX_BROADCAST_IDS:
        return docs.join(broadcast(distinct_ids), "doc_id", "left_semi")
    return skew_safe_join(docs, distinct_ids, "doc_id", how="left_semi")


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``key`` (a ``document_key``) in ``keys``."""
    keyed = docs.select(document_key().alias("key"), row_struct(docs).alias("row"))
    # Spark also applies this window limit before the shuffle, so a heavily duplicated row doesn't skew one task.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(_other_columns_hash(docs))
    )
    deduplicated = keyed.withColumn("position", row_number).filter("position = 1")
    return deduplicated.join(keys.select("key"), "key", "left_semi").select("row.*")


def _other_columns_hash(docs: DataFrame) -> Column:
    other_columns = [
        col("row")[name].cast("string") for name in docs.columns if name != "text"
    ]
    return xxhash64(*other_columns)
