"""Streaming ingestion of input feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanshelf.operators.frames import deduplicate_requests
from loanshelf.schema import Table
from loanshelf.sources.database import read_table, table_path
from loanshelf.sources.files import Location

_CYCLE = "cycle"


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table or feed from ``data_dir`` as a stream. New rows arrive as new files in its directory."""
    path = Location(spark, table_path(data_dir, table.name))
    if not path.exists():
        raise FileNotFoundError(str(path))
    if path.names():
        read_table(spark, data_dir, table.name)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(table.struct).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.parquet(table_path(data_dir, f"{{{table.name}}}"))


def start_available_now_query(
    writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a streaming query from its checkpoint. It terminates after processing all available data."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def await_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def ingest_new_requests(
    stream: DataFrame, base_dir: str, cycle_number: int, whole_inbox: bool = False
) -> DataFrame:
    """Append new feed rows to the inbox under ``base_dir`` and return the requests first seen in ``cycle_number``.

    If the job stops before publishing, it retries with the same cycle number and reads these rows again, along with
    any that have arrived since. Deduplication runs here as a batch step because the streaming operator can't combine
    duplicates before the shuffle and would keep every ``seq`` in its state indefinitely.
    """
    path = f"{base_dir}/inbox"
    writer = (
        stream.withColumn(_CYCLE, lit(cycle_number))
        .writeStream.format("parquet")
        .partitionBy(_CYCLE)
    )
    await_query(
        start_available_now_query(writer.option("path", path), f"{base_dir}/checkpoint")
    )

    schema = StructType([*stream.schema, StructField(_CYCLE, IntegerType())])
    inbox = stream.sparkSession.read.schema(schema).parquet(path)
    if whole_inbox:
        return deduplicate_requests(inbox.drop(_CYCLE))
    new_requests = inbox.filter(col(_CYCLE) == cycle_number).drop(_CYCLE)
    # The lower bound on seq lets Parquet predicate pushdown skip nearly all earlier files.
    min_seq = new_requests.agg(F.min("seq")).first()[0]
    previous_requests = inbox.filter(
        (col(_CYCLE) < cycle_number) & (col("seq") >= lit(min_seq))
    )
    return deduplicate_requests(new_requests).join(
        previous_requests.select("seq").distinct(), "seq", "left_anti"
    )
