"""Incrementally maintained aggregates: loans per day and desk requests per hour."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, make_dt_interval

from loanshelf.operators.compare import have_same_rows
from loanshelf.operators.frames import (
    empty_dataframe,
    get_shuffle_partitions,
    union_all,
)
from loanshelf.reports.loans import count_by_date
from loanshelf.schema import CHECKOUT_REQUESTS, LOANS, PAYMENT_REQUESTS, RETURN_REQUESTS
from loanshelf.sources.files import Location
from loanshelf.sources.store import TableChange, Snapshot, VersionedStore
from loanshelf.streaming.inbox import (
    await_query,
    read_stream,
    start_available_now_query,
)
from loanshelf.streaming.service import (
    CycleContext,
    StreamRole,
    StreamJob,
    stream_folder,
)

LOANS_BY_DATE = "loans_by_date"
DESK_TRAFFIC = "desk_traffic"

_MAX_STATE_PARTITIONS = 16
_DESK_FEEDS = {
    "checkout": CHECKOUT_REQUESTS,
    "return": RETURN_REQUESTS,
    "payment": PAYMENT_REQUESTS,
}


def _session_with_few_partitions(spark: SparkSession) -> SparkSession:
    """Create a session with a capped number of shuffle partitions.

    A streaming query keeps one state store per shuffle partition it starts with, which would otherwise be far too many
    for one row per date.
    """
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions",
        min(get_shuffle_partitions(spark), _MAX_STATE_PARTITIONS),
    )
    return session


def catch_up_loans_by_date(
    store: VersionedStore, data_dir: str, files_per_batch: int | None = None
) -> Snapshot:
    """Count the loans that have arrived since the last run, and publish the counts per checkout date.

    No inbox is needed because a streaming aggregation counts loans directly from the source. Its state, one row per
    date, is read back from the checkpoint and published as the table.
    """
    checkpoint = f"{stream_folder(store, LOANS_BY_DATE)}/checkpoint"
    counts_stream = count_by_date(
        read_stream(
            _session_with_few_partitions(store.spark), data_dir, LOANS, files_per_batch
        )
    )
    await_query(
        start_available_now_query(
            counts_stream.writeStream.outputMode("update").format("noop"), checkpoint
        )
    )

    if Location(store.spark, f"{checkpoint}/commits").names():
        state = store.spark.read.format("statestore").load(checkpoint)
        counts = state.select("key.*", "value.*").toDF(*counts_stream.columns)
    else:
        counts = empty_dataframe(store.spark, dict(counts_stream.dtypes))
    current = store.open()
    if LOANS_BY_DATE in current and have_same_rows(counts, current[LOANS_BY_DATE]):
        return current
    return store.publish(current.stage({LOANS_BY_DATE: TableChange(replace=counts)}))


def _process_desk_traffic(cycle: CycleContext) -> Snapshot:
    # Build the hour from its date and hour parts, because date_trunc would convert through the session time zone.
    midnight = col("requested_at").cast("date").cast("timestamp_ntz")
    hour_start = midnight + make_dt_interval(hours=hour("requested_at"))
    count_columns = hour_start.alias("hour_start"), lit(1).alias("requests")
    new_counts = union_all(
        cycle.arrivals[feed.name].select(lit(label).alias("feed"), *count_columns)
        for label, feed in _DESK_FEEDS.items()
    )
    all_counts = union_all(
        [new_counts, cycle.current.table_or_empty(DESK_TRAFFIC, like=new_counts)]
    )
    hourly_counts = all_counts.groupBy("feed", "hour_start").agg(
        F.sum("requests").alias("requests")
    )
    return cycle.current.stage({DESK_TRAFFIC: TableChange(replace=hourly_counts)})


DESK_TRAFFIC_STREAM = StreamJob(
    DESK_TRAFFIC,
    tuple(_DESK_FEEDS.values()),
    _process_desk_traffic,
    (DESK_TRAFFIC,),
    StreamRole.NEEDS_NO_TABLES,
)
