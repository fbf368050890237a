"""Read and write a corpus as compressed token ids.

The files are Parquet, so Spark commits them atomically to any store and task retries leave no partial output. Each row
is a *segment*: the token ids of about a megabyte of whole documents, stored as ``range_coder`` blocks along with each
document's id and length. Sorting segments by ``shard`` and ``position`` (the token offset within the shard) gives the
corpus order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from loanshelf.llm.documents import clean_text, document_key
from loanshelf.llm.ragged import to_binary_array, sizes_to_offsets
from loanshelf.llm.range_coder import (
    BLOCK_IDS,
    MAX_LANES,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from loanshelf.llm.tokenizing import TextEncoder
from loanshelf.llm.workers import split_ranges_by_size, ship_package, split_text_batches

_SEGMENT_SCHEMA = "position long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"

# (document ids, token count per document, concatenated token ids)
_Segment = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(docs: DataFrame, encoder: TextEncoder, path: str) -> None:
    """Tokenize all documents and write their token ids to the new directory ``path``, in ascending ``doc_id`` order.

    Null ids sort last, and ties are broken by a hash of the text. Null or empty text is stored as a single EOS token.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_Segment]:
        for batch in split_text_batches(batches):
            ids, offsets = encoder(batch["text"])
            yield batch["doc_id"], np.diff(offsets), ids

    ship_package(docs.sparkSession)
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    keyed_df = docs.select(
        document_key().alias("key"), clean_text().alias("text")
    ).select("key.*", "text")
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    compressed_df = sorted_df.mapInArrow(
        lambda batches: _compress_segments(tokenize_batches(batches)), _SEGMENT_SCHEMA
    )
    compressed_df.withColumn("shard", spark_partition_id()).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the token offset within the corpus), ``n_tokens`` and ``ids`` for each document.

    Only one token count per shard is collected to the driver. A corrupt block fails the job with ``CorruptBlockError``.
    """
    ship_package(spark)
    segments_df = spark.read.schema(f"{_SEGMENT_SCHEMA}, shard int").parquet(path)
    shard_sizes = dict(segments_df.groupBy("shard").agg(F.sum("n_ids")).collect())
    shard_offsets = sizes_to_offsets(
        np.array(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ]
        )
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return segments_df.mapInArrow(
        lambda batches: _decompress_segments(batches, shard_offsets), schema
    )


def _compress_segments(segments: Iterator[_Segment]) -> Iterator[pa.RecordBatch]:
    position = 0
    for batch in _batch_segments(segments):
        segment_blocks = [
            np.split(ids, range(BLOCK_IDS, len(ids), BLOCK_IDS)) for *_, ids in batch
        ]
        encoded_blocks = iter(
            encode_blocks([block for blocks in segment_blocks for block in blocks])
        )
        for (doc_ids, lengths, ids), blocks in zip(batch, segment_blocks):
            yield pa.record_batch(
                {
                    "position": [position],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [lengths],
                    "blocks": [list(islice(encoded_blocks, len(blocks)))],
                }
            )
            position += len(ids)


def _batch_segments(segments: Iterator[_Segment]) -> Iterator[list[_Segment]]:
    batch, num_lanes = [], 0
    for segment in segments:
        num_blocks = -(-len(segment[-1]) // BLOCK_IDS)
        if batch and num_lanes + num_blocks > MAX_LANES:
            yield batch
            batch, num_lanes = [], 0
        batch.append(segment)
        num_lanes += num_blocks
    if batch:
        yield batch


def _decompress_segments(
    batches: Iterable[pa.RecordBatch], shard_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_counts = pc.list_value_length(batch["blocks"]).to_numpy()
        for row_slice in split_ranges_by_size(
            sizes_to_offsets(block_counts), MAX_LANES
        ):
            decoded_blocks = iter(
                decode_blocks(batch["blocks"][row_slice].flatten().to_pylist())
            )
            for row_idx in range(row_slice.start, row_slice.stop):
                ids = np.concatenate(
                    list(islice(decoded_blocks, block_counts[row_idx]))
                )
                offsets = sizes_to_offsets(batch["lengths"][row_idx].values.to_numpy())
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "a segment's blocks don't match the lengths of its documents"
                    )
                segment_start = (
                    shard_offsets[batch["shard"][row_idx].as_py()]
                    + batch["position"][row_idx].as_py()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_ids"][row_idx].values,
                        "start": segment_start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets),
                    }
                )
