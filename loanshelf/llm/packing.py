"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

``split_into_pieces`` tokenises, ``pack`` assigns each piece to a slot, and ``assemble_sequences`` concatenates the
token ids. A single plan is computed from the length histogram of the whole corpus (``packing_plan``), so no space is
wasted at partition boundaries. Pieces of equal length are interchangeable: the n-th piece of a given length is
assigned to the plan's n-th slot of that length.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loanshelf.llm.documents import select_id_and_text, row_struct
from loanshelf.llm.packing_plan import Pattern, plan_packing
from loanshelf.llm.ragged import to_binary_array, sizes_to_offsets, parent_indices
from loanshelf.llm.tokenizing import TextEncoder
from loanshelf.llm.workers import map_text_batches, ship_package
from loanshelf.operators.frames import get_shuffle_partitions
from loanshelf.sources.scratch import materialize

_BUCKETS_PER_PARTITION = 16


def split_into_pieces(
    docs_df: DataFrame, encoder: TextEncoder, capacity: int = 2048
) -> DataFrame:
    """Tokenise documents into pieces with columns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    A document longer than ``capacity`` is split into pieces of ``capacity`` tokens, with the remainder in the first
    piece. A null or empty text yields one piece containing only the end token. Input rows are not deduplicated.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, token_offsets = encoder(batch["text"])
        token_counts = np.diff(token_offsets)
        piece_offsets = sizes_to_offsets(-(-token_counts // capacity))
        text_idx = parent_indices(piece_offsets)
        piece_idx = np.arange(len(text_idx)) - piece_offsets[text_idx]
        end = (token_counts[text_idx] - 1) % capacity + 1 + piece_idx * capacity
        start = np.maximum(end - capacity, 0)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(token_ids, sizes_to_offsets(end - start)),
            }
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(select_id_and_text(docs_df), split_batch, schema)


def pack(
    pieces_df: DataFrame,
    capacity: int = 2048,
    groups: int = 400,
    small_share: float = 0.32,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence. Only a ``length`` column is required.

    Sequence ids are consecutive from 0, and each sequence is filled contiguously from offset 0. Existing
    ``sequence_id`` and ``offset`` columns are replaced.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    # Materialise the generated row ids so they stay stable across task retries.
    row_id = monotonically_increasing_id().alias("id")
    rows_df = materialize(
        pieces_df.select("length", row_id, row_struct(pieces_df).alias("row"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slot_index = _SlotIndex.of(plan_packing(histogram, capacity, groups, small_share))
    ship_package(pieces_df.sparkSession)
    locate_udf = arrow_udf(
        lambda ranks: slot_index.locate(ranks), "sequence_id long, offset long"
    )
    return (
        _rank_by_length(rows_df, histogram, capacity)
        .withColumn("place", locate_udf("rank"))
        .select("row.*", "place.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``.

    Each row also has the ``doc_ids`` and ``offsets`` needed to build attention masks.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _rank_by_length(
    rows_df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each row a unique, 0-based global ``rank`` ordered by length.

    To avoid skew, frequent lengths are salted into roughly equal buckets (``lot``) that are ranked in separate tasks.
    """

    def lookup_by_length(values: np.ndarray) -> Column:
        return lit(values)[col("length").cast("int")]

    counts = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    bucket_size = (
        counts.sum()
        // (_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows_df.sparkSession))
        + 1
    )
    salted_df = rows_df.withColumn(
        "lot", pmod(xxhash64("id"), lookup_by_length(counts // bucket_size + 1))
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    buckets_df = (
        salted_df.groupBy("length", "lot")
        .count()
        .withColumn("first", lookup_by_length(sizes_to_offsets(counts)) + bucket_offset)
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lot").orderBy("id")) - 1
    )
    return salted_df.join(buckets_df, ["length", "lot"]).select(
        "row", (col("first") + rank_in_bucket).alias("rank")
    )


class _SlotIndex(NamedTuple):
    """Lookup table from a piece's rank to its sequence id and offset.

    Holds the runs of all patterns, sorted by length. Each run covers consecutive ranks starting at ``first_rank``.
    """

    first_rank: np.ndarray
    length: np.ndarray
    copies: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray

    @classmethod
    def of(cls, patterns: list[Pattern]) -> _SlotIndex:
        runs, sequence_id = [], 0
        for pattern in patterns:
            offset = 0
            for length, copies in pattern.runs:
                runs.append(
                    (length, copies, sequence_id, offset, pattern.count * copies)
                )
                offset += length * copies
            sequence_id += pattern.count
        *columns, piece_counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(sizes_to_offsets(piece_counts)[:-1], *columns)

    def locate(self, ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        run_idx = np.searchsorted(self.first_rank, ranks, "right") - 1
        sequence_idx, copy_idx = np.divmod(
            ranks - self.first_rank[run_idx], self.copies[run_idx]
        )
        columns = [
            self.first_sequence[run_idx] + sequence_idx,
            self.first_offset[run_idx] + copy_idx * self.length[run_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])
