"""Exact substring deduplication with a count-min sketch prefilter.

A *window* is a fixed number of consecutive words in one document. A word is removed if any window covering it also
occurs elsewhere. Grouping all windows by their words would shuffle the corpus once per word in a window. Instead, the
documents are partitioned once into chunks of a few megabytes, which are then read in three passes:

1. Each chunk builds a sketch of its window counts, at four bytes per window. The sketch grows with the corpus, so it is
   merged in shards and never broadcast. Each shard reports to each chunk which of its windows are estimated to repeat.
2. Only these *candidates* are grouped by their actual words, which identifies the false positives that occur only once.
3. All remaining candidates are removed. A count-min sketch never underestimates, so no duplicate is missed.

Confirmed duplicates are not joined back, so even a passage found in a third of all documents causes no join skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanshelf.llm.count_min import CountMinSketch
from loanshelf.llm.documents import row_struct
from loanshelf.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    flag_run_starts,
)
from loanshelf.llm.words import TokenizedTexts, hash_ngrams
from loanshelf.llm.workers import ship_package
from loanshelf.operators.frames import get_shuffle_partitions, union_all
from loanshelf.sources.scratch import materialize

_BYTES_PER_WORD, _BYTES_PER_ROW = 6, 64
_MAX_SKEWED_ANCHORS = 100_000
# The ``place`` column packs a word's index within its chunk into this many low bits, with the chunk id above them.
_WORD_BITS = 32
_HALF_WIDTH_BITS = np.uint64(32)

_SKETCH_SCHEMA = "shard long, chunk long, addresses binary, repeated binary"
_ESTIMATE_SCHEMA = "chunk long, shard long, suspected binary"
_RUN_SCHEMA = "anchor long, words string, n_windows long, place long"
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<first_word: long, n_words: long>>, text string"


@dataclass(frozen=True)
class SizingConfig:
    """Per-task size limits. They affect speed and memory usage, never the result.

    The default sketch has a false positive rate of about one window in a thousand. With more memory per task, larger
    chunks and shards produce fewer, larger shuffle rows.
    """

    chunk_bytes: int = 3 << 20
    shard_windows: int = 1 << 20
    sketch_width_bits: int = 23
    sketch_depth: int = 4
    anchor_windows: int = 2_000


def find_repeated_passages(
    docs: DataFrame, window: int = 35, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Return ``n_words``, ``n_removed``, the ``removed`` word spans and the remaining ``text`` for each document.

    The document's other columns are in the ``document`` struct. Words are split on ASCII whitespace and compared
    exactly; removing a word also removes its trailing whitespace. Every occurrence is removed, including the first, so
    a duplicate row loses all its words. Text with fewer words than a window is unchanged, and null text stays null.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    ship_package(spark)
    chunked_df, total_bytes = _partition_into_chunks(docs, sizing.chunk_bytes)
    num_shards = max(
        total_bytes // _BYTES_PER_WORD // sizing.shard_windows,
        4 * get_shuffle_partitions(spark),
    )
    passes = _DedupPasses(window, num_shards, sizing)
    chunks = chunked_df.groupBy("chunk")

    def cogroup_with_chunks(
        other_df: DataFrame, func: Callable, schema: StructType
    ) -> DataFrame:
        # Timestamps arrive in the session time zone and must be returned in UTC.
        cogrouped = chunks.cogroup(other_df.groupBy("chunk"))
        arrow_schema = to_arrow_schema(schema)
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right).cast(arrow_schema), schema
        )

    def estimate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return passes.estimate(batches)

    sketches_df = chunks.applyInArrow(
        lambda table: passes.sketch(table), _SKETCH_SCHEMA
    )
    estimates_df = (
        sketches_df.groupBy("shard")
        .applyInArrow(estimate_shard, _ESTIMATE_SCHEMA)
        .repartition("chunk")
    )
    runs_df = cogroup_with_chunks(
        estimates_df, passes.suspect_runs, StructType.fromDDL(_RUN_SCHEMA)
    )
    unique_df = _find_unique_windows(runs_df, window, sizing)
    schema = StructType(
        [chunked_df.schema["document"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return cogroup_with_chunks(
        estimates_df.unionByName(unique_df, allowMissingColumns=True),
        passes.remove,
        schema,
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Remove repeated passages from ``text`` and drop documents that lose all their words.

    If an ``n_chars`` column is present, it is recomputed for the modified rows.
    """
    new_length = when(col("n_removed") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    updated_cols = {"text": col("text"), "n_chars": new_length}
    deduped_df = find_repeated_passages(docs, window, sizing).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped_df.select(
        [updated_cols.get(name, col("document")[name]) for name in docs.columns]
    ).toDF(*docs.columns)


def _partition_into_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Return each document's ``chunk``, ``text`` and other columns, along with the estimated total size in bytes.

    Chunks are assigned by a hash of id and text, so task retries are deterministic. If a row has enough duplicates to
    overflow a chunk, the rows are first materialized with a unique per-row key to spread them out.
    """
    row_hash = xxhash64("doc_id", "text").alias("lot")
    hashed_df = docs.select(
        row_hash, "text", row_struct(docs.drop("text")).alias("document")
    )
    size = F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW).alias("size")
    sizes_df = hashed_df.groupBy("lot").agg(size, count("*").alias("copies"))
    total_bytes, max_duplicate_bytes = sizes_df.agg(
        zeroifnull(F.sum("size")), expr("max(IF(copies > 1, size, 0))")
    ).collect()[0]
    if total_bytes and max_duplicate_bytes > chunk_bytes:
        hashed_df = materialize(
            hashed_df.withColumn("lot", xxhash64(monotonically_increasing_id()))
        )
    num_chunks = max(
        total_bytes // chunk_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    return (
        hashed_df.select(
            pmod("lot", lit(num_chunks)).alias("chunk"), "text", "document"
        ),
        total_bytes,
    )


def _find_unique_windows(
    runs_df: DataFrame, window: int, sizing: SizingConfig
) -> DataFrame:
    """Return the ``chunk`` and first word index (``single``) of each candidate window that occurs only once.

    Candidates are shuffled as *runs* of overlapping windows, so each word is sent about three times instead of once per
    window. All windows in a run share an *anchor* (a minimizer hash), which depends only on a window's words, so
    identical windows have the same shuffle key. Only runs with a skewed anchor are exploded before the shuffle and
    aggregated per window.
    """
    position_if_unique = when(count("*") == 1, F.min("place")).alias("place")
    # With no nullable keys to filter on, all three uses of the distinct runs share one plan, which Spark executes once.
    distinct_df = (
        runs_df.fillna({"anchor": 0, "n_windows": 0})
        .groupBy("anchor", "words", "n_windows")
        .agg(position_if_unique)
    )
    skewed_anchors_df = (
        distinct_df.groupBy("anchor")
        .agg(F.sum("n_windows").alias("crowd"), count("place").alias("single_runs"))
        .where(col("crowd") > sizing.anchor_windows)
        .orderBy(desc("crowd"), desc("single_runs"), "anchor")
        .limit(_MAX_SKEWED_ANCHORS)
    )
    flagged_df = distinct_df.join(broadcast(skewed_anchors_df), "anchor", "left")
    unique_run_count = count("place").over(Window.partitionBy("anchor"))
    unskewed_with_unique_df = (
        flagged_df.where("crowd IS NULL")
        .withColumn("singles", unique_run_count)
        .where("singles > 0")
    )
    windows_df = union_all(
        _explode_windows(subset_df, window)
        .groupBy("anchor", "words")
        .agg(position_if_unique)
        for subset_df in (
            unskewed_with_unique_df,
            flagged_df.where("crowd IS NOT NULL"),
        )
    )
    return windows_df.where(col("place").isNotNull()).select(
        shiftright("place", _WORD_BITS).alias("chunk"),
        col("place").bitwiseAND(2**_WORD_BITS - 1).alias("single"),
    )


def _explode_windows(runs_df: DataFrame, window: int) -> DataFrame:
    words_expr = f"substring_index(substring_index(words, ' ', int(skipped) + {window}), ' ', -{window})"
    windows_df = runs_df.withColumn(
        "skipped", explode(sequence(lit(0), col("n_windows") - 1))
    )
    return windows_df.selectExpr(
        "anchor", f"{words_expr} AS words", "place + skipped AS place"
    )


class _Chunk:
    """The windows of one chunk, indexed identically in every pass regardless of input row order."""

    def __init__(self, rows: pa.Table, window: int, num_shards: int):
        self.rows = rows.sort_by("text").combine_chunks()
        self.number, self.words = rows["chunk"][0].as_py(), TokenizedTexts(
            self.rows["text"]
        )
        self.word_hashes, self._first_words = (
            self.words.hashes(),
            self.words.gram_starts(window),
        )
        hashes = hash_ngrams(self.word_hashes, window)[self._first_words]
        entries = (hashes >> _HALF_WIDTH_BITS) % np.uint64(
            num_shards
        ) << _HALF_WIDTH_BITS | hashes.astype(np.uint32)
        entries, self._entry_of_window, self.counts = np.unique(
            entries, return_inverse=True, return_counts=True
        )
        self.addresses = entries.astype("<u4")
        starts = np.flatnonzero(flag_run_starts(entries >> _HALF_WIDTH_BITS))
        self.shards = (entries[starts] >> _HALF_WIDTH_BITS).astype(np.int64)
        self.shard_bounds = np.append(starts, len(entries))

    def suspects(self, estimates: pa.Table) -> np.ndarray:
        """Return the first word index of every candidate duplicate window, in ascending order."""
        shard_idx = np.searchsorted(self.shards, estimates["shard"].to_numpy())
        sizes = np.diff(self.shard_bounds)[shard_idx]
        is_candidate = np.zeros(len(self.addresses), bool)
        is_candidate[concat_ranges(self.shard_bounds[shard_idx], sizes)] = (
            _unpack_flags(estimates["suspected"], sizes)
        )
        return self._first_words[is_candidate[self._entry_of_window]]


@dataclass(frozen=True)
class _DedupPasses:
    window: int
    shards: int
    sizing: SizingConfig

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build a chunk's sparse sketch for each shard. Counts are capped at two, which is enough to detect duplicates."""
        chunk = _Chunk(rows, self.window, self.shards)
        return pa.table(
            {
                "shard": chunk.shards,
                "chunk": np.full(len(chunk.shards), chunk.number),
                "addresses": to_binary_array(chunk.addresses, chunk.shard_bounds),
                "repeated": _pack_flags(chunk.counts > 1, np.diff(chunk.shard_bounds)),
            }
        )

    def estimate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge one shard's sketches and emit candidate flags for each chunk that has candidates.

        Estimates never decrease, so once a shard exceeds its capacity, a chunk whose windows are all candidates is
        emitted immediately. This keeps a window that occurs in every chunk from accumulating in memory.
        """
        merged_sketch = CountMinSketch(
            self.sizing.sketch_width_bits, self.sizing.sketch_depth
        )
        pending = []
        remaining_capacity = 2 * self.sizing.shard_windows

        def flag_candidates(
            sketches: pa.RecordBatch,
        ) -> tuple[pa.RecordBatch, np.ndarray]:
            addresses, offsets = _unpack_addresses(sketches)
            is_candidate = merged_sketch.estimate(addresses) > 1
            sizes = np.diff(offsets)
            flagged = sketches.select(["chunk", "shard"]).append_column(
                "suspected", _pack_flags(is_candidate, sizes)
            )
            return flagged, np.add.reduceat(is_candidate, offsets[:-1]) / sizes

        for sketches in batches:
            addresses, offsets = _unpack_addresses(sketches)
            merged_sketch.merge(
                addresses, 1 + _unpack_flags(sketches["repeated"], np.diff(offsets))
            )
            remaining_capacity -= len(addresses)
            if remaining_capacity < 0:
                flagged, candidate_ratio = flag_candidates(sketches)
                yield flagged.filter(candidate_ratio == 1)
                sketches = sketches.filter(candidate_ratio < 1)
            pending.append(sketches)
        for flagged, candidate_ratio in map(flag_candidates, pending):
            yield flagged.filter(candidate_ratio > 0)

    def suspect_runs(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, self.window, self.shards)
        candidates = chunk.suspects(estimates)
        # A window's anchor is the minimum hash of its shorter n-grams, which adjacent windows tend to share.
        ngram_size = max(self.window // 5, 1)
        ngram_hashes = hash_ngrams(chunk.word_hashes, ngram_size)
        anchors = ngram_hashes[candidates]
        for offset in range(1, self.window - ngram_size + 1):
            np.minimum(anchors, ngram_hashes[candidates + offset], out=anchors)

        index = np.arange(len(candidates))
        index_in_run = index - np.maximum.accumulate(
            index * flag_run_starts(anchors, candidates - index)
        )
        starts = np.flatnonzero(index_in_run % self.window == 0)
        first_words = candidates[starts]
        sizes = np.diff(starts, append=len(candidates))
        joined_words, word_offsets = chunk.words.spaced()
        spans = zip(
            word_offsets[first_words].tolist(),
            word_offsets[first_words + sizes + self.window - 1].tolist(),
        )
        words = pa.array(
            [joined_words[start : end - 1] for start, end in spans], pa.binary()
        ).view(pa.string())
        positions = chunk.number << _WORD_BITS | first_words
        return pa.table(
            {
                "anchor": anchors[starts].view(np.int64),
                "words": words,
                "n_windows": sizes,
                "place": positions,
            }
        )

    def remove(self, rows: pa.Table, window_flags: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, self.window, self.shards)
        words = chunk.words
        candidates = chunk.suspects(
            window_flags.filter(window_flags["shard"].is_valid())
        )
        duplicates = candidates[
            ~np.isin(candidates, window_flags["single"].drop_null().to_numpy())
        ]

        # Merge overlapping or adjacent windows in the same text into one span.
        text_idx = np.searchsorted(words.bounds, duplicates, "right") - 1
        is_span_start = flag_run_starts(text_idx) | (
            np.diff(duplicates, prepend=0) > self.window
        )
        text_idx = text_idx[is_span_start]
        starts = duplicates[is_span_start]
        stops = duplicates[np.roll(is_span_start, -1)] + self.window
        span_offsets = np.searchsorted(text_idx, np.arange(len(rows) + 1))
        spans = pa.StructArray.from_arrays(
            [starts - words.bounds[text_idx], stops - starts], ["first_word", "n_words"]
        )
        return pa.table(
            {
                "document": chunk.rows["document"],
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_offsets(stops - starts)[span_offsets]),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "text": _remove_spans(chunk, starts, stops, span_offsets),
            }
        )


def _remove_spans(
    chunk: _Chunk, starts: np.ndarray, stops: np.ndarray, span_offsets: np.ndarray
) -> pa.Array:
    words = chunk.words
    texts = chunk.rows["text"].cast(pa.binary()).to_pylist()
    byte_starts = words.starts[starts].tolist()
    byte_stops = np.append(words.starts, len(words.data))[stops].tolist()
    for text_idx in np.flatnonzero(np.diff(span_offsets)):
        span_slice = slice(span_offsets[text_idx], span_offsets[text_idx + 1])
        retained_ranges = zip(
            [words.text_starts[text_idx], *byte_stops[span_slice]],
            [*byte_starts[span_slice], words.text_starts[text_idx + 1] - 1],
        )
        texts[text_idx] = b"".join(
            words.data[start:end] for start, end in retained_ranges
        )
    return pa.array(texts, pa.binary()).view(pa.string())


def _unpack_addresses(sketches: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(sketches["addresses"])
    return data.view("<u4"), byte_offsets // 4


def _pack_flags(flags: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack flattened boolean lists into one binary bitmap per list."""
    offsets = sizes_to_offsets((sizes + 7) // 8)
    padded = np.zeros(8 * offsets[-1], bool)
    padded[concat_ranges(8 * offsets[:-1], sizes)] = flags
    return to_binary_array(np.packbits(padded), offsets)


def _unpack_flags(packed: pa.Array | pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    data, offsets = flatten_bytes(packed)
    return np.unpackbits(data)[concat_ranges(8 * offsets[:-1], sizes)]
