"""SentencePiece BPE encoding and decoding using vectorised merge iterations.

All words in a batch are stored in one flat symbol array. Each iteration looks up the rank of every adjacent pair,
merges each word's lowest-ranked pairs left to right across all words at once, and compacts the array, dropping finished
words. The token ids match those of the ``sentencepiece`` library, which is not a runtime dependency.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from loanshelf.llm.documents import doc_id, select_id_and_text
from loanshelf.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    parent_indices,
    flag_run_starts,
)
from loanshelf.llm.sentencepiece_files import PieceType, read_pieces
from loanshelf.llm.tokenizing import ID_TYPE, Encoded, WordCache
from loanshelf.llm.workers import (
    SLICE_BYTES,
    split_ranges_by_size,
    map_text_batches,
    ship_package,
)

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_NO_PAIR = np.iinfo(np.int32).max
_MERGE_BYTES = 1 << 18
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(
    docs: DataFrame, model_path: str | Path, add_bos_eos: bool = True
) -> DataFrame:
    """Tokenize each document into ``doc_id`` and ``ids``, adding BOS and EOS tokens if ``add_bos_eos`` is set.

    Null or empty text produces no content tokens. The model file is read on the driver and shipped with the job.
    """
    content = Path(model_path).read_bytes()
    load_model(content)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = to_binary_array(*load_model(content).encode(batch["text"], add_bos_eos))
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return map_text_batches(
        select_id_and_text(docs), encode_batch, "doc_id long, ids binary"
    )


def decode(encoded_df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and ``text``.

    Null ``ids`` are treated as empty. An id outside the vocabulary fails the job.
    """
    content = Path(model_path).read_bytes()

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_ranges_by_size(
                flatten_bytes(batch["ids"])[1], SLICE_BYTES
            ):
                data, offsets = flatten_bytes(batch["ids"][row_slice])
                texts = load_model(content).decode(
                    data.view(ID_TYPE), offsets // ID_TYPE.itemsize
                )
                yield batch[row_slice].append_column("text", texts)

    ship_package(encoded_df.sparkSession)
    ids_df = encoded_df.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
    return ids_df.mapInArrow(decode_batches, "doc_id long, ids binary, text string")


class PieceModel:
    """Vocabulary and merge tables for one model. Pieces are stored with literal spaces instead of the space marker."""

    def __init__(self, content: bytes):
        pieces = read_pieces(content)
        vocab_by_type = {piece_type: {} for piece_type in PieceType}
        for piece_id, piece in enumerate(pieces):
            vocab_by_type[piece.kind][piece.text.replace(_SPACE_MARK, " ")] = piece_id
        vocab = vocab_by_type[PieceType.NORMAL]
        if any(" " in text[1:] and text.strip(" ") for text in vocab):
            raise ValueError(
                "only models whose pieces stay within a word are supported"
            )
        self._begin_id = vocab_by_type[PieceType.CONTROL]["<s>"]
        self._end_id = vocab_by_type[PieceType.CONTROL]["</s>"]
        self._byte_ids = np.array(
            [vocab_by_type[PieceType.BYTE][f"<0x{byte:02X}>"] for byte in range(256)]
        )

        # A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the vocabulary size.
        self._size = len(pieces)
        self._symbol_of = np.arange(self._size, self._size + 0x110000, dtype=np.int32)
        for text, piece_id in vocab.items():
            if len(text) == 1:
                self._symbol_of[ord(text)] = piece_id
        symbols = {
            char: int(self._symbol_of[ord(char)]) for char in set("".join(vocab))
        } | vocab
        merges = {
            symbols[text[:split_idx]] << 32 | symbols[text[split_idx:]]: piece_id
            for text, piece_id in vocab.items()
            for split_idx in range(1, len(text))
            if text[:split_idx] in symbols and text[split_idx:] in symbols
        }
        # A pair missing from the index resolves to -1, which selects the sentinel at the end of both tables.
        self._pairs = pd.Index(list(merges))
        self._merged = np.array([*merges.values(), -1], np.int32)
        ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)[1]
        self._ranks = np.append(ranks, _NO_PAIR).astype(np.int32)

        surfaces = {piece_id: text.encode() for text, piece_id in vocab.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        surfaces |= dict.fromkeys(
            vocab_by_type[PieceType.UNKNOWN].values(), _UNKNOWN_SURFACE.encode()
        )
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self._size)],
            pa.large_binary(),
        )
        self._starts_word = np.array(
            [piece.text.startswith(_SPACE_MARK) for piece in pieces]
        )
        self._space_period = self._find_space_period(vocab)
        self._memo = WordCache(self._encode_words)

    def _find_space_period(self, vocab: dict[str, int]) -> int | None:
        """Return the length of the piece that repeats when encoding a long run of spaces, or None if not guaranteed.

        It is guaranteed when all multi-space pieces have equal rank, so they merge left to right, and those merges
        reach the longest such piece.
        """
        space_ids = {
            len(text): piece_id
            for text, piece_id in vocab.items()
            if len(text) > 1 and not text.strip(" ")
        }
        if len({self._ranks[piece_id] for piece_id in space_ids.values()}) != 1:
            return None
        max_len = max(space_ids)
        return (
            max_len
            if self._encode_words(pa.array([" " * max_len]))[0].tolist()
            == [space_ids[max_len]]
            else None
        )

    def encode(self, texts: pa.Array, add_bos_eos: bool = True) -> Encoded:
        raw, raw_offsets = flatten_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        has_text = np.diff(raw_offsets) > 0
        data = np.insert(raw, raw_offsets[:-1][has_text], ord(" "))
        text_offsets = raw_offsets + sizes_to_offsets(has_text)
        ids, offsets = self._memo.encode(
            data, text_offsets, self._word_starts(data, text_offsets)
        )
        if not add_bos_eos:
            return ids, offsets
        positions = np.repeat(offsets, 2)[1:-1]
        special_ids = np.tile([self._begin_id, self._end_id], len(texts))
        return np.insert(ids, positions, special_ids), offsets + 2 * np.arange(
            len(offsets)
        )

    def _word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Flag the start of each run of spaces. Long runs are split further to avoid one merge iteration per space."""
        is_space = np.append(data == ord(" "), False)
        is_start = is_space & ~np.roll(is_space, 1)
        is_start[text_offsets] = is_space[text_offsets]
        if period := self._space_period:
            run_starts = np.flatnonzero(is_start)
            run_ends = np.flatnonzero(is_space & np.roll(~is_space | is_start, -1))
            for run in np.flatnonzero(run_ends - run_starts > 3 * period):
                is_start[run_starts[run] : run_ends[run] - 2 * period : period] = True
        return is_start[:-1]

    def _encode_words(self, words: pa.Array) -> Encoded:
        ids = [np.zeros(0, np.int64)]
        sizes = [np.zeros(0, np.int64)]
        for chunk in split_ranges_by_size(flatten_bytes(words)[1], _MERGE_BYTES):
            code_points = np.frombuffer(
                flatten_bytes(words[chunk])[0].tobytes().decode().encode("utf-32-le"),
                "<u4",
            )
            word_idx = parent_indices(
                sizes_to_offsets(pc.utf8_length(words[chunk]).to_numpy())
            )
            symbols, word_idx = self._with_byte_fallback(
                *self._merge(self._symbol_of[code_points], word_idx)
            )
            ids.append(symbols)
            sizes.append(np.bincount(word_idx, minlength=chunk.stop - chunk.start))
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or -1 if the pair has no merge rule."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges until none remain, and return the resulting symbols with their word indices."""
        finished = []
        while len(symbols):
            is_word_start = flag_run_starts(word_idx)
            is_word_end = np.roll(is_word_start, -1)
            starts = np.flatnonzero(is_word_start)
            merged_ids = np.where(
                is_word_end, -1, self._join(symbols, np.roll(symbols, -1))
            )
            ranks = self._ranks[merged_ids]
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_idx)),
            )
            is_active = min_ranks != _NO_PAIR
            finished.append((symbols[~is_active], word_idx[~is_active]))

            # When pairs overlap, as in "aaaa", merge every other one starting from the left.
            merge_pos = np.flatnonzero(is_active & (ranks == min_ranks))
            index = np.arange(len(merge_pos))
            merge_pos = merge_pos[
                (
                    index
                    - np.maximum.accumulate(index * flag_run_starts(merge_pos - index))
                )
                % 2
                == 0
            ]

            # A merge may create a pair that takes priority over later merges in its word. Defer those to the next iteration.
            follows_merge = np.diff(merge_pos, prepend=-3) == 2
            left = np.where(
                follows_merge,
                merged_ids.take(merge_pos - 2, mode="clip"),
                symbols[merge_pos - 1],
            )
            right = symbols.take(merge_pos + 2, mode="clip")
            preempts = ~is_word_start[merge_pos] & (
                self._ranks[self._join(left, merged_ids[merge_pos])] <= ranks[merge_pos]
            )
            preempts |= ~is_word_end[merge_pos + 1] & (
                self._ranks[self._join(merged_ids[merge_pos], right)]
                <= ranks[merge_pos]
            )
            prior_preempts = np.cumsum(preempts) - preempts
            merge_pos = merge_pos[
                prior_preempts
                == np.maximum.accumulate(
                    prior_preempts * flag_run_starts(word_idx[merge_pos])
                )
            ]

            symbols[merge_pos], is_active[merge_pos + 1] = merged_ids[merge_pos], False
            symbols = symbols[is_active]
            word_idx = word_idx[is_active]
        symbols, word_idx = map(np.concatenate, zip(*finished))
        order = np.argsort(word_idx, kind="stable")
        return symbols[order], word_idx[order]

    def _with_byte_fallback(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each out-of-vocabulary character with the byte pieces of its UTF-8 encoding."""
        is_unknown = symbols >= self._size
        data, offsets = flatten_bytes(
            pa.array(map(chr, (symbols[is_unknown] - self._size).tolist()), pa.string())
        )
        sizes = np.ones(len(symbols), np.int64)
        sizes[is_unknown] = np.diff(offsets)
        symbols = np.repeat(symbols, sizes)
        symbols[np.repeat(is_unknown, sizes)] = self._byte_ids[data]
        return symbols, np.repeat(word_idx, sizes)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids to text, skipping control tokens, stripping the prefix space and mapping invalid bytes to U+FFFD."""
        data, token_offsets = flatten_bytes(self._surfaces.take(ids))
        is_control = np.diff(token_offsets) == 0
        texts = []
        for start, stop in pairwise(offsets.tolist()):
            # Bytes on either side of a control token must not combine into one character.
            split_points = token_offsets[
                [start, *(start + np.flatnonzero(is_control[start:stop])), stop]
            ]
            text = "".join(
                _decode_utf8_lenient(data[begin:end].tobytes())
                for begin, end in pairwise(split_points)
            )
            has_prefix = (
                text and self._starts_word[ids[start + is_control[start:stop].argmin()]]
            )
            texts.append(text[1:] if has_prefix else text)
        return pa.array(texts, pa.string())


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


@lru_cache(maxsize=1)
def load_model(content: bytes) -> PieceModel:
    """Load a model from the bytes of a ``.model`` file. Each Python worker caches it across tasks."""
    return PieceModel(content)
