"""Batch tokenization with a word-level cache, so each distinct word is encoded once.

Token ids are stored in Spark as one binary value per row, packed as little-endian unsigned 32-bit integers. Decode
them with ``np.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import chain, product
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanshelf.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from loanshelf.llm.words import (
    GOLDEN_GAMMA,
    WHITE_SPACE,
    flag_bytes,
    read_leading_bytes,
)

ID_TYPE = np.dtype("<u4")

_KEY_PARTS = 3
_IDS_PER_SLOT = 7
_WORDS_AT_ONCE = 1 << 16

# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(128), *range(0xC0, 0x130)]))
)
_PROBE_WORDS = ["a", "The", "it's", "camelCase", "Été", "Σ", "12", ".", ")!", "字"]
_PROBE_GAPS = [" ", "\n", "  ", " \n", "\n\n", "\n ", *punctuation]
_PROBE = " ".join(
    [_LATIN_LETTERS, *map("".join, product(_PROBE_WORDS, _PROBE_GAPS, _PROBE_WORDS))]
)

Encoded = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


class WordCache:
    """Encode texts word by word, caching each word's token ids across calls.

    The cache is a fixed-size, direct-mapped hash table. Each slot stores the word's full bytes, so a collision cannot
    cause a false hit, and the location of its ids in a shared pool. Words too long for a slot are not cached.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], Encoded], slot_bits: int = 19
    ):
        self._encode_words = encode_words
        self._slot_bits = slot_bits
        self._slots = np.zeros((1 << slot_bits, _KEY_PARTS + 1), np.uint64)
        self._pool = np.empty(_IDS_PER_SLOT << slot_bits, ID_TYPE)
        self._used = 0

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> Encoded:
        """Return the token ids of ``data`` and their per-text offsets. ``is_word_start`` flags safe split points."""
        is_boundary = np.append(is_word_start, False)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        padded = np.append(data, np.zeros(8 * _KEY_PARTS, np.uint8))
        chunks = [
            self._encode_part(padded, word_offsets[start : start + _WORDS_AT_ONCE + 1])
            for start in range(0, max(len(word_offsets) - 1, 1), _WORDS_AT_ONCE)
        ]
        ids, sizes = map(np.concatenate, zip(*chunks))
        return ids, sizes_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)]

    def _encode_part(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a chunk of consecutive words and the token count of each word."""
        if self._used > (_IDS_PER_SLOT - 1) << self._slot_bits:
            self._slots[:], self._used = 0, 0
        lengths = np.diff(offsets)
        # UTF-8 never contains 0xFF, so inverted, zero-padded bytes form a unique key that can't match an empty slot.
        key_offsets = range(0, 8 * _KEY_PARTS, 8)
        keys = [
            read_leading_bytes(
                data[offset:], offsets[:-1], lengths - offset, invert=True
            )
            for offset in key_offsets
        ]
        slot = (
            reduce(lambda acc, key: (acc + key) * GOLDEN_GAMMA, keys, 0)
            >> 64 - self._slot_bits
        ).view(np.int64)
        *cached_keys, pool_refs = self._slots.take(slot, axis=0).T
        key_diffs = reduce(np.bitwise_or, map(np.bitwise_xor, cached_keys, keys))
        misses = np.flatnonzero((key_diffs != 0) | (lengths > 8 * _KEY_PARTS))

        pool_refs[misses] = self._add_to_pool(
            to_binary_array(data, offsets).take(misses)
        )
        cacheable = misses[lengths[misses] <= 8 * _KEY_PARTS]
        self._slots[slot[cacheable]] = np.column_stack(
            [column[cacheable] for column in (*keys, pool_refs)]
        )
        sizes = (pool_refs & 0xFFFFFFFF).view(np.int64)
        return (
            self._pool.take(concat_ranges((pool_refs >> 32).view(np.int64), sizes)),
            sizes,
        )

    def _add_to_pool(self, words: pa.Array) -> np.ndarray:
        """Encode ``words`` into the pool and return a packed ``pool_offset << 32 | token_count`` for each."""
        dict_encoded = words.dictionary_encode()
        ids, offsets = self._encode_words(dict_encoded.dictionary.cast(pa.string()))
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return (offsets[:-1] + start << 32 | np.diff(offsets))[
            dict_encoded.indices.to_numpy()
        ]


class TextEncoder:
    """Encode texts as a ``tokenizers`` file would with ``add_special_tokens=False``, appending ``end_id`` to each.

    The file is read at construction and serialised with the encoder, so executors don't need a copy. Each Python
    worker caches up to ``2 ** memo_bits`` words, at 60 bytes each.
    """

    def __init__(self, path: str | Path, end_id: int, memo_bits: int = 19):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._memo_bits = memo_bits

    def __call__(self, texts: pa.Array) -> Encoded:
        word_cache, delimiters = _load_tokenizer(self._definition, self._memo_bits)
        data, text_offsets = flatten_bytes(texts)
        ids, offsets = word_cache.encode(
            data, text_offsets, _word_starts(data, delimiters)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def _word_starts(data: np.ndarray, delimiters: bytes) -> np.ndarray:
    """Flag the ``delimiters`` that start a word: whitespace after non-whitespace, and punctuation after a Latin letter.

    A letter that follows a flagged newline also starts a word.
    """
    raw = data.tobytes()
    whitespace = set(delimiters) & set(WHITE_SPACE)
    is_start = flag_bytes(raw, whitespace).copy()
    is_letter = (data | 0x20) - ord("a") < 26
    is_start[1:] &= data[:-1] > ord(" ")
    is_start[2:] &= (data[1:-1] < 0x80) | ~flag_bytes(raw, _WIDE_SPACE_BYTES)[:-2]
    is_accented = (data[:-1] == 0xC3) & (data[1:] & 0x1F != 0x17)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_start[1:] |= is_start[:-1] & (data[:-1] == ord("\n")) & is_letter[1:]
    is_start[1:] |= flag_bytes(raw, set(delimiters) - whitespace)[1:] & is_letter[:-1]
    return is_start


class _LibraryWordEncoder:
    """Encode individual words with the ``tokenizers`` library.

    The library spends most of its time tracking offsets, so ``spells`` enables a fast path for words of Latin letters:
    each letter is mapped to its normalised, pre-tokenized form, and the result is passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer, spells: bool):
        self._tokenizer = tokenizer
        self._spelling = [
            self._spell(chr(codepoint))
            for codepoint in range(ord(max(_LATIN_LETTERS)) + 1)
        ]
        self._spelling[ord(" ")] = self._spell(" a").removesuffix("a")
        self._is_plain = re.compile(
            f" ?[{_LATIN_LETTERS}]+" if spells else ""
        ).fullmatch

    def _spell(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def __call__(self, words: pa.Array) -> Encoded:
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if self._is_plain(word)
                else encode([word], add_special_tokens=False)[0].ids
            )
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), sizes_to_offsets(
            np.fromiter(map(len, id_lists), np.int64)
        )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str, memo_bits: int) -> tuple[WordCache, bytes]:
    """Return a word cache that lives as long as the Python worker, and the bytes this tokenizer always splits before.

    Each optimisation is validated against a probe text. If none reproduces the tokenizer's output, texts are encoded
    without splitting.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = (
        "false"  # Spark already runs a task on every core.
    )
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    probe = flatten_bytes(pa.array([_PROBE]))
    expected_ids = tokenizer.encode(_PROBE, add_special_tokens=False).ids
    in_token_chars = set("'").union(
        *(token.content for token in tokenizer.get_added_tokens_decoder().values())
    )
    all_delimiters = "".join(set(f" \n{punctuation}") - in_token_chars).encode()
    for delimiters, spells in product(
        [] if " " in in_token_chars else [all_delimiters, b" "], (True, False)
    ):
        word_cache = WordCache(_LibraryWordEncoder(tokenizer, spells), memo_bits)
        if (
            word_cache.encode(*probe, _word_starts(probe[0], delimiters))[0].tolist()
            == expected_ids
        ):
            return word_cache, delimiters
    return WordCache(_LibraryWordEncoder(tokenizer, spells=False), slot_bits=10), b""
