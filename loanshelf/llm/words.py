"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from loanshelf.llm.ragged import sizes_to_offsets, flatten_bytes, concat_ranges

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONGEST_VECTORISED_SPAN = 32


def flag_bytes(data: bytes, byte_values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_values``."""
    byte_values = set(byte_values)
    return np.frombuffer(
        data.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def read_leading_bytes(
    data: bytes | np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    invert: bool = False,
) -> np.ndarray:
    """Read ``lengths`` bytes, capped at eight, from each start offset as a little-endian integer.

    ``data`` must have at least eight readable bytes from every start offset.
    """
    values = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
    return (~values if invert else values) & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every word n-gram, indexed by its first word. Each hash combines two shorter n-grams that cover it."""
    hashes, current_n = word_hashes, 1
    while current_n < n:
        step = min(current_n, n - current_n)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_n += step
    return hashes


class TokenizedTexts:
    """A batch of texts split into words.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and ``bounds`` holds the offsets that group the words by text.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        raw, text_offsets = flatten_bytes(texts)
        # Prefix each text with a space so words can't span texts; the trailing padding allows eight-byte reads.
        self.data = np.insert(raw, text_offsets[:-1], ord(" ")).tobytes() + b" " * 8
        self.text_starts = text_offsets + np.arange(1, len(text_offsets) + 1)
        self._is_separator = flag_bytes(self.data, separators)
        boundaries = (
            np.flatnonzero(self._is_separator[1:] != self._is_separator[:-1]) + 1
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the index of the first word of every n-gram that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with one trailing space each, and their offsets including that space."""
        data = np.frombuffer(self.data, np.uint8).copy()
        data[self.ends] = ord(" ")
        keep_mask = ~self._is_separator
        keep_mask[self.ends] = True
        return data[keep_mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def stems(self, prefix_len: int) -> np.ndarray:
        """Return up to ``prefix_len`` leading bytes of each word, capped at eight, packed into an integer."""
        return read_leading_bytes(
            self.data, self.starts, np.minimum(self.ends - self.starts, prefix_len)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            read_leading_bytes(self.data, self.starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONGEST_VECTORISED_SPAN, 8):
            chunk = read_leading_bytes(
                self.data, self.starts[remaining] + offset, lengths[remaining] - offset
            )
            hashes[remaining] = mix64(hashes[remaining] + chunk)
            remaining = remaining[lengths[remaining] > offset + 8]
        spans = zip(self.starts[remaining].tolist(), self.ends[remaining].tolist())
        hashes[remaining] = np.fromiter(
            (xxh3_64_intdigest(self.data[start:end]) for start, end in spans), np.uint64
        )
        return hashes
