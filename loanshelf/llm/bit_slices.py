"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed into bit planes: plane ``b`` of a block is one machine word holding bit ``b`` of 64
fingerprints. A single XOR compares one bit of a query against 64 candidates, and the 64 distances are accumulated in
bit-sliced counters, with one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from loanshelf.llm.ragged import sizes_to_offsets, concat_ranges
from loanshelf.llm.workers import split_ranges_by_size

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit ``i`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + i``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all ``(i, j)`` within Hamming distance ``radius``, for ``starts[i] <= j < stops[i]``."""
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // 64
    block_counts = np.where(stops > starts, (stops - 1) // 64 - first_blocks + 1, 0)
    for batch in split_ranges_by_size(
        sizes_to_offsets(block_counts), _BLOCKS_PER_BATCH
    ):
        query_ids = np.repeat(np.arange(batch.start, batch.stop), block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        stop_mask, start_mask = (
            _LOW_BIT_MASKS.take(bounds[query_ids] - 64 * blocks, mode="clip")
            for bounds in (stops, starts)
        )
        indices, match_masks = _filter_within_radius(
            planes, fingerprints[query_ids], blocks, stop_mask & ~start_mask, radius
        )
        row, bit = np.nonzero(_unpack_bits(match_masks))
        yield query_ids[indices][row], 64 * blocks[indices][row] + bit


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    candidate_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query-block pairs with a candidate within ``radius``, and bitmasks of the matches."""
    # Initialise the counters so that they overflow as soon as a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    initial = (1 << width) - 1 - radius
    counters = np.array(
        [
            np.full(len(blocks), _LOW_BIT_MASKS[64 * (initial >> digit & 1)])
            for digit in range(width)
        ]
    )
    indices, queries = np.arange(len(blocks)), queries.view(np.int64)

    def xor_plane(bit: int) -> np.ndarray:
        return planes[bit].take(blocks) ^ (queries << 63 - bit >> 63).view(np.uint64)

    for bit in range(0, 64, 2):
        # A carry-save adder consumes two planes and propagates a single carry to the higher counter bits.
        first, second = xor_plane(bit), xor_plane(bit + 1)
        parity = first ^ second
        carry = first & second | counters[0] & parity
        counters[0] ^= parity
        for digit in counters[1:]:
            digit ^= carry
            carry &= ~digit
        candidate_masks &= ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(candidate_masks)
            indices, queries, blocks, candidate_masks = (
                indices[active],
                queries[active],
                blocks[active],
                candidate_masks[active],
            )
            counters = counters[:, active]
            if not len(active):
                break
    return indices, candidate_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
