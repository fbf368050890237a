"""A count-min sketch (Cormode and Muthukrishnan, 2005) built by merging sparse per-partition sketches.

A single partition updates only a few cells, so its sketch is stored as a sparse list: for each item, a 32-bit hash
that determines its cell in every row, and the count for those cells. Merging adds these lists into one dense table.
"""

from __future__ import annotations

from functools import reduce

import numpy as np

from loanshelf.llm.words import mix64

MAX_COUNT = 255


class CountMinSketch:
    """A sketch of one-byte counters that saturate at ``MAX_COUNT``. Counts up to that are never underestimated."""

    def __init__(self, width_bits: int, depth: int):
        self._rows = np.zeros((depth, 1 << width_bits), np.uint8)
        self._shift = 32 - width_bits
        self._multipliers = (
            mix64(np.arange(1, depth + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Merge in one partition sketch, or several concatenated ones."""
        occurrences = np.repeat(hashes, counts)
        for row_index, row in enumerate(self._rows):
            cells, increments = np.unique(
                self._cells(occurrences, row_index), return_counts=True
            )
            row[cells] = np.minimum(row[cells] + increments, MAX_COUNT)

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        return reduce(
            np.minimum,
            (
                row[self._cells(hashes, row_index)]
                for row_index, row in enumerate(self._rows)
            ),
        )

    def _cells(self, hashes: np.ndarray, row_index: int) -> np.ndarray:
        return hashes * self._multipliers[row_index] >> self._shift
