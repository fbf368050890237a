"""An adaptive context-mixing range coder for token ids, using independent, checksummed blocks.

Coding is sequential within a block, so numpy vectorises across a few thousand blocks ("lanes") in lockstep. No block
depends on other blocks or on the batch it was encoded in, and all arithmetic is integer, so decoding is deterministic
across machines.

Block layout (little-endian)::

    uint32 CRC-32 of the rest of the block    uint16 number of ids      uint8 format version
    uint32 CRC-32 of the ids as uint32        uint16 distinct ids       uint8 bytes per id, 2 or 4
    the distinct ids, in order of first appearance
    the range coder's output, in 32-bit words

Each id is encoded as a *symbol*: its 1-based index in the list of distinct ids (the block's alphabet).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd

BLOCK_IDS = 2048
MAX_LANES = 4096

_VERSION = 1
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<IHHBB")

_ORDER0_MASS = 1 << 16
_RECOUNT_STEPS = (0, 128, 512, 1152)
_ORDER2_BITS = 10
_ORDER2_MULTIPLIERS = (40503, 25173)
_LEARNING_INTERVAL, _LEARNING_SHIFT = 4, 5
_INITIAL_WEIGHTS = (1 << 12, 1 << 12, 1 << 17)
_LEAST_WEIGHT, _MOST_WEIGHT = 1 << 7, 1 << 21

_WORD_BITS = np.uint64(32)
_WORD = np.uint64(1 << 32)
_FULL_RANGE = np.iinfo(np.uint64).max


class CorruptBlockError(ValueError):
    """A block doesn't match its checksums, or has an unknown format."""


class _ContextMixer:
    """Models each lane's next-symbol distribution as a weighted sum of four predictors:

    - order 0: symbol frequencies, recomputed at increasing intervals;
    - order 1 and order 2: the symbol that most recently followed the same one- or two-symbol context;
    - the next unseen symbol.

    A symbol's interval width is the total mass that the predictors assign to it. The weights are updated by online
    expectation-maximisation: each moves towards its predictor's share of the observed symbols' intervals.

    Tables have one row per lane and are accessed by flat index (*cell*). Symbol 0 means "no prediction".
    """

    def __init__(self, alphabet_sizes: np.ndarray):
        num_lanes = len(alphabet_sizes)
        width = int(alphabet_sizes.max()) + 2
        self._rows = np.arange(num_lanes) * width
        self._order2_rows = np.arange(num_lanes) << _ORDER2_BITS
        self._counts = np.zeros((num_lanes, width), np.uint16)
        self._order1 = np.zeros(num_lanes * width, np.uint16)
        self._order2 = np.zeros(num_lanes << _ORDER2_BITS, np.uint16)
        self._step, self._last_cells, self._uncounted = 0, self._rows, []
        self._last = self._last_but_one = np.zeros(num_lanes, np.uint16)
        self._past_alphabet = (alphabet_sizes + 1).astype(np.uint16)
        self._guesses = np.ones((3, num_lanes), np.uint16)
        self._weights = np.repeat(
            np.array(_INITIAL_WEIGHTS, np.int32)[:, None], num_lanes, axis=1
        )

    def recount(self) -> np.ndarray:
        """Rebuild the order-0 table and return its counts. Unseen symbols get a count of 1, used once they appear."""
        for symbols in self._uncounted:
            np.add.at(self._counts.ravel(), self._rows + symbols, np.uint16(1))
        self._uncounted, self.unit = [], np.int32(_ORDER0_MASS // (self._step + 16))
        counts = np.maximum(self._counts, 1).astype(np.int32)
        counts[:, 0] = 0
        # Pack each symbol's count (low 16 bits) and exclusive prefix sum (high 16 bits) so one lookup returns both.
        self._order0 = (
            counts.cumsum(axis=1, dtype=np.int32) - counts << 16 | counts
        ).ravel()
        self._below_new = self._below(self._guesses[2])
        return counts

    def _below(self, symbols: np.ndarray) -> np.ndarray:
        return (self._order0.take(self._rows + symbols, mode="wrap") >> 16) * self.unit

    def predict(self) -> np.ndarray:
        """Look up the predictions for the current contexts and return each lane's total interval width."""
        context_hash = (
            self._last * _ORDER2_MULTIPLIERS[0]
            + self._last_but_one * _ORDER2_MULTIPLIERS[1]
        )
        self._order2_cells = self._order2_rows + (context_hash >> 16 - _ORDER2_BITS)
        self._order1.take(self._last_cells, out=self._guesses[0], mode="wrap")
        self._order2.take(self._order2_cells, out=self._guesses[1], mode="wrap")
        self._masses = self._weights * (self._guesses > 0)
        return (
            self._below_new
            + self.unit
            + self._masses[0]
            + self._masses[1]
            + self._masses[2]
        )

    def order0_position(self, target: np.ndarray) -> np.ndarray:
        """Map a position in the mixed distribution to the order-0 one by removing the other predictors' mass."""
        starts = self._below(self._guesses[:2])
        masses = self._masses[:2]
        is_swapped = self._guesses[1] < self._guesses[0]
        starts[0] += masses[1] * is_swapped
        starts[1] += masses[0] * ~is_swapped
        mass_below = np.minimum(np.maximum(target, starts) - starts, masses)
        return np.minimum(target - mass_below[0] - mass_below[1], self._below_new)

    def advance(
        self, symbols: np.ndarray, total: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's symbol, and update the model with that symbol."""
        cells = self._rows + symbols
        is_hit = self._guesses == symbols
        order0 = self._order0.take(cells, mode="wrap")
        hit_mass = self._masses * is_hit
        mass_below = self._masses[:2] * (self._guesses[:2] < symbols)
        start = (order0 >> 16) * self.unit + mass_below[0] + mass_below[1]
        size = (order0 & 0xFFFF) * self.unit + hit_mass[0] + hit_mass[1] + hit_mass[2]

        if self._step % _LEARNING_INTERVAL == 0:
            self._weights += (
                hit_mass * (total // size) - self._masses
            ) >> _LEARNING_SHIFT
            np.clip(self._weights, _LEAST_WEIGHT, _MOST_WEIGHT, out=self._weights)
        self._order1[self._last_cells] = self._order2[self._order2_cells] = symbols
        is_new = is_hit[2] & (symbols < self._past_alphabet)
        self._guesses[2] += is_new
        self._below_new += is_new * self.unit
        self._uncounted.append(symbols)
        self._step, self._last, self._last_but_one, self._last_cells = (
            self._step + 1,
            symbols,
            self._last,
            cells,
        )
        return start, size


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode each array of 1 to ``BLOCK_IDS`` unsigned 32-bit ids as a self-contained block."""
    if any(not 0 < len(block) <= BLOCK_IDS for block in blocks):
        raise ValueError(f"a block holds 1 to {BLOCK_IDS} ids")
    return [
        block for batch in _split_into_batches(blocks) for block in _encode_batch(batch)
    ]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block into its ids. Raises ``CorruptBlockError`` if any block is corrupt."""
    return [
        ids for batch in _split_into_batches(blocks) for ids in _decode_batch(batch)
    ]


def _split_into_batches(blocks: Sequence) -> list[Sequence]:
    num_batches = -(-len(blocks) // MAX_LANES)
    return [
        blocks[len(blocks) * i // num_batches : len(blocks) * (i + 1) // num_batches]
        for i in range(num_batches)
    ]


def _encode_batch(blocks: Sequence[np.ndarray]) -> list[bytes]:
    lengths = np.array([len(block) for block in blocks])
    alphabets = []
    symbols = np.ones((len(blocks), lengths.max()), np.uint16)
    for lane, block in enumerate(blocks):
        indices, alphabet = pd.factorize(block)
        symbols[lane, : len(block)] = indices + 1
        alphabets.append(alphabet)
    coded = _encode_symbols(
        symbols.T.copy(), lengths, np.array([len(alphabet) for alphabet in alphabets])
    )
    return list(map(_serialize_block, blocks, alphabets, coded))


def _encode_symbols(
    symbols: np.ndarray, lengths: np.ndarray, alphabet_sizes: np.ndarray
) -> list[np.ndarray]:
    """Encode ``symbols`` (one row per step) and return each lane's output words. Shorter lanes run on over padding.

    The amount added to the range's lower bound between two renormalisations fits in 64 bits. These partial sums are
    buffered, and carries are propagated once the block is complete.
    """
    num_steps, num_lanes = symbols.shape
    mixer = _ContextMixer(alphabet_sizes)
    last_steps = set((lengths - 1).tolist())
    low = np.zeros(num_lanes, np.uint64)
    span = np.full(num_lanes, _FULL_RANGE)
    sums = np.zeros((num_steps + 2) * num_lanes, np.uint64)
    write_pos = np.arange(num_lanes) + num_lanes
    final_pos = write_pos.copy()
    final_sums = low.copy()
    for step in range(num_steps):
        if step in _RECOUNT_STEPS:
            mixer.recount()
        total = mixer.predict()
        start, size = mixer.advance(symbols[step], total)
        span //= total.astype(np.uint64)
        low += span * start.astype(np.uint64)
        span *= size.astype(np.uint64)

        (renorm_lanes,) = (span < _WORD).nonzero()
        flush_pos = write_pos[renorm_lanes]
        sums[flush_pos], low[renorm_lanes], write_pos[renorm_lanes] = (
            low[renorm_lanes],
            0,
            flush_pos + num_lanes,
        )
        span[renorm_lanes] <<= _WORD_BITS
        if step in last_steps:
            finished_lanes = np.flatnonzero(lengths == step + 1)
            final_pos[finished_lanes], final_sums[finished_lanes] = (
                write_pos[finished_lanes],
                low[finished_lanes],
            )
    sums[final_pos], word_counts = final_sums, final_pos // num_lanes + 1
    words = _propagate_carries(sums.reshape(-1, num_lanes), word_counts).T.copy()
    return [lane_words[:count] for lane_words, count in zip(words, word_counts)]


def _propagate_carries(sums: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Add up the first ``word_counts`` partial sums in each column and return the total as 32-bit words.

    Each row of ``sums`` is one word less significant than the previous row.
    """
    words = np.empty((word_counts.max(), len(word_counts)), "<u4")
    carry = np.uint64(0)
    for word_idx in reversed(range(len(words))):
        masked_sums = sums[word_idx] * (word_idx < word_counts)
        words[word_idx] = digit = masked_sums.astype(np.uint32) + carry
        carry = (masked_sums >> _WORD_BITS) + (digit >> _WORD_BITS)
    return words


def _decode_batch(blocks: Sequence[bytes]) -> list[np.ndarray]:
    checksums, lengths, alphabets, coded = zip(*map(_deserialize_block, blocks))
    symbols = _decode_symbols(
        coded, max(lengths), np.array([len(alphabet) for alphabet in alphabets])
    ).T.copy()
    decoded = [
        ids.take(row[:length] - 1, mode="wrap")
        for ids, row, length in zip(alphabets, symbols, lengths)
    ]
    if tuple(map(zlib.crc32, decoded)) != checksums:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return decoded


def _decode_symbols(
    coded: Sequence[np.ndarray], num_steps: int, alphabet_sizes: np.ndarray
) -> np.ndarray:
    """Decode all lanes and return one row of symbols per step.

    A lane decodes garbage past the end of its block; clamping keeps those lookups within the lane's own tables.
    """
    mixer = _ContextMixer(alphabet_sizes)
    words = np.concatenate(coded).astype(np.uint64)
    next_word = np.cumsum([0, *map(len, coded[:-1])]) + 2
    code = words[next_word - 2] << _WORD_BITS | words[next_word - 1]
    span = np.full(len(coded), _FULL_RANGE)
    symbols = np.empty((num_steps, len(coded)), np.uint16)
    for step in range(num_steps):
        if step in _RECOUNT_STEPS:
            counts = mixer.recount()
            all_symbols = np.tile(
                np.arange(counts.shape[1], dtype=np.uint16), len(coded)
            )
            symbol_lookup = np.repeat(all_symbols, counts.ravel())
            lane_totals = counts.sum(axis=1)
            lane_starts = np.cumsum(lane_totals) - lane_totals
        total = mixer.predict()
        total_u64 = total.astype(np.uint64)
        span //= total_u64
        target = np.minimum(code // span, total_u64).astype(np.int32)
        symbol_lookup.take(
            mixer.order0_position(target) // mixer.unit + lane_starts,
            out=symbols[step],
            mode="wrap",
        )
        start, size = mixer.advance(symbols[step], total)
        code -= span * start.astype(np.uint64)
        span *= size.astype(np.uint64)

        renorm_lanes = np.flatnonzero(span < _WORD)
        read_pos = next_word[renorm_lanes]
        code[renorm_lanes], next_word[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | words.take(read_pos, mode="wrap"),
            read_pos + 1,
        )
        span[renorm_lanes] <<= _WORD_BITS
    return symbols


def _serialize_block(ids: np.ndarray, alphabet: np.ndarray, coded: np.ndarray) -> bytes:
    bytes_per_id = 2 if alphabet.max() < 1 << 16 else 4
    header = _HEADER.pack(
        zlib.crc32(ids.astype("<u4")), len(ids), len(alphabet), _VERSION, bytes_per_id
    )
    body = header + alphabet.astype(f"<u{bytes_per_id}").tobytes() + coded.tobytes()
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def _deserialize_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    body = block[_CHECKSUM.size :]
    if len(body) < _HEADER.size or _CHECKSUM.unpack_from(block) != (zlib.crc32(body),):
        raise CorruptBlockError("a block doesn't match its checksum")
    checksum, length, alphabet_size, version, bytes_per_id = _HEADER.unpack_from(body)
    if version != _VERSION:
        raise CorruptBlockError(f"unknown block format {version}")
    alphabet = np.frombuffer(body, f"<u{bytes_per_id}", alphabet_size, _HEADER.size)
    return (
        checksum,
        length,
        alphabet.astype("<u4"),
        np.frombuffer(body, "<u4", offset=_HEADER.size + alphabet.nbytes),
    )
