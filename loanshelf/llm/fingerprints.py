"""Quartile digests: short locality-sensitive fingerprints that stay similar when a document is edited.

Based on Oliver, Cheng and Chen, "TLSH - a locality sensitive hash" (2013), but with different hash functions and more
buckets, so the digests aren't compatible with TLSH. Byte triplets from a sliding window are counted in hash buckets.
The hex-encoded digest contains the logarithm of the length, the quartile ratios Q1/Q3 and Q2/Q3 of the bucket counts,
and two bits per bucket that encode which quartile its count falls in.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from loanshelf.llm.documents import doc_id
from loanshelf.llm.workers import apply_text_udf, ship_package

_BUCKET_BITS = 9
_BUCKETS = 1 << _BUCKET_BITS
_HEADER_BYTES = 3
DIGEST_BYTES = _HEADER_BYTES + _BUCKETS // 4

# A triplet is a byte plus two of the four preceding bytes. Each of the six combinations has its own odd multiplier.
_LOOKBACK_BYTES = 4
_MULTIPLIERS = [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51]
_TRIPLETS = list(
    zip(
        combinations(range(1, _LOOKBACK_BYTES + 1), 2),
        np.array(_MULTIPLIERS, np.uint32),
    )
)
_BYTES_PER_BATCH = 1 << 16

_LENGTH_STEPS_PER_DOUBLING = 4
_RATIO_STEPS = 15
# The cost of a bucket that differs by 0, 1, 2 or 3 quartiles, and the maximum cost of the length and of each ratio.
_QUARTILE_COSTS = np.array([0, 1, 2, 6])
_COST_PER_STEP = 8
_MOST_HEADER_COSTS = np.array([128, 32, 32])
# Distances are capped at roughly the distance between unrelated digests.
MAX_DISTANCE = 2 * _BUCKETS

_CODES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
_BYTE_COSTS = (
    _QUARTILE_COSTS[np.abs(_CODES[:, None] - _CODES)].sum(axis=2).astype(np.uint8)
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document with its ``doc_id`` and ``fingerprint``."""
    return docs.select(doc_id(), fingerprint("text").alias("fingerprint"))


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of the full text, regardless of its length. Null or empty text gives an all-zero digest."""
    return apply_text_udf(text, _compute_digests, "string")


def fingerprint_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance from 0 (equal digests) to ``MAX_DISTANCE``, or null if either digest is null or malformed."""
    ship_package(SparkSession.active())
    return arrow_udf(_compute_distances, "long")(left, right)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the distance rescaled to a similarity from 0 to 1, where 1 means equal digests."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def compute_digest(data: bytes) -> bytes:
    counts = _count_buckets(data)
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts).astype(np.uint8)
    log_length = ((len(data) + 1) ** _LENGTH_STEPS_PER_DOUBLING).bit_length() - 1
    ratios = _RATIO_STEPS * quartiles[:2] // max(quartiles[2], 1)
    return (
        bytes([log_length, *ratios])
        + (
            codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
        ).tobytes()
    )


def _count_buckets(data: bytes) -> np.ndarray:
    """Count byte triplets per hash bucket. The input is left-padded with zeros, so even a single byte has triplets."""
    padded = np.frombuffer(bytes(_LOOKBACK_BYTES) + data, np.uint8)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(data), _BYTES_PER_BATCH):
        chunk = padded[start : start + _LOOKBACK_BYTES + _BYTES_PER_BATCH].astype(
            np.uint32
        )
        current = chunk[_LOOKBACK_BYTES:]
        shifted_8 = chunk << 8
        shifted_16 = chunk << 16
        hashes = np.empty((len(_TRIPLETS), len(current)), np.uint32)
        for row, ((lag1, lag2), multiplier) in zip(hashes, _TRIPLETS):
            triplets = (
                current
                | shifted_8[_LOOKBACK_BYTES - lag1 : -lag1]
                | shifted_16[_LOOKBACK_BYTES - lag2 : -lag2]
            )
            np.multiply(triplets, multiplier, out=row)
        counts += np.bincount(hashes.ravel() >> 32 - _BUCKET_BITS, minlength=_BUCKETS)
    return counts


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_digest(data).hex() for data in texts.cast(pa.binary()).to_pylist()],
        pa.string(),
    )


def _compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    (left, left_is_valid), (right, right_is_valid) = _parse_digests(
        left
    ), _parse_digests(right)
    header_diffs = np.abs(
        left[:, :_HEADER_BYTES].astype(np.int64) - right[:, :_HEADER_BYTES]
    )
    header_cost = np.minimum(_COST_PER_STEP * header_diffs, _MOST_HEADER_COSTS).sum(
        axis=1
    )
    body_cost = _BYTE_COSTS[left[:, _HEADER_BYTES:], right[:, _HEADER_BYTES:]].sum(
        axis=1, dtype=np.int64
    )
    return pa.array(
        np.minimum(header_cost + body_cost, MAX_DISTANCE),
        mask=~(left_is_valid & right_is_valid),
    )


def _parse_digests(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    is_valid = pc.match_substring_regex(
        digests, f"^[0-9a-f]{{{2 * DIGEST_BYTES}}}$"
    ).fill_null(False)
    hex_string = "".join(pc.if_else(is_valid, digests, "00" * DIGEST_BYTES).to_pylist())
    return np.frombuffer(bytes.fromhex(hex_string), np.uint8).reshape(
        -1, DIGEST_BYTES
    ), np.asarray(is_valid)
