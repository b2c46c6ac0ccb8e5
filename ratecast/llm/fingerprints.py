"""Locality-sensitive text digests built from the quartiles of hashed byte-triplet counts.

The design follows TLSH (Oliver, Cheng and Chen, 2013). The hash function and layout are custom, so
digests are comparable only with others from this module. A digest is 68 bytes, hex-encoded:

    checksum | length code | lower quartile ratio | median ratio | 256 buckets of two bits
"""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecast.llm.arrays import let, array_sum
from ratecast.llm.corpus import null_to_empty

BUCKETS = 256
WINDOW_BYTES = 5

_HEADER_BYTES = 4
_CHUNK_BYTES = 1 << 18
# 2**32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)

# Distance penalties. Length and ratio codes are penalised per unit of difference, capped at _MAX_STEPS units.
_OPPOSITE_QUARTILES = 6
_PER_LENGTH_STEP = 12
_PER_RATIO_STEP = 4
_MAX_STEPS = 8
MAX_DISTANCE = (
    1
    + _MAX_STEPS * (_PER_LENGTH_STEP + 2 * _PER_RATIO_STEP)
    + BUCKETS * _OPPOSITE_QUARTILES
)
# Expected distance for independent buckets: codes differ by 0, 1, 2 and 3 in 4, 6, 4 and 2 out of 16 cases.
UNRELATED_DISTANCE = BUCKETS * (6 * 1 + 4 * 2 + 2 * _OPPOSITE_QUARTILES) // 16


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic digest of the full text, regardless of length. Null is treated as empty."""

    def digest_batch(texts: pa.Array) -> pa.Array:
        return pa.array([digest(text.as_py()) for text in texts], pa.string())

    return F.arrow_udf(digest_batch, "string")(null_to_empty(text).cast("binary"))


def fingerprint_distance(a: Column | str, b: Column | str) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DISTANCE``, or null if either is null."""

    def byte_diff(offset: int) -> Column:
        return F.abs(
            _read_digest_int(a, F.lit(offset), 1)
            - _read_digest_int(b, F.lit(offset), 1)
        )

    def capped_diff(offset: int) -> Column:
        return F.least(byte_diff(offset), F.lit(_MAX_STEPS))

    def block_distance(offset: Column) -> Column:
        return let(
            F.array(_read_digest_int(a, offset, 4), _read_digest_int(b, offset, 4)),
            lambda pair: _bucket_distance(pair[0], pair[1]),
        )

    header_distance = (
        (byte_diff(0) > 0).cast("int")
        + _PER_LENGTH_STEP * capped_diff(1)
        + _PER_RATIO_STEP * (capped_diff(2) + capped_diff(3))
    )
    body_offsets = F.lit(list(range(_HEADER_BYTES, _HEADER_BYTES + BUCKETS // 4, 4)))
    return header_distance + array_sum(F.transform(body_offsets, block_distance))


def fingerprint_similarity(a: Column | str, b: Column | str) -> Column:
    """Return a similarity score from 1 (equal digests) to 0 (at least as distant as random digests)."""
    return let(
        1 - fingerprint_distance(a, b) / UNRELATED_DISTANCE,
        lambda score: F.when(score < 0, 0.0).otherwise(score),
    )


def _read_digest_int(digest_hex: Column | str, offset: Column, size: int) -> Column:
    return F.conv(F.substring(digest_hex, offset * 2 + 1, size * 2), 16, 10).cast(
        "bigint"
    )


def _bucket_distance(x: Column, y: Column) -> Column:
    """Sum the distances between 16 pairs of packed two-bit codes."""
    low_mask = 0x55555555
    low_diff = x.bitwiseXOR(y).bitwiseAND(low_mask)
    high_diff = F.shiftright(x.bitwiseXOR(y), 1).bitwiseAND(low_mask)
    # Both bits differ for the adjacent codes 01 and 10 as well as for the opposite codes 00 and 11.
    both_diff = low_diff.bitwiseAND(high_diff)
    adjacent = both_diff.bitwiseAND(x.bitwiseXOR(F.shiftright(x, 1)))
    return (
        F.bit_count(low_diff.bitwiseXOR(both_diff).bitwiseOR(adjacent))
        + 2 * F.bit_count(high_diff.bitwiseXOR(both_diff))
        + _OPPOSITE_QUARTILES * F.bit_count(both_diff.bitwiseXOR(adjacent))
    )


def digest(data: bytes) -> str:
    """Return the hex-encoded similarity digest of ``data``."""
    counts = count_triplets(data)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts)
    q1, median, q3 = quartiles.tolist()
    length_code = int(math.log(len(data) + 1, 1.3))
    header = bytes(
        [
            zlib.crc32(data) & 0xFF,
            length_code,
            16 * q1 // max(q3, 1),
            16 * median // max(q3, 1),
        ]
    )
    return (
        header + (codes.reshape(-1, 4) @ [64, 16, 4, 1]).astype(np.uint8).tobytes()
    ).hex()


def count_triplets(data: bytes) -> np.ndarray:
    """Count triplets (each byte with any two of the next four) per hash bucket, zero-padding the end of the input."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), _CHUNK_BYTES):
        size = min(_CHUNK_BYTES, len(data) - start)
        chunk = data[start : start + size + WINDOW_BYTES - 1].ljust(
            size + WINDOW_BYTES - 1, b"\0"
        )
        third = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        first, second = third[:size] << 16, third << 8
        for salt, (i, j) in enumerate(combinations(range(1, WINDOW_BYTES), 2), start=1):
            hashed = (
                first | second[i : i + size] | third[j : j + size] | (salt << 24)
            ) * _MULTIPLIER
            counts += np.bincount(
                ((hashed ^ (hashed >> 15)) * _MULTIPLIER) >> 24, minlength=BUCKETS
            )
    return counts
