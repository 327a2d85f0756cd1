"""Parity sketches of shingle sets.

A sketch has a fixed number of buckets, and each shingle is XOR-ed into its hash bucket. When two
sketches are compared, shared shingles cancel out and every other shingle changes one bucket. Their
Hamming distance is therefore a lower bound on the size of the sets' symmetric difference.

There are two variants. 64-bit buckets collide rarely enough to serve as join keys. One-bit buckets
are compact enough for pairwise comparison of entire sketches.
"""

import math
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

# The low bits of a join key hold its size band.
BAND_MASK = 31

# Odd 64-bit multipliers, from the SplitMix64 generator.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct word-shingle hashes. Text under ``width`` words is one shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_count = max(len(words) - width, 0) + 1
    shingles = word_hashes[:shingle_count].copy()
    for offset in range(1, min(width, len(words))):
        shingles *= _MULTIPLIER
        shingles += word_hashes[offset : offset + shingle_count]
    shingles ^= shingles >> 31
    shingles *= _MIXER
    shingles.sort()
    return shingles[_run_starts(shingles)]


def max_symmetric_difference(
    size: int | np.ndarray, other_size: int, threshold: Fraction
) -> int | np.ndarray:
    """Return the largest symmetric difference that meets the Jaccard threshold at these sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return (size + other_size) * (denominator - numerator) // (denominator + numerator)


def build_join_keys(
    shingles: np.ndarray, threshold: Fraction
) -> list[tuple[int, int, np.ndarray]]:
    """Return ``(band, redundant key count, join keys)`` for each size band of a set.

    Two sets are joined in band ``b`` if the smaller set's size has bit length ``b``. The keys are
    the non-empty 64-bit buckets. A symmetric difference of ``d`` changes at most ``d`` of them, so
    by the pigeonhole principle any ``d + 1`` keys include a match. The rest are redundant. Sets
    with too few non-empty buckets for this guarantee also get the band number as a fallback key.
    """
    size = len(shingles)
    if not size:
        return []
    bands = []
    min_match_size = math.ceil(size * threshold)
    max_match_size = math.floor(size / threshold)
    for band in range(min_match_size.bit_length(), size.bit_length() + 1):
        band_limit = 1 << band
        max_difference = max_symmetric_difference(
            size, max_match_size if size < band_limit else band_limit, threshold
        )
        bucket_count = (
            3
            * max_symmetric_difference(
                band_limit, math.ceil(band_limit / threshold), threshold
            )
            // 2
            + 32
        )
        buckets = (shingles >> 32) * bucket_count >> 32
        starts = _run_starts(buckets)
        keys = (
            np.bitwise_xor.reduceat(shingles, starts) + buckets[starts]
        ) * _MULTIPLIER
        keys = keys.view(np.int64) & ~BAND_MASK | band
        redundant_count = len(keys) - max_difference - 1
        bands.append(
            (band, redundant_count, keys)
            if redundant_count >= 0
            else (band, 0, np.append(keys, band))
        )
    return bands


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Build a sketch with a power-of-two number of one-bit buckets, at least four per shingle."""
    bucket_count = max(256, 4 << len(shingles).bit_length())
    bucket_sizes = np.bincount(
        shingles.view(np.int64) & (bucket_count - 1), minlength=bucket_count
    )
    return np.packbits((bucket_sizes & 1).astype(np.uint8)).tobytes()


def fold_sketch(sketch: bytes, length: int) -> np.ndarray:
    """XOR-fold a bit sketch into the same set's ``length``-byte sketch, as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint64).reshape(-1, length // 8)
    )


def hamming_distance(sketch: bytes, other: bytes) -> int:
    """Count the bits that differ between two sketches after folding to the shorter length."""
    length = min(len(sketch), len(other))
    return int(
        np.bitwise_count(fold_sketch(sketch, length) ^ fold_sketch(other, length)).sum()
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]
