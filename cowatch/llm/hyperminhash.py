"""Shingle sets and HyperMinHash sketches (Yu and Weber, 2017), computed on NumPy arrays within a task.

The leading bits of a shingle's hash select a bucket. Each bucket has a 16-bit register that encodes its
minimum hash like a floating-point number: the number of leading zeros plus one, followed by the
mantissa bits after the first set bit. The register of an empty bucket is 0.
"""

import numpy as np
import pyarrow as pa
import xxhash

from cowatch.llm.batches import tokenize_lowercase, lengths_to_offsets

BUCKET_BITS, MANTISSA_BITS = 7, 10
NUM_BUCKETS = 1 << BUCKET_BITS
# Probability of a random register collision between two large sets of equal size, times 2 ** MANTISSA_BITS.
COLLISION_CONSTANT = 0.169919487
# The order in which each empty bucket probes the other buckets for a value before LSH banding.
DENSIFICATION_ORDER = np.argsort(
    np.random.RandomState(0).random_sample((NUM_BUCKETS, NUM_BUCKETS)), axis=0
)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(32))


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `width` lowercased words.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    vocab, word_ids, lengths = tokenize_lowercase(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )
    padding = np.maximum(width - lengths, 0) * (lengths > 0)
    padded_hashes = np.insert(
        word_hashes[word_ids], np.repeat(lengths.cumsum(), padding), 0
    )
    shingles = np.zeros(max(len(padded_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles = _mix_hashes(
            shingles + padded_hashes[offset : offset + len(shingles)]
        )
    counts = np.maximum(lengths + padding - width + 1, 0)
    return [
        _sorted_unique(shingles[start:][:count])
        for start, count in zip(lengths_to_offsets(lengths + padding), counts)
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def compute_registers(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each sorted set of hashes."""
    hashes = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    register_indices = set_indices * NUM_BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    normalized_minima = (
        (hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(11)) | np.uint64(1)
    ) / 2.0**53
    mantissa, exponent = np.frexp(normalized_minima)
    registers = np.zeros(len(shingle_sets) * NUM_BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = np.floor(
        np.ldexp((1 - exponent) + (2 * mantissa - 1), MANTISSA_BITS)
    )
    return registers.reshape(-1, NUM_BUCKETS)


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of `band_size` registers to a signed 64-bit key. Sketches must be non-empty.

    Each empty bucket is densified from the first non-empty bucket in its own random probe order
    (Shrivastava, 2017), so short texts collide as often as long texts of the same similarity.
    """
    tagged = np.where(
        registers > 0,
        registers + (np.arange(NUM_BUCKETS, dtype=np.uint64) << np.uint64(16)),
        np.uint64(0),
    )
    densified = tagged.copy()
    rows, buckets = np.nonzero(registers == 0)
    for probe_buckets in DENSIFICATION_ORDER:
        densified[rows, buckets] = fill_values = tagged[rows, probe_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    num_bands = NUM_BUCKETS // band_size
    keys = _mix_hashes(np.arange(1, num_bands + 1, dtype=np.uint64))
    for position in range(band_size):
        keys = _mix_hashes(
            keys + densified[:, position * num_bands : (position + 1) * num_bands]
        )
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of non-empty sets and the number of buckets it is based on.

    `left` and `right` are rows of registers. The estimate is corrected for expected random register collisions.
    """
    both_filled = (left > 0) & (right > 0)
    union_count = ((left > 0) | (right > 0)).sum(axis=-1)
    size_balance = (
        4.0 * left_size * right_size / np.square(1.0 * left_size + right_size)
    )
    expected_collisions = (
        both_filled.sum(axis=-1) * size_balance * COLLISION_CONSTANT / 2**MANTISSA_BITS
    )
    return (
        (both_filled & (left == right)).sum(axis=-1) - expected_collisions
    ) / union_count, union_count
