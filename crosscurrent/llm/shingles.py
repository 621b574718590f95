"""Word shingle sets, and the MinHash LSH keys and parity sketches used to match them."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crosscurrent.llm.words import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words, and a text without words yields none.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text to complete short shingles and keep shingles from crossing text boundaries.
    starts = lengths_to_offsets(words.lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = word_hashes[words.values]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    sets = []
    for start, n_words in zip(starts.tolist(), words.lengths.tolist()):
        shingles = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    """Return whether the Jaccard similarity of two full sets is at least ``threshold``, using exact arithmetic."""
    n_shared = len(np.intersect1d(left, right, assume_unique=True))
    return (
        n_shared * threshold.denominator
        >= threshold.numerator * (len(left) + len(right) - n_shared)
        > 0
    )


class Banding(NamedTuple):
    """LSH banding with ``n_halves`` half-bands of ``half_size`` minhashes. Each pair of half-bands keys a hash table.

    Standard banding needs ``2 * half_size`` minhashes per table; here the number of minhashes grows with the
    square root of the number of tables.
    """

    n_halves: int
    half_size: int

    @classmethod
    def tuned(
        cls, threshold: float, max_miss_rate: float, half_size: int = 3
    ) -> "Banding":
        """Return the smallest banding whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
        banding = cls(2, half_size)
        while banding.miss_rate(threshold) > max_miss_rate:
            banding = cls(banding.n_halves + 1, half_size)
        return banding

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets match in fewer than two half-bands, and so collide in no table."""
        p_match = similarity**self.half_size
        return (1 - p_match) ** self.n_halves + self.n_halves * p_match * (
            1 - p_match
        ) ** (self.n_halves - 1)

    def half_keys(self, sets: list[np.ndarray], seed: int) -> Ragged:
        """Compute one 64-bit key per set and half-band. Empty sets have no keys."""
        sizes = np.array([len(members) for members in sets])
        members = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            np.random.default_rng(seed).integers(
                1 << 32, size=tuple(self), dtype=np.uint32
            )
            | 1
        )
        keys = np.tile(np.arange(self.n_halves, dtype=np.uint64), (len(starts), 1))
        for half, half_multipliers in enumerate(multipliers):
            for multiplier in half_multipliers:
                keys[:, half] = keys[:, half] * _HASH_MULTIPLIER + np.minimum.reduceat(
                    members * multiplier, starts
                )
        return Ragged(
            keys.view(np.int64).ravel(), lengths_to_offsets((sizes > 0) * self.n_halves)
        )


def parity_sketch(members: np.ndarray) -> bytes:
    """Return a bitmap of the hash buckets with an odd member count, using at least two buckets per member."""
    n_buckets = max(2 << len(members).bit_length(), 1024)
    counts = np.bincount(
        (members & np.uint64(n_buckets - 1)).view(np.int64), minlength=n_buckets
    )
    return np.packbits(counts & 1, bitorder="little").tobytes()


class Sketch(NamedTuple):
    """A set's size and parity sketch, used to prune most dissimilar pairs with no false negatives."""

    size: int
    n_cells: int
    bits: int

    @classmethod
    def read(cls, size: int, sketch: bytes) -> "Sketch":
        return cls(size, 8 * len(sketch), int.from_bytes(sketch, "little"))

    def least_difference(self, other: "Sketch") -> int:
        """Return a lower bound on the symmetric difference size. Each differing bit implies an unshared member."""
        (size, n_buckets, bits), (larger_size, larger_n_buckets, larger_bits) = (
            (self, other) if self.size <= other.size else (other, self)
        )
        while larger_n_buckets > n_buckets:
            larger_n_buckets //= 2
            larger_bits = (larger_bits >> larger_n_buckets) ^ (
                larger_bits & ((1 << larger_n_buckets) - 1)
            )
        return max(larger_size - size, (bits ^ larger_bits).bit_count())
