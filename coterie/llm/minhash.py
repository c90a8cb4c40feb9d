"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-bit minwise hashing", 2010)."""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from coterie.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sorted_unique,
    span_hashes,
)
from coterie.llm.text import split_words

_SHINGLES_PER_BATCH = 512

Counts = np.ndarray | Column | int


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash sketching parameters for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms one shingle; A-Z are lowercased.
        percent: Minimum Jaccard similarity, in percent, for two shingle sets to be near duplicates.
        permutations: Number of MinHash values per sketch. Must be a multiple of 64.
        bits: Number of low bits of each MinHash value stored in the packed signature.
        miss_rate: Allowed false negative rate for a pair exactly at the threshold, applied
            separately to LSH banding and to the similarity estimate. More similar pairs are missed
            far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.permutations < 64 or self.permutations % 64:
            raise ValueError(
                f"permutations must be a multiple of 64, got {self.permutations}"
            )
        if not (
            0 < self.percent <= 100 and 0 < self.bits <= 32 and self.shingle_words > 0
        ):
            raise ValueError(
                f"percent, bits or shingle_words is out of range in {self}"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that ``miss_rate`` allows, which minimizes candidates."""

        def miss_probability(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (self.permutations // rows)

        row_counts = range(1, self.permutations + 1)
        return max(
            (rows for rows in row_counts if miss_probability(rows) <= self.miss_rate),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair is verified exactly."""
        n = self.permutations
        p_mismatch = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        if not p_mismatch:
            return self.similarity(0)

        def binomial_pmf(k: int) -> float:
            log_comb = math.log(math.comb(n, k))
            return math.exp(
                log_comb + k * math.log(p_mismatch) + (n - k) * math.log1p(-p_mismatch)
            )

        cdf = accumulate(map(binomial_pmf, range(n)))
        return self.similarity(sum(p < 1 - self.miss_rate for p in cdf))

    def similarity(self, n_mismatches: Counts):
        """Estimate Jaccard similarity from the mismatch count, correcting for random collisions."""
        return 1 - n_mismatches / (self.permutations * (1 - 2.0**-self.bits))

    def links(self, overlap: Counts, size: Counts, other_size: Counts):
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def largest_partner(self, overlap: Counts, size: Counts):
        """Return the maximum size of a set that can match one of ``size`` with this ``overlap``."""
        return (100 + self.percent) * overlap / self.percent - size

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Requires at least one text."""
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = span_hashes(words.hashes, starts, np.repeat(widths, counts)).view(
            np.int64
        )
        return [
            sorted_unique(shingles)
            for shingles in np.split(hashes, lengths_to_offsets(counts)[1:-1])
        ]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum per permutation, rehashed so that its low bits are uniform."""
        seeds = splitmix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        minima = np.full((len(shingle_sets), self.permutations), 2**32 - 1, np.uint32)
        for running_min, shingles in zip(minima, shingle_sets):
            odd_hashes = (shingles.astype(np.uint32) | np.uint32(1))[:, None]
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                permuted = odd_hashes[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(running_min, permuted.min(axis=0), out=running_min)
        return splitmix64(minima + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Keys are distinct across bands."""
        rows = self.band_rows
        bands = minima[:, : self.permutations // rows * rows].reshape(
            len(minima), -1, rows
        )
        return bands.sum(axis=2).view(np.int64)

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack minima into signatures of 64-bit words, one bit plane at a time, lowest bit first."""
        bit_planes = [
            (minima >> np.uint64(bit)).astype(np.uint8) & 1 for bit in range(self.bits)
        ]
        return np.packbits(np.hstack(bit_planes), axis=1).view(np.int64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the similarity of one packed signature to each of ``others``."""
        xor_words = (others ^ signature).view(np.uint64)
        bit_planes = xor_words.reshape(-1, self.bits, self.permutations // 64)
        return self.similarity(
            np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(axis=1)
        )

    def estimate_column(self, signature: Column, other: Column) -> Column:
        """Estimate the similarity between two columns of packed signatures."""
        plane_width = self.permutations // 64
        xor_words = [
            signature[i].bitwiseXOR(other[i]) for i in range(plane_width * self.bits)
        ]
        mismatches = [
            reduce(lambda a, b: a.bitwiseOR(b), xor_words[i::plane_width])
            for i in range(plane_width)
        ]
        return self.similarity(sum(map(F.bit_count, mismatches)))
