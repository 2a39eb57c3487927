"""b-bit MinHash signatures and multi-index hashing keys for finding signatures within a Hamming distance."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations

import numpy as np

SYMBOL_DTYPE = np.dtype("<u2")

_SHINGLES_PER_CHUNK = 2048
_ROWS_PER_CHUNK = 64


@dataclass(frozen=True)
class MinHash:
    """Similarity and signature index settings for near-duplicate detection.

    A signature has `chunks * chunk_size` symbols, each 16 bits of one minimum hash. The Hamming distance between two
    signatures is the number of differing symbols. Within `radius`, the pigeonhole principle guarantees a chunk with at
    most `chunk_errors` mismatches. Each chunk is indexed once per way of omitting that many symbols, so such a pair
    always shares a key. Most pairs slightly beyond the radius also share one; see `miss_chance`.
    """

    shingle_words: int = 5
    similarity_pct: int = 75
    chunks: int = 16
    chunk_size: int = 6
    chunk_errors: int = 1
    screen_miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.chunks) < 1
            or not 0 <= self.chunk_errors < self.chunk_size
        ):
            raise ValueError(
                "shingles and signatures must not be empty, and a chunk needs more symbols than errors"
            )
        if not 0 < self.similarity_pct <= 100:
            raise ValueError("similarity_pct must be from 1 to 100")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which the index is guaranteed to find every pair."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def screen(self) -> int:
        """The prefilter distance above which a pair is too unlikely to be similar to justify comparing its sets."""
        cdf = binomial_cdf(self.length, 1 - self.similarity_pct / 100)
        return max(
            self.radius,
            sum(probability < 1 - self.screen_miss_chance for probability in cdf),
        )

    def miss_chance(self, similarity: float) -> float:
        """Return an upper bound on the false negative rate of the index and prefilter at this Jaccard similarity."""
        p_chunk_match = binomial_cdf(self.chunk_size, 1 - similarity)[self.chunk_errors]
        return (
            (1 - p_chunk_match) ** self.chunks
            + 1
            - binomial_cdf(self.length, 1 - similarity)[self.screen]
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature of a set of 64-bit shingle hashes."""
        hashes = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(self.length, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
            permuted = (
                self._multipliers[:, None] * hashes[start : start + _SHINGLES_PER_CHUNK]
            )
            min_hashes = np.minimum(min_hashes, permuted.min(axis=1))
        # The high bits of a minimum hash are mostly zero, so rehash it before taking the top 16.
        return (min_hashes * self._multipliers >> 16).astype(SYMBOL_DTYPE)

    def unpack(self, serialized: list[bytes]) -> np.ndarray:
        """Deserialize signatures into a matrix with one row per signature."""
        return np.frombuffer(b"".join(serialized), SYMBOL_DTYPE).reshape(
            -1, self.length
        )

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's 64-bit index keys, one per chunk and combination of omitted symbols."""
        chunks = np.arange(self.length).reshape(self.chunks, self.chunk_size)
        positions = np.array(
            [
                subset
                for chunk in chunks
                for subset in combinations(chunk, len(chunk) - self.chunk_errors)
            ]
        )
        weights = np.random.default_rng([self.seed, 1]).integers(
            2**64, size=positions.shape, dtype=np.uint64
        )
        return (signatures[:, positions] * weights).sum(axis=2).view(np.int64)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng([self.seed, 0]).integers(
                2**32, size=self.length, dtype=np.uint32
            )
            | 1
        )


def hamming_distances(signatures: np.ndarray) -> np.ndarray:
    """Return the square matrix of pairwise Hamming distances between rows."""
    symbols = np.ascontiguousarray(signatures.T)
    blocks = (
        symbols[:, start : start + _ROWS_PER_CHUNK]
        for start in range(0, len(signatures), _ROWS_PER_CHUNK)
    )
    return np.concatenate(
        [
            (block[:, :, None] != symbols[:, None, :]).sum(0, np.uint16)
            for block in blocks
        ]
    )


def binomial_cdf(trials: int, p: float) -> list[float]:
    """Return the binomial CDF for 0 to `trials` successes with success probability `p`."""
    return list(
        accumulate(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(trials + 1)
        )
    )
