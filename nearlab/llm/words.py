"""Dictionary-encoded words for a batch of texts, so that per-word computations run once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class WordIndex:
    """The distinct words, each occurrence's vocabulary index (`codes`) and text index (`rows`), and words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordIndex:
        """Build an index by splitting texts on ASCII whitespace. Null texts have no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.not_equal(word_lists.flatten(), "")
        dict_array = word_lists.flatten().filter(is_nonempty).dictionary_encode()
        rows = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        return cls(
            dict_array.dictionary,
            dict_array.indices.to_numpy(),
            rows,
            np.bincount(rows, minlength=len(texts)),
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def shingle_sets(words: WordIndex, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `size`-word shingles.

    A text with at least one but fewer than `size` words produces a single shingle.
    """
    return _build_shingle_sets(words, size, hash_strings(words.vocabulary))


def count_shingles(words: WordIndex, size: int) -> np.ndarray:
    """Count distinct shingles per text. The sets are local to the batch, so random values can replace word hashes."""
    random_hashes = np.random.default_rng(0).integers(
        2**64, size=len(words.vocabulary), dtype=np.uint64
    )
    return np.fromiter(
        map(len, _build_shingle_sets(words, size, random_hashes)), np.int64
    )


def _build_shingle_sets(
    words: WordIndex, size: int, word_hashes: np.ndarray
) -> list[np.ndarray]:
    # Zero padding prevents shingles from spanning texts and completes the single shingle of a short text.
    padded = np.zeros(len(words.codes) + (len(words.counts) + 1) * size, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * size] = word_hashes[words.codes]
    shingles = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        shingles += padded[offset : offset - size] * np.uint64(
            xxhash.xxh3_64_intdigest(b"", offset) | 1
        )
    starts = np.cumsum(words.counts + size) - words.counts - size
    lengths = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    return [
        _distinct(shingles[start : start + length])
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
