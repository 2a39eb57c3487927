"""Feature extraction for the quality classifier: text statistics for the labellers, hashed features for the scorer."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from nearlab.llm.tasks import flat_bytes, run_bounds
from nearlab.llm.words import WordIndex, count_shingles, hash_strings

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    au dans de des du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

# A symbol is any character other than a letter, a digit or standard sentence punctuation.
_SYMBOL_PATTERN = r"""[^\pL\pM\pN.,:;?'’"“”()\-。，、：；？「」（）]"""
# Scripts written without spaces are split into segments of roughly their typical word length.
_UNSPACED_WORD_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}ー]{1,2}[。，、：；？！」）]*|[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]{5})"
# The shape of a word is the set of these patterns that it matches.
_WORD_TRAIT_PATTERNS = {
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "letterless": r"^[^\pL\pN]+$",
    "decorated": _SYMBOL_PATTERN + "{2}",
    "numeric": r"\pN",
    "sentence_end": r"[.!?]$",
}
# Restricted to ASCII because some languages have legitimately long words.
_OVERLONG_WORD_PATTERN = r"^[!-~]{40,}$"
# Fast path: most words are short, alphabetic and end in lower case, so they cannot match any pattern above.
_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]{0,30}[a-zß-öø-ÿ],?$"
# Bytes are reduced to their low five bits, which makes letters case-insensitive and maps a space to 0.
_LETTERS = 32
_LATIN_BYTES_PER_CHAR = 1.3
# Thermometer encoding: a signal sets one feature for each threshold it reaches.
_LEVELS = np.linspace(0.1, 0.9, 9) ** 2
_LEVEL_VALUE = 0.5


class TextBatch:
    """Bag-of-words representation of a batch of texts. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts.fill_null("")
        self._words = WordIndex.of(
            pc.replace_substring_regex(self._texts, _UNSPACED_WORD_PATTERN, r"\1 ")
        )
        self.n_words, self.n_bytes = (
            self._words.counts,
            pc.binary_length(self._texts).to_numpy(),
        )
        row_word_keys = np.sort(self._words.rows << 32 | self._words.codes)
        bounds = run_bounds(row_word_keys)
        self._rows, self._codes = np.divmod(row_word_keys[bounds[:-1]], 1 << 32)
        self._shares = np.diff(bounds) / self.n_words[self._rows]
        vocabulary = self._words.vocabulary
        self._lower = pc.utf8_lower(vocabulary)
        self._unusual_codes = np.flatnonzero(
            ~pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN).to_numpy(False)
        )
        self._unusual = vocabulary.take(self._unusual_codes)
        self._traits = {
            name: self._search(pc.match_substring_regex, pattern)
            for name, pattern in _WORD_TRAIT_PATTERNS.items()
        }

    @cached_property
    def signals(self) -> dict[str, np.ndarray]:
        """Quality signals over each full text, mostly in [0, 1]. Latin-only signals are NaN for other scripts."""
        vocabulary = self._words.vocabulary
        n_words = np.maximum(self.n_words, 1)
        lengths = pc.utf8_length(vocabulary).to_numpy()
        mean_word_length = np.maximum(self._mean(lengths), 1)
        is_overlong = self._search(pc.match_substring_regex, _OVERLONG_WORD_PATTERN)
        top_word_ratio = np.zeros(len(n_words))
        np.maximum.at(top_word_ratio, self._rows, self._shares)
        rows, codes = self._words.rows, self._words.codes
        repeats_previous = (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
        n_distinct = np.maximum(np.bincount(self._rows, minlength=len(n_words)), 1)
        n_trigrams = np.maximum(count_shingles(self._words, 3), 1)
        compress = zstandard.ZstdCompressor(level=1).compress
        encoded = self._texts.cast(pa.large_binary())
        is_latin = (
            self.n_bytes
            <= _LATIN_BYTES_PER_CHAR * pc.utf8_length(self._texts).to_numpy()
        )
        stop_word_ratio = self._mean(
            pc.is_in(self._lower, pa.array(STOP_WORDS)).to_numpy(False)
        )
        latin_signals = {"stop_words": stop_word_ratio, **self._letter_signals()}
        return {
            "symbols": self._mean(
                self._search(pc.count_substring_regex, _SYMBOL_PATTERN)
            )
            / mean_word_length,
            "shouted_words": self._mean(self._traits["shouted"]),
            "letterless_words": self._mean(self._traits["letterless"]),
            "decorated_words": self._mean(self._traits["decorated"]),
            "top_word": top_word_ratio,
            "stuttered_words": np.bincount(rows[1:], repeats_previous, len(n_words))
            / n_words,
            "word_poverty": np.sqrt(n_words) / n_distinct,
            "repeated_words": 1 - n_distinct / n_words,
            "repeated_phrases": 1 - n_trigrams / np.maximum(n_words - 2, 1),
            "compressed_size": np.array(
                [len(compress(raw)) / max(len(raw), 1) for raw in encoded.to_pylist()]
            ),
            "digits": self._mean(self._search(pc.count_substring_regex, "[0-9]"))
            / mean_word_length,
            "overlong_words": self._mean(lengths * is_overlong) / mean_word_length,
            **{
                name: np.where(is_latin, signal, np.nan)
                for name, signal in latin_signals.items()
            },
        }

    def hashed_features(
        self, n_buckets: int, n_reject_votes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in COO format, as (rows, buckets, values).

        The features are lower-cased words, letter bigrams, word shapes, signal levels, and the number of labellers
        voting to reject. The vote count generalises to kinds of low-quality text too rare to be in the training set.
        """
        n_shapes, (rows, bigrams, counts) = (
            2 ** len(_WORD_TRAIT_PATTERNS),
            self._letter_pairs,
        )
        blocks = [
            (self._rows, hash_strings(self._lower)[self._codes], np.sqrt(self._shares)),
            (
                rows,
                _hash_indexed_features("pair", _LETTERS**2)[bigrams],
                np.sqrt(counts / self.n_bytes[rows]),
            ),
        ]

        shapes = sum(
            has_trait << bit for bit, has_trait in enumerate(self._traits.values())
        )
        shape_freqs = np.bincount(
            self._rows * n_shapes + shapes[self._codes], self._shares
        )
        rows, shape = np.divmod(present := np.flatnonzero(shape_freqs), n_shapes)
        blocks.append(
            (
                rows,
                _hash_indexed_features("shape", n_shapes)[shape],
                np.sqrt(shape_freqs[present]),
            )
        )

        for name, signal in self.signals.items():
            rows, level = np.nonzero(signal[:, None] >= _LEVELS)
            blocks.append(
                (
                    rows,
                    _hash_indexed_features(name, len(_LEVELS))[level],
                    np.full(len(rows), _LEVEL_VALUE),
                )
            )
        rows, level = np.nonzero(n_reject_votes[:, None] > np.arange(len(self.signals)))
        blocks.append(
            (
                rows,
                _hash_indexed_features("objection", len(self.signals))[level],
                np.ones(len(rows)),
            )
        )
        rows, hashes, values = map(np.concatenate, zip(*blocks))
        return rows, (hashes % n_buckets).astype(np.int64), values

    @cached_property
    def _letter_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte bigram counts per text, as (rows, bigrams, counts). Each text has an implicit leading space."""
        data, bounds = flat_bytes(self._texts)
        letters = (data & (_LETTERS - 1)).astype(np.uint16)
        previous = np.roll(letters, 1)
        previous[bounds[:-1][self.n_bytes > 0]] = 0
        keys = previous * _LETTERS + letters
        bigrams = []
        counts = []
        for start, end in pairwise(bounds.tolist()):
            histogram = np.bincount(keys[start:end])
            bigrams.append((histogram > 0).nonzero()[0])
            counts.append(histogram[bigrams[-1]])
        return (
            np.arange(len(bigrams)).repeat(list(map(len, bigrams))),
            np.concatenate(bigrams),
            np.concatenate(counts),
        )

    def _letter_signals(self) -> dict[str, np.ndarray]:
        """Measure the skew of letter and bigram frequencies, which distinguishes natural language from noise."""
        (rows, bigrams, counts), n_texts = self._letter_pairs, len(self.n_bytes)
        letters = np.bincount(
            rows * _LETTERS + bigrams % _LETTERS, counts, n_texts * _LETTERS
        ).reshape(-1, _LETTERS)
        non_space = letters[:, 1:]
        n_non_space = letters[:, 1:].sum(axis=1)
        p_same_non_space = _collision_probability(
            (non_space * (non_space - 1)).sum(axis=1), n_non_space
        )
        p_same_letter = _collision_probability(
            (letters * (letters - 1)).sum(axis=1), self.n_bytes
        )
        p_same_bigram = _collision_probability(
            np.bincount(rows, counts * (counts - 1), n_texts), self.n_bytes
        )
        return {
            "top_letter": non_space.max(axis=1) / np.maximum(n_non_space, 1),
            "even_letters": 1
            / (p_same_non_space * np.maximum((non_space > 0).sum(axis=1), 1)),
            "free_letter_order": p_same_letter**2 / p_same_bigram,
        }

    def _search(
        self, kernel: Callable[[pa.Array, str], pa.Array], pattern: str
    ) -> np.ndarray:
        """Apply a regex kernel to each distinct word. Plain words are skipped, so `pattern` must never match them."""
        matches = np.zeros(len(self._words.vocabulary), np.int64)
        matches[self._unusual_codes] = kernel(self._unusual, pattern).to_numpy(False)
        return matches

    def _mean(self, per_word: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._shares * per_word[self._codes], len(self.n_words)
        )


def _collision_probability(equal_pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the probability that two of `n` items drawn without replacement are equal, clamped to stay above 0."""
    return np.maximum(equal_pairs, 1) / np.maximum(n * (n - 1.0), 1)


def _hash_indexed_features(name: str, count: int) -> np.ndarray:
    # The space prevents these feature names from colliding with words.
    return hash_strings(pa.array([f"{name} {index}" for index in range(count)]))
