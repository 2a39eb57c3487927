"""Vectorised byte-pair encoding (BPE) merges over a batch of words.

The words are concatenated into one symbol array, each terminated by a separator. Each round finds the lowest pair rank
in every word, merges pairs of that rank from left to right, and compacts the array. Words with no mergeable pair are
excluded from later rounds. The result matches sequential BPE, which always merges the leftmost lowest-ranked pair.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from nearlab.llm.tasks import lengths_to_bounds, expand_ranges

BLOCK_SYMBOLS = 64

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Lookup from symbol pairs to merged pieces. Higher-scoring pieces merge first; equal scores share a rank."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        self._separator = len(scores)
        merge_rules = [
            (ids[piece[:split]], ids[piece[split:]], merged)
            for piece, merged in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        left, right, merged = np.array(merge_rules, np.int32).reshape(-1, 3).T
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._pairs = pd.Index(self._key(left, right))
        # Append sentinels for unmergeable pairs, whose lookup returns index -1.
        self._merged = np.append(merged, self._separator).astype(np.int32)
        self._ranks = np.append(ranks[merged], _NO_RANK).astype(np.int32)

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words delimited by `bounds` and return their piece ids and new bounds. Words must be non-empty.

        Merging is quadratic in word length, so long words are split into blocks. The result is exact if the two pieces
        at each block boundary are unchanged when re-merged as a standalone word. Boundaries that fail this check are
        removed, along with more of the following ones on each retry, and the combined blocks are merged again.
        """
        n_blocks = -(-np.diff(bounds) // BLOCK_SYMBOLS)
        block_idx = expand_ranges(np.zeros_like(n_blocks), n_blocks)
        offsets = np.append(
            bounds[:-1].repeat(n_blocks) + block_idx * BLOCK_SYMBOLS, len(symbols)
        )
        # Each piece id is stored at the index of its first symbol; all other positions hold the separator.
        pieces = self._rounds(symbols, np.diff(offsets))
        is_internal = np.append(block_idx > 0, False)
        n_to_drop = 1
        while len(
            invalid := np.flatnonzero(is_internal)[
                ~self._seams_hold(symbols, pieces, offsets[is_internal])
            ]
        ):
            drop_mask = np.zeros(len(offsets), bool)
            drop_mask[
                expand_ranges(
                    invalid,
                    np.minimum(n_to_drop, np.diff(invalid, append=len(offsets))),
                )
            ] = True
            keep_idx = np.flatnonzero(~(drop_mask & is_internal))
            offsets = offsets[keep_idx]
            is_internal = is_internal[keep_idx]
            is_combined = np.diff(keep_idx) > 1
            n_to_drop = 2 * n_to_drop
            retry_idx = expand_ranges(
                offsets[:-1][is_combined], np.diff(offsets)[is_combined]
            )
            pieces[retry_idx] = self._rounds(
                symbols[retry_idx], np.diff(offsets)[is_combined]
            )
        starts = np.flatnonzero(pieces != self._separator)
        return pieces[starts], starts.searchsorted(bounds)

    def _seams_hold(
        self, symbols: np.ndarray, pieces: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        if not len(boundaries):
            return np.zeros(0, bool)
        starts = np.append(np.flatnonzero(pieces != self._separator), len(pieces))
        right_idx = starts.searchsorted(boundaries)
        lengths = starts[right_idx + 1] - starts[right_idx - 1]
        window_idx = expand_ranges(starts[right_idx - 1], lengths)
        is_unchanged = self._rounds(symbols[window_idx], lengths) == pieces[window_idx]
        return np.logical_and.reduceat(is_unchanged, lengths_to_bounds(lengths)[:-1])

    def _rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge words of the given lengths. Return the piece id starting at each symbol, or the separator if none."""
        ends = np.cumsum(lengths)
        pieces = np.full(len(symbols) + 1, self._separator, np.int32)
        active = np.insert(symbols, ends, self._separator)
        source_idx = np.insert(
            np.arange(len(symbols), dtype=np.int32), ends, len(symbols)
        )
        ranks = self._rank(active, np.roll(active, -1))
        sizes = lengths + 1
        while len(active):
            starts = lengths_to_bounds(sizes)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_RANK
            keep_mask = can_merge.repeat(sizes)
            finished_idx = np.flatnonzero(~keep_mask)
            pieces[source_idx[finished_idx]] = active[finished_idx]

            pos, word_idx = self._leftmost(
                active,
                ranks,
                np.flatnonzero(keep_mask & (ranks == min_ranks.repeat(sizes))),
                starts,
            )
            active[pos], keep_mask[pos + 1] = (
                self._merged[self._find(active[pos], active[pos + 1])],
                False,
            )
            keep_idx = np.flatnonzero(keep_mask)
            pos -= np.arange(len(pos)) + np.cumsum(sizes * ~can_merge)[word_idx]
            active = active[keep_idx]
            source_idx = source_idx[keep_idx]
            ranks = ranks[keep_idx]
            sizes = (sizes - np.bincount(word_idx, minlength=len(sizes)))[can_merge]
            ranks[pos - 1], ranks[pos] = self._rank(
                active[pos - 1], active[pos]
            ), self._rank(active[pos], active[pos + 1])
        return pieces[:-1]

    def _leftmost(
        self,
        active: np.ndarray,
        ranks: np.ndarray,
        candidates: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and word indices of the lowest-ranked `candidates` that can merge in the same round.

        Every other pair in an overlapping run is selected. A merge may create a new pair of equal or lower rank. That
        pair takes priority, so candidates to its right in the same word are deferred to a later round.
        """
        is_run_start = np.diff(candidates, prepend=-2) > 1
        candidates = candidates[
            (candidates - np.maximum.accumulate(candidates * is_run_start)) % 2 == 0
        ]
        word_idx = starts.searchsorted(candidates, "right") - 1
        non_final_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        pos = candidates[non_final_idx]
        merged = self._merged[self._find(active[pos], active[pos + 1])]
        left = np.where(
            np.diff(pos, prepend=-3) == 2, np.roll(merged, 1), active[pos - 1]
        )
        has_priority = (
            np.minimum(self._rank(left, merged), self._rank(merged, active[pos + 2]))
            <= ranks[pos]
        )
        deferred_word_idx = np.full(len(candidates), -1)
        deferred_word_idx[non_final_idx[has_priority] + 1] = word_idx[
            non_final_idx[has_priority]
        ]
        can_merge = np.maximum.accumulate(deferred_word_idx) < word_idx
        return candidates[can_merge], word_idx[can_merge]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._find(left, right)]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(self._key(left, right))

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._separator + 1) + right
