"""An Aho-Corasick automaton over word ids, stored in flat arrays using about 35 bytes per indexed word.

The patterns are all word n-grams of the indexed texts. Because they overlap, the trie is stored implicitly. A state is
a word sequence, identified by the position of its first occurrence and its depth (length). The default transition is
the next word of that occurrence, so only branches need explicit edges: at most one per position. The failure link drops
the first word by moving to the next position, then following parent links to the suffix's first occurrence if needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from nearlab.llm.tasks import lengths_to_bounds, expand_ranges

# In a stream of word ids, marks an out-of-vocabulary word or the end of a text.
SEPARATOR_ID = -1

_DEPTH_SENTINEL = np.iinfo(np.uint8).max
_LANE_WORDS = 96


@dataclass(frozen=True)
class Automaton:
    """N-gram matcher. `words` holds the texts' word ids with separators, and `first_places` holds the root transitions.

    For each position, `fork_depths` is the smallest depth at which its sequence has no earlier occurrence, `parents` is
    the first occurrence of the prefix one word shorter, and `shortest` is the minimum length of a pattern ending there.
    """

    window: int
    words: np.ndarray
    first_places: np.ndarray
    fork_depths: np.ndarray
    parents: np.ndarray
    shortest: np.ndarray
    edges: np.ndarray
    edge_places: np.ndarray
    patterns: np.ndarray
    pattern_texts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, lengths: np.ndarray, window: int) -> Automaton:
        """Build from densely numbered word `ids` and text `lengths`. A text shorter than `window` is one pattern."""
        if not 0 < window < _DEPTH_SENTINEL:
            raise ValueError(
                f"a window must have from 1 to {_DEPTH_SENTINEL - 1} words"
            )
        words = np.insert(ids, np.cumsum(lengths), SEPARATOR_ID)
        starts = lengths_to_bounds(lengths + 1)
        positions = np.arange(len(words), dtype=np.int32)
        n_ids = ids.max(initial=0) + 1
        remaining = (starts[1:] - 1).astype(np.int32).repeat(lengths + 1) - positions
        root_edges = np.full(n_ids, len(words), np.int32)
        np.minimum.at(root_edges, ids, positions[remaining > 0])

        # At each depth, `canonical` maps a position to the first occurrence of the same word sequence.
        canonical = np.where(remaining > 0, root_edges[words], positions)
        duplicates = positions[canonical != positions]
        parents = canonical.copy()
        fork_depths = np.where(
            canonical == positions, np.uint8(1), np.uint8(_DEPTH_SENTINEL)
        )
        shortest = np.full(len(words), _DEPTH_SENTINEL, np.uint8)
        edges = []
        patterns = []
        for depth in range(1, window + 1):
            pattern_starts = (
                positions[remaining >= window]
                if depth == window
                else starts[:-1][lengths == depth]
            )
            patterns.append(
                (
                    _encode_state(canonical[pattern_starts], depth),
                    (starts.searchsorted(pattern_starts, "right") - 1).astype(np.int32),
                )
            )
            ends = (
                positions[
                    np.isin(canonical, canonical[pattern_starts], kind="table")
                    & (remaining >= depth)
                ]
                + depth
                - 1
            )
            shortest[ends] = np.minimum(shortest[ends], depth)

            duplicates = duplicates[(remaining[duplicates] > depth) & (depth < window)]
            mismatches = duplicates[
                words[duplicates + depth] != words[canonical[duplicates] + depth]
            ]
            edge_keys = (
                _encode_state(canonical[mismatches], depth) * n_ids
                + words[mismatches + depth]
            )
            edge_keys, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            branches = mismatches[first_idx]
            edges.append((edge_keys, branches))
            parents[branches], fork_depths[branches] = canonical[branches], depth + 1
            canonical[mismatches] = branches[inverse_idx]
            duplicates = duplicates[canonical[duplicates] != duplicates]
        parents = np.where(fork_depths == _DEPTH_SENTINEL, canonical, parents)
        return cls(
            window,
            words,
            root_edges,
            fork_depths,
            parents,
            shortest,
            *_build_sorted_table(edges),
            *_build_sorted_table(patterns),
        )

    def matches(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, exclusive end index and pattern key of every match in a stream of word ids."""
        positions, depths = self._run(stream)
        ends = np.flatnonzero(depths)
        results = [np.zeros((3, 0), np.int64)]
        positions, depths = positions[ends], depths[ends]
        shortest = self.shortest[positions + depths - 1]
        while len(active := np.flatnonzero(shortest <= depths)):
            ends = ends[active]
            shortest = shortest[active]
            states = _encode_state(positions[active], depths[active])
            results.append(
                np.stack([ends + 1 - depths[active], ends + 1, states])[
                    :, _find(self.patterns, states) >= 0
                ]
            )
            positions, depths = self._fail(positions[active], depths[active])
        return tuple(np.hstack(results))

    def texts_with(self, patterns: np.ndarray) -> np.ndarray:
        """Return the indices of the texts that contain any of the given patterns."""
        starts, ends = (
            self.patterns.searchsorted(np.unique(patterns), side)
            for side in ("left", "right")
        )
        return np.unique(self.pattern_texts[expand_ranges(starts, ends - starts)])

    def _run(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the automaton state after each word.

        A state depends only on the last `window` words, so the scan is vectorised by splitting the stream into lanes,
        each overlapping the previous one by `window` words.
        """
        n_lanes = len(stream) // _LANE_WORDS + 1
        padded = np.full(self.window + n_lanes * _LANE_WORDS, SEPARATOR_ID, np.int32)
        padded[self.window :][: len(stream)] = stream
        states = np.zeros((self.window + _LANE_WORDS + 1, 2, n_lanes), np.int32)
        for step in range(self.window + _LANE_WORDS):
            states[step + 1] = self._advance(
                *states[step], padded[step::_LANE_WORDS][:n_lanes].copy()
            )
        return tuple(
            states[self.window + 1 :]
            .transpose(1, 2, 0)
            .reshape(2, -1)[:, : len(stream)]
        )

    def _advance(
        self, positions: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure links until a transition matches the word, falling back to the root transitions."""
        next_positions = self.first_places[words]
        next_depths = (words != SEPARATOR_ID).astype(np.int32)
        lanes = np.flatnonzero(next_depths * depths)
        positions = positions[lanes]
        depths = depths[lanes]
        while len(lanes):
            word = words[lanes]
            edge_idx = _find(
                self.edges,
                _encode_state(positions, depths) * len(self.first_places) + word,
            )
            has_edge = edge_idx >= 0
            matches_default = (self.words[positions + depths] == word) & (
                depths < self.window
            )
            positions[has_edge] = self.edge_places[edge_idx[has_edge]]
            matched = has_edge | matches_default
            next_positions[lanes[matched]], next_depths[lanes[matched]] = (
                positions[matched],
                depths[matched] + 1,
            )
            unmatched = np.flatnonzero(~matched & (depths > 1))
            lanes, (positions, depths) = lanes[unmatched], self._fail(
                positions[unmatched], depths[unmatched]
            )
        return next_positions, next_depths

    def _fail(
        self, positions: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions, depths = positions + 1, depths - 1
        unresolved = np.flatnonzero(depths)
        while len(
            unresolved := unresolved[
                self.fork_depths[positions[unresolved]] > depths[unresolved]
            ]
        ):
            positions[unresolved] = self.parents[positions[unresolved]]
        return positions, depths


def _encode_state(positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
    return positions.astype(np.int64) * _DEPTH_SENTINEL + depths


def _build_sorted_table(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and values sorted by key. Clears `parts` right after concatenation to free memory."""
    keys, values = map(np.concatenate, zip(*parts))
    parts.clear()
    values = values[keys.argsort()]
    keys.sort()
    return keys, values


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is not found."""
    indices = sorted_keys.searchsorted(keys, "right") - 1
    return (
        np.where(sorted_keys[indices] == keys, indices, -1)
        if len(sorted_keys)
        else indices
    )
