"""Compute cosine similarities within a task and collect matching pairs, limiting the output for dense clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearlab.llm.components import propagate_min_labels

# A row is either a matching pair with a < b, or a marker that `a` is dense, is connected to the dense vector `b` and
# matches its `leader`.
MATCHES_SCHEMA = "a bigint, b bigint, leader bigint"

_ROWS_PER_CHUNK = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    products = a @ b.T
    products /= np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    return products


def pieces(rows: np.ndarray, chunk_size: int = _ROWS_PER_CHUNK) -> list[np.ndarray]:
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def iter_similarity_blocks(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of (`left` indices, `right` indices, match mask). If the sides are equal, each pair appears once."""
    # Prefilter in float32 for speed, with a margin so that rounding errors cannot discard a true match.
    normalized = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
        np.float32
    )
    cutoff = threshold - (matrix.shape[1] + 2) * np.finfo(np.float32).eps
    is_self_join = np.array_equal(left, right)
    for i, left_rows in enumerate(pieces(left)):
        for right_rows in pieces(right)[i if is_self_join else 0 :]:
            candidates = left_rows[
                (normalized[left_rows] @ normalized[right_rows].T).max(axis=1) >= cutoff
            ]
            is_match = (
                cosine_similarities(matrix[candidates], matrix[right_rows]) >= threshold
            )
            yield candidates, right_rows, (
                is_match & (candidates[:, None] < right_rows)
                if is_self_join
                else is_match
            )


class MatchCollector:
    """Collect the matching pairs among a task's rows.

    A row is dense once its degree reaches `dense_links`. For two dense rows, only connectivity is recorded.
    """

    def __init__(
        self, ids: np.ndarray, dense_links: int, is_dense: np.ndarray | bool = False
    ) -> None:
        self._ids, self._dense_links = ids, dense_links
        self._degrees = np.zeros(len(ids), np.int64) + dense_links * is_dense
        self._labels = np.arange(len(ids))
        self._pairs = [np.zeros((2, 0), np.int64)]
        # A row's leader is its match with the lowest id hash, an arbitrary order that is consistent across tasks.
        self._by_precedence = np.argsort(ids.view(np.uint64) * _HASH_MULTIPLIER)
        self._precedence = np.argsort(self._by_precedence)
        self._leaders = self._precedence.copy()

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        for rows, neighbors in [(a, b), (b, a)]:
            self._degrees += np.bincount(rows, minlength=len(self._ids))
            np.minimum.at(self._leaders, rows, self._precedence[neighbors])
        self._pairs.append(self._absorb_dense(np.stack([a, b])))

    def table(self) -> pa.Table:
        a, b = np.sort(self._ids[self._absorb_dense(np.hstack(self._pairs))], axis=0)
        pairs = pa.table(
            {"a": a, "b": b, "leader": pa.nulls(len(a), pa.int64())}
        ).filter(a != b)
        markers = {
            "a": self._ids,
            "b": self._ids[self._labels],
            "leader": self._ids[self._by_precedence[self._leaders]],
        }
        return pa.concat_tables(
            [pairs, pa.table(markers).filter(self._degrees >= self._dense_links)]
        )

    def _absorb_dense(self, pairs: np.ndarray) -> np.ndarray:
        both_dense = (self._degrees >= self._dense_links)[pairs].all(axis=0)
        self._labels = propagate_min_labels(*pairs[:, both_dense], self._labels)
        return pairs[:, ~both_dense]
