"""Cheap low-precision distance approximations with known error bounds."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np


class DistancePrefilter(ABC):
    """Computes approximate scores that increase with the distance to each of a fixed set of rows.

    The approximate and exact scores are each bounded above by `(the other + error) * (1 + relative_error)`.
    """

    top_score: np.number
    relative_error: float

    @abstractmethod
    def encode(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's encoding for `scores`, its absolute `error` bound and its radius as an exact score."""

    @abstractmethod
    def scores(self, codes: np.ndarray, row_slice: slice) -> np.ndarray:
        """Return the [query, row] score matrix for the encoded queries and the rows in `row_slice`."""


class EuclideanPrefilter(DistancePrefilter):
    """Approximates squared Euclidean distances with one single-precision matrix product."""

    top_score = np.finfo(np.float32).max

    def __init__(self, vectors: np.ndarray) -> None:
        self.origin = vectors.mean(axis=0)
        centred = vectors - self.origin
        # With a smaller unit, scores would distinguish rows whose exact squared distances underflow to a tie.
        self.unit = max(np.abs(centred).max(), 1e-140)
        scaled = np.nan_to_num(centred / self.unit)
        self.columns = np.vstack(
            [-2 * scaled.T, (scaled * scaled).sum(axis=1), np.ones(len(scaled))]
        ).astype(np.float32)
        self.relative_error = (
            3 * (vectors.shape[1] + 8) * float(np.finfo(np.float32).eps)
        )

    def encode(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Clipping is safe: a query that far away has an error bound so large that every row passes anyway.
        scaled = np.nan_to_num((queries - self.origin) / self.unit).clip(-1e15, 1e15)
        squared_norms = (scaled * scaled).sum(axis=1)
        codes = np.column_stack([scaled, np.ones(len(scaled)), squared_norms]).astype(
            np.float32
        )
        return (
            codes,
            squared_norms * self.relative_error + 1e-30,
            (radius / self.unit) ** 2,
        )

    def scores(self, codes: np.ndarray, row_slice: slice) -> np.ndarray:
        return codes @ self.columns[:, row_slice]


class ManhattanPrefilter(DistancePrefilter):
    """Approximates Manhattan distances by quantizing to a 16-bit grid over the block's bounding box."""

    top_score = np.uint16(np.iinfo(np.uint16).max)
    relative_error = 0.0

    def __init__(self, vectors: np.ndarray) -> None:
        self.low = vectors.min(axis=0)
        self.high = vectors.max(axis=0)
        self.unit = (self.high - self.low).sum() / (self.top_score - 1) or 1.0
        self.columns = np.ascontiguousarray(self._on_grid(vectors).T)
        self.sums = self.columns.sum(axis=0, dtype=np.uint16)

    def encode(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # A query's distance to the bounding box adds the same amount for every row, so the scores omit it.
        clipped = queries.clip(self.low, self.high)
        box_distance = np.abs(queries - clipped).sum(axis=1) / self.unit
        error = (queries.shape[1] + 1) * (1 + box_distance * 1e-15)
        return (
            self._on_grid(clipped),
            error,
            (radius / self.unit - box_distance).clip(min=0),
        )

    def scores(self, codes: np.ndarray, row_slice: slice) -> np.ndarray:
        """Compute scores using `|x - q| = 2 max(x, q) - x - q`. Only intermediates can overflow, which is harmless."""
        columns = self.columns[:, row_slice]
        total = np.zeros((len(codes), columns.shape[1]), np.uint16)
        maxima = np.empty_like(total)
        for column, code in zip(columns, codes.T):
            total += column.clip(code[:, None], self.top_score, out=maxima)
        total += total
        total -= self.sums[row_slice]
        total -= codes.sum(axis=1, dtype=np.uint16, keepdims=True)
        return total

    def _on_grid(self, vectors: np.ndarray) -> np.ndarray:
        return np.nan_to_num((vectors - self.low) / self.unit).astype(np.uint16)
