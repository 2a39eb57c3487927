"""Find the rows of a cell that may be within a given radius, pruning most others without computing distances.

Rows and a batch of similar queries are projected onto the direction from the queries to the cell. Projected distances
never exceed true distances, so with both sides sorted by projection, each query only needs a prefix of the rows. Lower
bounds on the distances to those rows are then computed with one single-precision matrix product, for either metric.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows and queries are processed in tiles that fill whole SIMD registers.
_TILE = 8
# Keep each matrix product large enough to amortise BLAS operand copying, but small enough to fit in the CPU cache.
_STRIP_ROWS = 256
_STRIP_QUERIES = 512
_LEAST_PAIRS = 2**14
_THINNED_PAIRS = 1024
_MAX_QUANTIZED_VALUE = 65_000
_LINE_STEPS, _LINE_SAMPLE_ROWS = 6, 256
# Flush buffered candidate pairs at this threshold.
_HELD_PAIRS = 2**18
# Clipping limits for query coordinates and radii, in units of the cell's extent.
# Every row is within the maximum radius of a clipped query.
_FURTHEST_QUERY, _LONGEST_REACH = 1e12, 1e18

Pairs = tuple[np.ndarray, np.ndarray]


class LowerBoundFilter(ABC):
    """Base class for pruning rows by a lower bound on their distance to a query.

    Every bound is reduced by more than its rounding error, so no row within the radius is ever pruned.
    """

    terms: np.ndarray

    def __init__(self, vectors: np.ndarray) -> None:
        self.origin = vectors.mean(axis=0)
        centred = vectors - self.origin
        # With a smaller scale, bounds would distinguish rows whose true squared distances underflow to the same value.
        self.unit = max(np.abs(centred).max(), 1e-140)
        self.rows = self._in_units(centred)
        self.rounding = 9 * (vectors.shape[1] + 8) * float(np.finfo(np.float32).eps)
        self._row_error = self.rounding * _row_sums(np.abs(self.rows))

    def candidates(self, queries: np.ndarray, radius: np.ndarray) -> Iterator[Pairs]:
        """Yield the (query, row) pairs that may be within the query's `radius`, in batches of bounded size."""
        points = self._in_units(queries - self.origin)
        radii = np.fmin(
            np.where(np.isfinite(self.unit), radius / self.unit, np.inf), _LONGEST_REACH
        )
        radii = (
            radii + self.rounding * (radii + _row_sums(np.abs(points))) + 1e-15
        ).astype(np.float32)
        direction = self._line(points, radii)
        projections = self.rows @ direction - self._row_error
        cutoffs = points @ direction + radii
        row_idx = np.flatnonzero(projections <= cutoffs.max())
        query_idx = np.flatnonzero(cutoffs >= projections.min())
        if not len(row_idx):
            return
        row_order, query_order, n_needed = _sort_by_projection(
            projections[row_idx], cutoffs[query_idx]
        )
        row_idx = row_idx[row_order]
        query_idx = query_idx[query_order]
        terms = _to_tiles(self.terms, row_idx)
        weights = _to_tiles(
            self._weights(points.take(query_idx, axis=0), radii[query_idx]),
            np.arange(len(query_idx)),
        )
        for query, row in _not_positive(terms, weights, n_needed):
            yield self._thinned(points, radii, query_idx[query], row_idx[row])

    def _thinned(
        self, points: np.ndarray, radii: np.ndarray, query: np.ndarray, row: np.ndarray
    ) -> Pairs:
        """Filter the candidate pairs with a tighter bound, if the subclass provides one."""
        return query, row

    def _in_units(self, centred: np.ndarray) -> np.ndarray:
        if not np.isfinite(self.unit):
            return np.zeros(centred.shape, np.float32)
        points = (centred * (1 / self.unit)).astype(np.float32)
        points[np.isnan(points)] = 0
        return points.clip(-_FURTHEST_QUERY, _FURTHEST_QUERY, out=points)

    @abstractmethod
    def _line(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a direction from the queries to the rows along which projected distances never exceed true ones."""

    @abstractmethod
    def _weights(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return per-query weights whose dot product with `terms` is positive only for rows outside the radius."""


class EuclideanBoundFilter(LowerBoundFilter):
    """Prune rows using the squared Euclidean distance itself as the bound."""

    def __init__(self, vectors: np.ndarray) -> None:
        super().__init__(vectors)
        norms = _row_sums(self.rows * self.rows) * (1 - self.rounding)
        self.terms = np.column_stack([self.rows, norms, np.ones_like(norms)])

    def _line(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        mean_diff = -points.mean(axis=0)
        return mean_diff / max(np.linalg.norm(mean_diff), 1e-15)

    def _weights(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        norms = _row_sums(points * points) * (1 - self.rounding)
        return np.column_stack(
            [-2 * points, np.ones_like(norms), norms - radii * radii]
        )


class ManhattanBoundFilter(LowerBoundFilter):
    """Prune rows using the bound `|x - q| >= s * (x - q)`, which holds for any slope `s` in [-1, 1].

    For each feature, a query uses one slope for rows above the cell's mean and another for rows below it. The bound is
    exact for rows on the opposite side of the mean from the query, and for most rows on the same side.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        super().__init__(vectors)
        above = np.maximum(self.rows, 0)
        self.terms = np.column_stack(
            [above, self.rows - above, self.rows > 0, np.ones(len(above), np.float32)]
        )
        self._deviation = np.maximum(2 * above.mean(axis=0), 1e-20)
        self._covariance = _covariance(self.rows)

    def _line(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Optimise the projection direction by projected gradient ascent.

        Any slopes in [-1, 1] give a valid bound. The objective is the number of standard deviations by which a typical
        pair's projected distance exceeds the radius.
        """
        mean_diff = -points.mean(axis=0)
        covariance = self._covariance + _covariance(points)
        slopes = initial_slopes = (2 * mean_diff / self._deviation).clip(-1, 1)
        feature_stds = np.sqrt(covariance.diagonal()) + 1e-20
        median_radius = np.median(radii)
        for _ in range(_LINE_STEPS):
            cov_slopes = covariance @ slopes
            projected_std = np.sqrt(slopes @ cov_slopes)
            penalty = (
                max((slopes @ mean_diff - median_radius) / projected_std, 0.5)
                / projected_std
            )
            gradient = mean_diff - penalty * cov_slopes
            step = (slopes + gradient / feature_stds).clip(-1, 1) - slopes
            # A full step would overshoot with correlated features, so stop where the objective no longer improves.
            slopes = (
                slopes
                + step
                * np.fmin(step @ gradient / (penalty * (step @ covariance @ step)), 1)
            ).clip(-1, 1)
        return slopes if np.isfinite(slopes).all() else initial_slopes

    def _weights(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        # Each slope changes sign when the query crosses that side's typical value, one deviation from the mean.
        scaled = points * (2 / self._deviation)
        above = (2 - scaled).clip(-1, 1)
        below = (-2 - scaled).clip(-1, 1)
        intercept = -_row_sums(below * points) - radii
        return np.column_stack(
            [
                above - self.rounding,
                below + self.rounding,
                (below - above) * points,
                intercept,
            ]
        )

    def _thinned(
        self, points: np.ndarray, radii: np.ndarray, query: np.ndarray, row: np.ndarray
    ) -> Pairs:
        distances = np.empty(len(query), np.float32)
        for start in range(0, len(query), _THINNED_PAIRS):
            chunk = slice(start, start + _THINNED_PAIRS)
            diffs = points.take(query[chunk], axis=0)
            diffs -= self.rows.take(row[chunk], axis=0)
            distances[chunk] = _row_sums(np.abs(diffs, out=diffs))
        within_radius = np.flatnonzero(distances - self._row_error[row] <= radii[query])
        return query[within_radius], row[within_radius]


def _not_positive(
    terms: np.ndarray, weights: np.ndarray, n_needed: np.ndarray
) -> Iterator[Pairs]:
    """Yield the (query, row) pairs whose dot product is at most 0.

    `n_needed` is the number of leading rows each query needs, and must be in ascending order.
    """
    terms, weights = (tiles.reshape(-1, tiles.shape[2]) for tiles in (terms, weights))
    products, mask = (
        _empty_aligned((_STRIP_ROWS * _STRIP_QUERIES,), dtype)
        for dtype in (np.float32, bool)
    )
    # The mask is sparse, so scan it as 64-bit words to skip eight false entries at a time.
    words, word_positions, word_values, n_buffered = mask.view(np.uint64), [], [], 0

    def decode_buffered_pairs() -> Pairs:
        offsets = np.flatnonzero(np.concatenate(word_values).view(bool))
        packed = np.concatenate(word_positions)[offsets >> 3] | offsets & 7
        return packed >> 32, packed & 0xFFFFFFFF

    for query_slice, row_slice in _iter_strips(n_needed):
        query_weights = weights[query_slice]
        strip = terms[row_slice]
        n = len(query_weights) * len(strip)
        np.matmul(
            query_weights, strip.T, out=products[:n].reshape(len(query_weights), -1)
        )
        np.less_equal(products[:n], 0, out=mask[:n])
        hits = (words[: n // 8] != 0).nonzero()[0]
        if len(hits):
            query = hits // (len(strip) // 8)
            word_values.append(words.take(hits))
            word_positions.append(
                query * (2**32 - len(strip))
                + hits * 8
                + (query_slice.start << 32 | row_slice.start)
            )
        if (n_buffered := n_buffered + 8 * len(hits)) >= _HELD_PAIRS:
            yield decode_buffered_pairs()
            word_positions, word_values, n_buffered = [], [], 0
    if n_buffered:
        yield decode_buffered_pairs()


def _iter_strips(n_needed: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield disjoint, tile-aligned (query, row) slices, pairing each row strip with only the queries that need it."""
    start = 0
    end = math.ceil(n_needed[-1] / _TILE) * _TILE
    while start < end:
        first_query = int(n_needed.searchsorted(start, side="right")) // _TILE * _TILE
        height = max(
            _STRIP_ROWS,
            _LEAST_PAIRS // (len(n_needed) - first_query + _TILE) // _TILE * _TILE,
        )
        for query in range(first_query, len(n_needed), _STRIP_QUERIES):
            yield slice(query, query + _STRIP_QUERIES), slice(
                start, min(start + height, end)
            )
        start += height


def _to_tiles(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Reshape the selected `rows` of a matrix into tiles, padding the last with NaN so the padding never matches."""
    padded = np.empty(
        (math.ceil(len(rows) / _TILE) * _TILE, matrix.shape[1]), matrix.dtype
    )
    matrix.take(rows, axis=0, out=padded[: len(rows)], mode="clip")
    padded[len(rows) :] = np.nan
    return padded.reshape(-1, _TILE, matrix.shape[1])


def _empty_aligned(shape: tuple[int, ...], kind: type) -> np.ndarray:
    """Allocate an uninitialised array backed by a cache-line-aligned Arrow buffer."""
    return np.frombuffer(
        pa.allocate_buffer(math.prod(shape) * np.dtype(kind).itemsize), kind
    ).reshape(shape)


def _covariance(matrix: np.ndarray) -> np.ndarray:
    """Estimate the covariance matrix from a sample of evenly spaced rows."""
    sample = matrix[:: max(len(matrix) // _LINE_SAMPLE_ROWS, 1)]
    centred = sample - sample.mean(axis=0)
    return centred.T @ centred / len(sample)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    # For short rows, a matrix-vector product is several times faster than sum(axis=1).
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _sort_by_projection(
    projections: np.ndarray, cutoffs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row sort order, the query sort order and the length of the row prefix covering each query's cutoff.

    Both sides are quantized to the same 16-bit scale, which NumPy sorts in linear time. Rows in the same bucket as the
    cutoff are included.
    """
    low, high = projections.min(), projections.max()
    buckets = [
        (
            (values.clip(low, high) - low)
            * (_MAX_QUANTIZED_VALUE / max(high - low, 1e-30))
        ).astype(np.uint16)
        for values in (projections, cutoffs)
    ]
    row_order, query_order = (np.argsort(side, kind="stable") for side in buckets)
    return (
        row_order,
        query_order,
        np.searchsorted(buckets[0][row_order], buckets[1][query_order], side="right"),
    )
