"""Voronoi cells, used as the partition key to co-locate queries with nearby training rows."""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence

import numpy as np

from nearlab.operators.neighbours.blocks import Block, group_indices_by_code
from nearlab.protocol import METRICS

SAMPLE_ROWS_PER_CELL = 64

_K_MEANS_STEPS = 6
# Drop centroids with fewer sampled rows: a query whose home cell has fewer than k rows must search every cell.
_MIN_SAMPLE_ROWS = 8
_CHUNK_ROWS = 1024


class Cells:
    """Voronoi cells around the centroids in `centres`. A vector's home cell is that of its nearest centroid.

    `probes` is the maximum number of nearest cells a query may search for each of `METRICS`. Defaults to all cells.
    """

    def __init__(self, centres: np.ndarray, probes: Sequence[int] = ()) -> None:
        self.centres = centres
        self.probes = list(probes) or [len(centres)] * len(METRICS)
        self._origin = centres.mean(axis=0)
        self._offsets = centres - self._origin
        self._norms = (self._offsets**2).sum(axis=1)
        self._slopes: dict[tuple[int, int], np.ndarray] = {}
        self._conversion_error = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_rows: int, k: int = 1, recall: float = 1.0
    ) -> Cells:
        """Run k-means on a shuffled sample drawn from `n_rows` rows, with one centroid per `SAMPLE_ROWS_PER_CELL`."""
        cells = cls(sample[: max(1, round(len(sample) / SAMPLE_ROWS_PER_CELL))])
        for _ in range(_K_MEANS_STEPS if len(cells) > 1 else 0):
            indices_by_cell = group_indices_by_code(cells.home(sample), len(cells))
            cells = cls(
                np.stack(
                    [
                        sample[idx].mean(axis=0)
                        for idx in indices_by_cell
                        if len(idx) >= _MIN_SAMPLE_ROWS
                    ]
                )
            )
        if recall < 1 and len(cells) > 1:
            cells.probes = [
                cells._probes(sample, math.ceil(k * len(sample) / n_rows), p, recall)
                for p in METRICS
            ]
        return cells

    def __len__(self) -> int:
        return len(self.centres)

    def converted(self, scale: np.ndarray, shift: np.ndarray) -> Cells:
        """Return a copy for vectors and radii in other units, where `vector * scale + shift` is in centroid units."""
        cells = copy.copy(self)
        cells._origin, cells._offsets, cells._slopes = (
            (self._origin - shift) / scale,
            self._offsets * scale,
            {},
        )
        cells._conversion_error = (
            1e-12 * (np.abs(self._offsets) * (1 + np.abs(shift))).sum(axis=1).max()
        )
        return cells

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each vector."""
        return np.concatenate(
            [
                self._remoteness(vectors[chunk]).argmin(axis=1)
                for chunk in chunks(len(vectors))
            ]
        )

    def around(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return the `n` cells whose centroids are nearest to the mean of `vectors`."""
        with np.errstate(all="ignore"):
            return self._remoteness(vectors.sum(axis=0, keepdims=True) / len(vectors))[
                0
            ].argsort()[:n]

    def within_reach(
        self, queries: np.ndarray, radius: np.ndarray, p: int
    ) -> np.ndarray:
        """Return a [query, cell] mask of the cells that may contain a row within each query's `radius`.

        A cell lies entirely beyond the hyperplane bisecting its centroid and the query's nearest centroid, so it is
        pruned if that hyperplane is outside the radius. Queries with a finite radius also skip cells beyond the
        `probes` limit.
        """
        probes = self.probes[METRICS.index(p)]
        reachable = np.empty((len(queries), len(self)), bool)
        for chunk in chunks(len(queries)):
            scores, chunk_radius = self._remoteness(queries[chunk]), radius[chunk, None]
            slopes = np.stack(
                [self._slope(home_cell, p) for home_cell in scores.argmin(axis=1)]
            )
            with np.errstate(all="ignore"):
                extent = (
                    np.abs(queries[chunk] - self._origin).sum(axis=1, keepdims=True)
                    + chunk_radius
                )
                tolerance = (
                    1e-9 * (extent**2 + self._norms.max()) + self._conversion_error
                )
                pruned = (
                    scores - scores.min(axis=1, keepdims=True)
                    > slopes * chunk_radius + tolerance
                )
            if probes < len(self):
                probe_threshold = np.partition(scores, probes - 1, axis=1)[
                    :, probes - 1, None
                ]
                pruned |= (scores > probe_threshold) & np.isfinite(chunk_radius)
            reachable[chunk] = ~pruned
        return reachable

    def _probes(self, sample: np.ndarray, k: int, p: int, recall: float) -> int:
        """Estimate from a sample how many cells a query must probe to achieve `recall` on its `k` neighbours.

        Neighbours in the sample are never closer than the true ones, so the estimate errs towards more cells.
        """
        queries = sample[:_CHUNK_ROWS]
        n_samples = len(sample)
        labelled_by_cell = Block(
            sample, np.arange(n_samples), self.home(sample), np.ones(n_samples, int)
        )
        matches = labelled_by_cell.nearest(
            queries, k + 1, p, np.full(len(queries), np.inf)
        )
        ranks = (
            self._remoteness(queries)
            .argsort(axis=1)
            .argsort(axis=1)[matches.query, matches.label][matches.id != matches.query]
        )
        # Add two standard errors to allow for sampling noise.
        target_recall = min(
            recall + 2 * math.sqrt(recall * (1 - recall) / len(queries)), 1
        )
        return 1 + int(np.quantile(ranks, target_recall, method="higher"))

    def _remoteness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared distance from each vector to each centroid, up to an additive constant per vector."""
        # Unlike a matrix product, einsum rounds each row the same way regardless of the other rows in the batch.
        with np.errstate(all="ignore"):
            return self._norms - 2 * np.einsum(
                "ij,kj->ik", vectors - self._origin, self._offsets
            )

    def _slope(self, home_cell: int, p: int) -> np.ndarray:
        """Return the maximum decrease in each centroid's `_remoteness`, relative to `home_cell`, per unit distance."""
        if (home_cell, p) not in self._slopes:
            dual_norm = np.inf if p == 1 else 2
            self._slopes[home_cell, p] = 2 * np.linalg.norm(
                self._offsets - self._offsets[home_cell], dual_norm, axis=1
            )
        return self._slopes[home_cell, p]


def chunks(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, n_rows, _CHUNK_ROWS)
    ]
