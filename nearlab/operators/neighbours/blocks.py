"""Task-local k-nearest-neighbour search for a batch of queries over a size-bounded block of training rows.

A cheap low-precision score with a known error bound prunes nearly all rows. Exact distances are computed only for the
remaining candidates, summed in double precision in feature order, so equal vectors have a distance of exactly 0 and
ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearlab.operators.neighbours.screens import (
    EuclideanPrefilter,
    ManhattanPrefilter,
    DistancePrefilter,
)
from nearlab.operators.neighbours.sweeps import (
    EuclideanBoundFilter,
    ManhattanBoundFilter,
)

NEIGHBOURS_TYPE = "array<struct<distance:double,id:bigint,label:int>>"

# Maximum number of rows and pairs scored at a time, so that the scores fit in the CPU cache.
_STRIP_ROWS = 16_384
_TILE_PAIRS = 524_288
_LANES = 256
_BUFFER_ELEMENTS = 64
_DISTANCE_BATCH_PAIRS = 1024
_UNSORTED_PAIRS = 2**20


class Matches(NamedTuple):
    """Columnar (query, training row) pairs. Each query is identified by its index in the batch."""

    query: np.ndarray = np.empty(0, np.int64)
    distance: np.ndarray = np.empty(0, np.float64)
    id: np.ndarray = np.empty(0, np.int64)
    label: np.ndarray = np.empty(0, np.int32)

    @staticmethod
    def best(batches: Sequence[Matches], k: int) -> Matches:
        """Return the top `k` matches per query, sorted by distance with ties broken by ascending id."""
        pairs = Matches(*map(np.concatenate, zip(*batches)))
        # A packed (query, float32 distance) integer sorts much faster than three keys; only ties need the full sort.
        with np.errstate(over="ignore"):
            sort_key = pairs.query << 32 | pairs.distance.astype(np.float32).view(
                np.uint32
            )
        order = np.argsort(sort_key, kind="stable")
        is_new_key = np.diff(sort_key[order], prepend=-1, append=-1) != 0
        is_tied = ~(is_new_key[:-1] & is_new_key[1:])
        tied = order[is_tied]
        order[is_tied] = tied[
            np.lexsort((pairs.id[tied], pairs.distance[tied], pairs.query[tied]))
        ]
        query = pairs.query[order]
        # A pair is in its query's top k if the pair k positions earlier belongs to another query.
        top_k_indices = np.concatenate([order[:k], order[k:][query[k:] != query[:-k]]])
        return Matches(*(column[top_k_indices] for column in pairs))

    @staticmethod
    def best_of_stream(batches: Iterable[Matches], k: int) -> Matches:
        """Compute `best` incrementally over any number of batches, using bounded memory."""
        buffer, n_unsorted = [Matches()], 0
        for batch in batches:
            if n_unsorted >= _UNSORTED_PAIRS:
                buffer, n_unsorted = [Matches.best(buffer, k)], 0
            buffer.append(batch)
            n_unsorted += len(batch.query)
        return Matches.best(buffer, k)

    def merged(self, other: Matches, k: int) -> Matches:
        """Merge two results of `best` into the top `k` per query, skipping the sort if either is empty."""
        if len(self.query) and len(other.query):
            return Matches.best([self, other], k)
        return self if len(self.query) else other

    def among(self, query_indices: np.ndarray) -> Matches:
        """Map query indices from a subset, selected by `query_indices`, back to the full batch."""
        return self._replace(query=query_indices[self.query])

    def radius(self, n_queries: int, k: int) -> np.ndarray:
        """Return each query's k-th distance, or infinity if it has fewer matches. Requires a result of `best`."""
        offsets = self._offsets(n_queries)
        has_k_matches = np.diff(offsets) == k
        radius = np.full(n_queries, np.inf)
        radius[has_k_matches] = self.distance[offsets[1:][has_k_matches] - 1]
        return radius

    def to_arrow(self, n_queries: int) -> pa.ListArray:
        """Convert a result of `best` to an Arrow array with one list of neighbours per query."""
        neighbours = pa.StructArray.from_arrays(self[1:], self._fields[1:])
        return pa.ListArray.from_arrays(
            self._offsets(n_queries).astype(np.int32), neighbours
        )

    def _offsets(self, n_queries: int) -> np.ndarray:
        return np.searchsorted(self.query, np.arange(n_queries + 1))


class Block:
    """Training rows that fit in a task's memory. Each row counts as `draws` neighbours."""

    def __init__(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        draws: np.ndarray,
    ) -> None:
        self.vectors = vectors
        self.ids = ids
        self.labels = labels
        self.draws = draws
        self._screens: dict[int, DistancePrefilter] = {}

    def nearest(
        self, queries: np.ndarray, k: int, p: int, radius: np.ndarray
    ) -> Matches:
        """Return each query's `k` nearest rows within its `radius` (inclusive)."""
        if queries.shape[1] != self.vectors.shape[1]:
            raise ValueError(
                f"queries have {queries.shape[1]} features, but training rows {self.vectors.shape[1]}"
            )
        with np.errstate(all="ignore"):
            # At the default buffer size, NumPy copies broadcast operands of small blocks instead of using scalar loops.
            np.setbufsize(_BUFFER_ELEMENTS)
            if p not in self._screens:
                self._screens[p] = (
                    ManhattanPrefilter if p == 1 else EuclideanPrefilter
                )(self.vectors)
            codes, error, radius_score = self._screens[p].encode(queries, radius)
            matches = []
            tile_size = _TILE_PAIRS // min(len(self.vectors), _STRIP_ROWS)
            for start in range(0, len(queries), tile_size):
                tile = slice(start, start + tile_size)
                query, row = self._shortlist(
                    self._screens[p], codes[tile], error[tile], radius_score[tile], k
                )
                matches.append(
                    Matches.best(
                        [self._confirm(queries, query + start, row, k, p, radius)], k
                    )
                )
        return Matches(*map(np.concatenate, zip(*matches)))

    def within(
        self,
        queries: np.ndarray,
        clusters: Sequence[np.ndarray],
        k: int,
        p: int,
        radius: np.ndarray,
    ) -> Matches:
        """Return the same matches as `nearest` for the query indices in `clusters`.

        Much faster than `nearest` when the radii are tight and each cluster's queries are close together.
        """

        def iter_matches() -> Iterator[Matches]:
            bound_filter = (ManhattanBoundFilter if p == 1 else EuclideanBoundFilter)(
                self.vectors
            )
            for cluster in clusters:
                for query, row in bound_filter.candidates(
                    queries.take(cluster, axis=0), radius[cluster]
                ):
                    yield self._confirm(queries, cluster[query], row, k, p, radius)

        with np.errstate(all="ignore"):
            return Matches.best_of_stream(iter_matches(), k)

    def _confirm(
        self,
        queries: np.ndarray,
        query: np.ndarray,
        row: np.ndarray,
        k: int,
        p: int,
        radius: np.ndarray,
    ) -> Matches:
        """Keep the (query, row) pairs whose exact distance is within the radius, once per draw and up to `k` times."""
        distance = self._distances(queries, query, row, p)
        repeats = np.where(distance > radius[query], 0, np.minimum(self.draws[row], k))
        indices = np.repeat(np.arange(len(row)), repeats)
        return Matches(
            query[indices],
            distance[indices],
            self.ids[row[indices]],
            self.labels[row[indices]],
        )

    def _shortlist(
        self,
        prefilter: DistancePrefilter,
        codes: np.ndarray,
        error: np.ndarray,
        radius_score: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, row) pairs that pass the prefilter.

        Rows are split into disjoint lanes. The k-th smallest lane minimum is a tight upper bound on the k-th smallest
        score and is much cheaper to compute.
        """

        def add_error_margin(
            score: np.ndarray, query_indices: np.ndarray | slice
        ) -> np.ndarray:
            return (score + error[query_indices]) * (1 + prefilter.relative_error)

        n_lanes = min(len(self.vectors), max(_LANES, 4 * k))
        threshold = np.fmin(
            add_error_margin(radius_score, slice(None)), prefilter.top_score
        )
        lane_minima = np.full((len(codes), n_lanes), prefilter.top_score)
        candidates = []
        for start in range(0, len(self.vectors), _STRIP_ROWS):
            scores = prefilter.scores(codes, slice(start, start + _STRIP_ROWS))
            active = np.flatnonzero(scores.min(axis=1) <= threshold)
            scores, n_rows = scores[active], scores.shape[1]
            if k <= n_lanes <= n_rows:
                lane_scores = scores[:, : n_rows - n_rows % n_lanes].reshape(
                    len(active), n_rows // n_lanes, n_lanes
                )
                lane_minima[active] = np.minimum(
                    lane_scores.min(axis=1), lane_minima[active]
                )
                kth = np.partition(lane_minima[active], k - 1, axis=1)[:, k - 1]
                threshold[active] = np.fmin(
                    threshold[active],
                    add_error_margin(add_error_margin(kth, active), active),
                )
            query, row = np.divmod(
                np.flatnonzero(scores <= threshold[active, None].astype(scores.dtype)),
                n_rows,
            )
            candidates.append((active[query], row + start, scores[query, row]))
        query, row, score = map(np.concatenate, zip(*candidates))
        within_threshold = score <= threshold[query]
        return query[within_threshold], row[within_threshold]

    def _distances(
        self, queries: np.ndarray, query: np.ndarray, row: np.ndarray, p: int
    ) -> np.ndarray:
        total = np.zeros(len(query))
        for start in range(0, len(query), _DISTANCE_BATCH_PAIRS):
            batch = slice(start, start + _DISTANCE_BATCH_PAIRS)
            diffs = queries.take(query[batch], axis=0)
            sums = total[batch]
            diffs -= self.vectors.take(row[batch], axis=0)
            for term in (np.abs if p == 1 else np.square)(diffs, out=diffs).T:
                sums += term
        return total if p == 1 else np.sqrt(total)


def group_indices_by_code(codes: np.ndarray, n_codes: int) -> list[np.ndarray]:
    """Return the indices at which each code from 0 to `n_codes` - 1 occurs."""
    return np.split(
        np.argsort(codes, kind="stable"),
        np.bincount(codes, minlength=n_codes).cumsum()[:-1],
    )


def to_feature_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the `features` column to a NumPy matrix."""
    features = rows["features"]
    values = pc.list_flatten(features)
    lengths = pc.unique(pc.list_value_length(features))
    if features.null_count or values.null_count or len(lengths) > 1:
        raise ValueError(
            "feature vectors must have equal lengths and no missing values"
        )
    return values.to_numpy().reshape(len(rows), -1)


def extract_block_arrays(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Extract the `Block` constructor arguments from training rows."""
    return [
        to_feature_matrix(rows),
        *(rows[name].to_numpy() for name in ("id", "label", "draws")),
    ]
