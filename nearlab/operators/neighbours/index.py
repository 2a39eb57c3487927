"""The neighbour search index, built on the executors and independent of how it is later distributed.

Each group's training rows are recursively partitioned into Voronoi regions until a region fits in a task's memory as a
block. Spark distributes queries and blocks. Each block is subdivided into cells, which the task prunes during search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearlab.functions.vectors import value_hash
from nearlab.operators.joins import join_group_summary, first_per_key
from nearlab.operators.neighbours.batches import iter_groups
from nearlab.operators.neighbours.blocks import (
    Block,
    Matches,
    extract_block_arrays,
    group_indices_by_code,
    to_feature_matrix,
)
from nearlab.operators.neighbours.cells import SAMPLE_ROWS_PER_CELL, Cells, chunks
from nearlab.operators.neighbours.limits import SearchLimits
from nearlab.operators.neighbours.tiles import meet
from nearlab.operators.neighbours.views import FoldView, ScalerBounds
from nearlab.sources.scratch import checkpoint, materialize

REGION_KEYS = ["_group", "_region"]
BLOCK_KEYS = [*REGION_KEYS, "_part"]

# Size of a training row excluding its features: group, id, label, draws and shuffle key.
_ROW_OVERHEAD_BYTES = 64
# Target region size as a fraction of a block, leaving headroom for skew.
_REGION_FILL_FACTOR = 0.7
# Query clusters grow to twice this size once there are enough of them, since each re-sorts and copies a cell's rows.
_TEAM_ROWS, _ENOUGH_TEAMS = 1024, 5
_INITIAL_PROBE_CELLS = 5
_BLOCK_DTYPES = {
    "vectors": np.float64,
    "ids": np.int64,
    "labels": np.int32,
    "draws": np.int32,
}
_LEVEL_SCHEMA = "_group string, _region bigint, centres binary, probes array<bigint>"
_CELLS_SCHEMA = (
    "_group string, _region bigint, _part int, cell bigint, centre binary, probes array<bigint>, "
    + ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)
)

CellSelector = Callable[[Cells, pa.RecordBatch], np.ndarray]


class Index:
    """Hierarchical Voronoi index over the training rows.

    `cells` has one row per cell of each block (keyed by `BLOCK_KEYS`), and `levels` has one centroid table per level
    of regions. Sampling uses a hash of the ids, so the index depends only on the training rows and the limits.
    """

    def __init__(
        self,
        train_df: DataFrame,
        scale: Callable[[DataFrame], DataFrame],
        k: int,
        recall: float,
        limits: SearchLimits,
        shared_bounds: ScalerBounds | None = None,
    ) -> None:
        """Index `train_df`, which has `_group`, `id`, `label`, `draws` and `features` not yet transformed by `scale`.

        A multi-fold index also keeps each row's `_fold` and partitions on features scaled with `shared_bounds`.
        """
        self.k, self.limits, self.levels = k, limits, []
        self._place, fold_cols = (
            (shared_bounds.scale, ["_fold"]) if shared_bounds else (np.asarray, [])
        )
        n_rows, self.n_groups, max_group_rows, row_bytes = _compute_size_stats(train_df)
        self.n_bytes = n_rows * row_bytes
        block_rows = max(limits.block_bytes // row_bytes, 1)
        region_rows = block_rows * _REGION_FILL_FACTOR
        depth = (
            math.ceil(math.log(max_group_rows / region_rows, limits.fan_out))
            if max_group_rows > block_rows
            else 0
        )
        # A neighbour can be missed at any region level or at the cell level, so split the recall budget across them.
        self._recall = recall ** (1 / (depth + 1))

        # Among rows with identical features, only the k with the smallest ids can ever be neighbours.
        if depth or self.n_bytes > limits.broadcast_bytes:
            candidates = _drop_excess_duplicates(train_df, k, fold_cols)
        else:
            dedup_keys = ["_group", *fold_cols, *value_hash("features")]
            candidates = first_per_key(
                train_df.repartition("_group"), dedup_keys, ["id"], k
            )
        rows = assign_root_region(
            scale(candidates).select(
                "_group", "id", "label", "draws", "features", *fold_cols
            )
        )
        rows = rows.withColumns({"_shuffle": F.xxhash64("id"), "_part": F.lit(0)})
        if depth:
            # A single level scans the vectors only twice, which does not justify a checkpoint.
            rows = checkpoint(rows) if depth > 1 else rows
            for levels_left in range(depth, 0, -1):
                self.levels.append(
                    checkpoint(self._divide(rows, block_rows, levels_left))
                )
                rows = self._send_home(rows, self.levels[-1])
            n_parts = F.ceil(F.count("*") / block_rows).cast("int").alias("_parts")
            self._crowded = materialize(
                rows.groupBy(*REGION_KEYS).agg(n_parts).filter("_parts > 1")
            )
            rows = self._with_parts(rows).withColumn(
                "_part", F.pmod(F.hash("id"), "_parts")
            )
        self.cells = self._cut_into_cells(rows, limits.rows_per_cell(recall))

    def step_down(
        self,
        rows: DataFrame,
        splits_df: DataFrame,
        key: str,
        selector: CellSelector | None = None,
    ) -> DataFrame:
        """Route each split region's rows to the subregions chosen by `selector`, or by default to the nearest one."""
        fan_out = self.limits.fan_out
        normalize = self._place

        def route_batches(
            split: pa.Table, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            subregions = None
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in chunks(len(batch))
            ):
                row = np.arange(len(chunk))
                region = chunk["_region"].to_numpy()
                if len(split):
                    subregions = subregions or deserialize_subregions(
                        split, width=len(chunk["features"][0])
                    )
                    if selector:
                        row, child_index = np.nonzero(selector(subregions, chunk))
                    else:
                        child_index = subregions.home(
                            normalize(to_feature_matrix(chunk))
                        )
                    region = child_region_id(region[row], child_index, fan_out)
                offsets = np.searchsorted(row, np.arange(len(chunk) + 1)).astype(
                    np.int32
                )
                yield chunk.append_column(
                    "_regions", pa.ListArray.from_arrays(offsets, region)
                )

        schema = rows.withColumn("_regions", F.lit(None).cast("array<bigint>")).schema
        routed_df = checkpoint(
            meet(
                rows,
                splits_df,
                REGION_KEYS,
                key,
                self.limits.task_rows,
                route_batches,
                schema,
            )
        )
        return routed_df.withColumn("_region", F.explode("_regions")).drop("_regions")

    def in_blocks(self, routed_df: DataFrame) -> DataFrame:
        """Replicate each routed query to every block of its region. Only oversized regions have multiple blocks."""
        if not self.levels:
            return routed_df.withColumn("_part", F.lit(0))
        part_ids = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        return self._with_parts(routed_df).withColumn("_part", part_ids).drop("_parts")

    def _send_home(self, rows: DataFrame, splits_df: DataFrame) -> DataFrame:
        """Route training rows as `step_down` does, avoiding the shuffle if the centroids can be broadcast."""
        if (
            splits_df.agg(F.sum(F.length("centres"))).first()[0] or 0
        ) > self.limits.broadcast_bytes:
            return self.step_down(rows, splits_df, "id")
        fan_out = self.limits.fan_out
        normalize = self._place
        splits_by_group = rows.sparkSession.sparkContext.broadcast(
            dict(iter_groups(splits_df.toArrow()))
        )

        @F.arrow_udf("bigint")
        def assign_subregion(
            groups: pa.Array, regions: pa.Array, features: pa.Array
        ) -> pa.Array:
            parent_ids = regions.to_numpy()
            vectors = normalize(
                to_feature_matrix(pa.record_batch([features], ["features"]))
            )
            assigned_ids = parent_ids.copy()
            for group, group_rows in iter_groups(
                pa.table({"_group": groups, "position": np.arange(len(groups))})
            ):
                if (splits := splits_by_group.value.get(group)) is not None:
                    group_indices = group_rows["position"].to_numpy()
                    for i, region in enumerate(splits["_region"].to_pylist()):
                        if len(
                            indices := group_indices[
                                parent_ids[group_indices] == region
                            ]
                        ):
                            subregions = deserialize_subregions(
                                splits.slice(i, 1), vectors.shape[1]
                            )
                            assigned_ids[indices] = child_region_id(
                                region, subregions.home(vectors[indices]), fan_out
                            )
            return pa.array(assigned_ids)

        return rows.withColumn("_region", assign_subregion(*REGION_KEYS, "features"))

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        return join_group_summary(rows, self._crowded, REGION_KEYS).fillna(1, "_parts")

    def _divide(self, rows: DataFrame, block_rows: int, levels_left: int) -> DataFrame:
        """Return one row per region larger than a block, with the centroids of its subregions."""
        k = self.k
        recall = self._recall
        fan_out = self.limits.fan_out
        normalize = self._place

        def fit_subregions(sample: pa.Table) -> pa.Table:
            shuffled = sample.sort_by("_shuffle")[: sample["_sample_rows"][0].as_py()]
            subregions = Cells.fit(
                normalize(to_feature_matrix(shuffled)),
                sample["_size"][0].as_py(),
                k,
                recall,
            )
            region_key = {name: sample[name][:1] for name in REGION_KEYS}
            return pa.table(
                {
                    **region_key,
                    "centres": [subregions.centres.tobytes()],
                    "probes": [subregions.probes],
                }
            )

        size = F.col("_size")
        n_subregions = F.least(
            F.ceil((size / (block_rows * _REGION_FILL_FACTOR)) ** (1 / levels_left)),
            F.lit(fan_out),
        )
        oversized_df = (
            rows.groupBy(*REGION_KEYS)
            .agg(F.count("*").alias("_size"))
            .filter(size > block_rows)
        )
        # Sample the rows with the smallest hashes. Filtering to twice their expected hash range is enough to keep them.
        return (
            join_group_summary(
                rows,
                materialize(
                    oversized_df.withColumn(
                        "_sample_rows", n_subregions * SAMPLE_ROWS_PER_CELL
                    )
                ),
                REGION_KEYS,
            )
            .filter(
                F.col("_shuffle") / 2.0**64 + 0.5 < 2 * F.col("_sample_rows") / size
            )
            .select(*REGION_KEYS, "_size", "_sample_rows", "_shuffle", "features")
            .groupBy(*REGION_KEYS)
            .applyInArrow(fit_subregions, _LEVEL_SCHEMA)
        )

    def _cut_into_cells(self, rows: DataFrame, cell_rows: int) -> DataFrame:
        k = self.k
        recall = self._recall
        normalize = self._place
        has_folds = "_fold" in rows.columns

        def partition_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("_shuffle")
            columns = dict(zip(_BLOCK_DTYPES, extract_block_arrays(block)))
            if has_folds:
                columns["folds"] = block["_fold"].to_numpy()
            vectors = columns["vectors"]
            sample_rows = max(1, len(block) // cell_rows) * SAMPLE_ROWS_PER_CELL
            cells = Cells.fit(normalize(vectors[:sample_rows]), len(block), k, recall)
            cell_ids = np.concatenate(
                [cells.home(normalize(vectors[chunk])) for chunk in chunks(len(block))]
            )
            indices_by_cell = group_indices_by_code(cell_ids, len(cells))
            return pa.table(
                {
                    **{
                        name: pa.repeat(block[name][0], len(cells))
                        for name in BLOCK_KEYS
                    },
                    "cell": np.arange(len(cells)),
                    "centre": [centroid.tobytes() for centroid in cells.centres],
                    "probes": [cells.probes] * len(cells),
                    **{
                        name: [column[idx].tobytes() for idx in indices_by_cell]
                        for name, column in columns.items()
                    },
                }
            )

        return rows.groupBy(*BLOCK_KEYS).applyInArrow(
            partition_block,
            f"{_CELLS_SCHEMA}, folds binary" if has_folds else _CELLS_SCHEMA,
        )


class LoadedBlock:
    """One block of `Index.cells`, deserialized for searching within a task."""

    def __init__(self, block: pa.Table, view: FoldView | None = None) -> None:
        order = np.argsort(block["cell"].to_numpy())

        def deserialize_column(name: str, dtype: type) -> list[np.ndarray]:
            return [
                np.frombuffer(block[name][cell].as_buffer(), dtype) for cell in order
            ]

        self._cells = deserialize_cells(block)
        width = self._cells.centres.shape[1]
        cell_arrays = zip(
            *(deserialize_column(name, dtype) for name, dtype in _BLOCK_DTYPES.items())
        )
        self._contents = [
            Block(vectors.reshape(-1, width), *rest) for vectors, *rest in cell_arrays
        ]
        if view:
            self._cells = view.cells(self._cells)
            self._contents = list(
                map(view.rows, self._contents, deserialize_column("folds", np.int32))
            )

    def nearest(
        self, queries: np.ndarray, k: int, p: int, radius: np.ndarray
    ) -> Matches:
        """Return each query's `k` nearest rows within its `radius`, searching its home cell, then others in range."""
        if len(self._cells) == 1 and len(self._contents[0].ids):
            return self._contents[0].nearest(queries, k, p, radius)
        # Queries with an unbounded radius get an initial bound from their home cell.
        home_mask = (
            self._cells.home(queries)[:, None] == np.arange(len(self._cells))
        ) & ~np.isfinite(radius)[:, None]

        def search_home_cells() -> Iterator[Matches]:
            for cell, query_indices in zip(
                self._contents, map(np.flatnonzero, home_mask.T)
            ):
                if len(query_indices) and len(cell.ids):
                    yield cell.nearest(
                        queries[query_indices], k, p, radius[query_indices]
                    ).among(query_indices)

        def probe_cells(
            current_matches: Matches, probe_mask: np.ndarray
        ) -> Iterator[Matches]:
            yield current_matches
            bound = np.minimum(radius, current_matches.radius(len(queries), k))
            for cell, query_mask in zip(
                self._contents, np.ascontiguousarray(probe_mask.T)
            ):
                active_clusters = [
                    indices
                    for cluster in clusters
                    if len(indices := cluster[query_mask[cluster]])
                ]
                if active_clusters and len(cell.ids):
                    yield cell.within(queries, active_clusters, k, p, bound)

        matches = Matches.best_of_stream(search_home_cells(), k)
        clusters = _cluster_queries(queries)
        candidate_mask = (
            self._cells.within_reach(
                queries, np.minimum(radius, matches.radius(len(queries), k)), p
            )
            & ~home_mask
        )
        # Most neighbours are in the few cells nearest a query cluster, so probe those first to tighten the radius.
        priority_mask = np.zeros_like(candidate_mask)
        for cluster in clusters:
            priority_mask[
                np.ix_(
                    cluster[~np.isfinite(radius[cluster])],
                    self._cells.around(queries[cluster], _INITIAL_PROBE_CELLS),
                )
            ] = True
        for probe_mask in (
            candidate_mask & priority_mask,
            candidate_mask & ~priority_mask,
        ):
            if probe_mask.any():
                matches = Matches.best_of_stream(probe_cells(matches, probe_mask), k)
        return matches


def _cluster_queries(queries: np.ndarray) -> list[np.ndarray]:
    """Cluster nearby queries and return each cluster's indices. Clustering affects search speed but never results."""
    if len(queries) < 2 * _TEAM_ROWS:
        return [np.arange(len(queries))]
    cluster_size = np.clip(len(queries) // _ENOUGH_TEAMS, _TEAM_ROWS, 2 * _TEAM_ROWS)
    sample = np.random.default_rng(0).permutation(
        queries[:: cluster_size // SAMPLE_ROWS_PER_CELL]
    )
    clusters = Cells.fit(sample, len(queries))
    return group_indices_by_code(clusters.home(queries), len(clusters))


def assign_root_region(rows: DataFrame) -> DataFrame:
    """Assign rows to region 0, the root region covering their entire group."""
    return rows.withColumn("_region", F.lit(0).cast("bigint"))


def _drop_excess_duplicates(
    train_df: DataFrame, k: int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the `k` rows with the smallest ids per group and feature vector, shuffling only ids and hashes."""
    dedup_keys = ["_group", *extra_keys, "_value"]
    hashed_df = train_df.withColumn("_value", F.struct(*value_hash("features")))
    first_ids_df = first_per_key(
        hashed_df.select(*dedup_keys, "id"), dedup_keys, ["id"], k + 1
    )
    window = Window.partitionBy(*dedup_keys).orderBy("id")
    ranked_df = first_ids_df.select(
        *dedup_keys,
        F.row_number().over(window).alias("_n"),
        F.lag("id").over(window).alias("_last"),
    )
    cutoffs_df = materialize(ranked_df.filter(F.col("_n") > k).drop("_n"))
    return join_group_summary(hashed_df, cutoffs_df, dedup_keys).filter(
        ~(F.col("id") > F.col("_last")).eqNullSafe(True)
    )


def _compute_size_stats(train_df: DataFrame) -> tuple[int, int, int, int]:
    """Return the row count, group count, row count of the largest group and bytes per row."""
    width = F.when(
        F.forall("features", lambda value: value.isNotNull()), F.size("features")
    ).otherwise(-1)
    sizes = train_df.groupBy("_group", width.alias("width")).count()
    totals = sizes.agg(
        F.sum("count"), F.count("*"), F.max("count"), F.min("width"), F.max("width")
    )
    n_rows, n_groups, max_group_rows, min_width, max_width = totals.fillna(0).first()
    if min_width < max(max_width, 0):
        raise ValueError(
            "feature vectors must have equal lengths and no missing values"
        )
    return n_rows, n_groups, max_group_rows, bytes_per_row(max_width)


def bytes_per_row(width: int) -> int:
    return width * 8 + _ROW_OVERHEAD_BYTES


def child_region_id(
    parent_id: int | np.ndarray, child_index: int | np.ndarray, fan_out: int
) -> int | np.ndarray:
    """Return a subregion's id, using heap-style numbering so that ids are unique across levels."""
    return parent_id * fan_out + child_index + 1


def deserialize_cells(block: pa.Table) -> Cells:
    """Build `Cells` from one block's rows of `Index.cells`."""
    centroids = block["centre"].take(np.argsort(block["cell"].to_numpy())).to_pylist()
    return Cells(
        np.stack([np.frombuffer(centroid) for centroid in centroids]),
        block["probes"][0].as_py(),
    )


def deserialize_subregions(split: pa.Table, width: int) -> Cells:
    """Build `Cells` from a region's row in one of the `Index.levels` tables."""
    return Cells(
        np.frombuffer(split["centres"][0].as_py()).reshape(-1, width),
        split["probes"][0].as_py(),
    )
