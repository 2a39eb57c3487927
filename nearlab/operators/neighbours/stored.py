"""Neighbour search for a large index, which is written once to shared storage and read by tasks on demand."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.operators.neighbours.batches import answer, iter_group_chunks
from nearlab.operators.neighbours.blocks import Matches, to_feature_matrix
from nearlab.operators.neighbours.cells import Cells
from nearlab.operators.neighbours.index import (
    Index,
    LoadedBlock,
    deserialize_cells,
    child_region_id,
    deserialize_subregions,
)
from nearlab.operators.neighbours.views import FoldView
from nearlab.sources.scratch import get_target_parallelism

# The only group key in an index shared by several folds.
ALL_FOLDS = ""

# Each value holds a whole cell's numeric data, so compression and dictionary encoding do not help.
# Small row groups limit the writer's memory usage.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class StoredSearch:
    """Search an index stored as Parquet, with queries range-partitioned by home region and cell.

    Each task scans the blocks within the search radius for a chunk of queries, holding only one block and the best
    neighbours so far. Neither queries nor neighbour lists are replicated per block, so shuffle and write volumes are
    linear in the input size. `folder` must be mounted on every executor. If several folds share the index, `views` maps
    each query group to its fold's view.
    """

    def __init__(
        self, index: Index, folder: str, views: Mapping[str, FoldView] | None = None
    ) -> None:
        self._files = _IndexReader(
            Path(folder), index.k, index.limits.fan_out, bool(index.levels), views
        )
        _write_by_region(index.cells, f"file://{folder}/cells", "_part")
        if index.levels:
            _write_by_region(
                reduce(DataFrame.unionByName, index.levels),
                f"file://{folder}/divisions",
            )

    def search(self, queries: DataFrame, ps: Sequence[int]) -> DataFrame:
        reader = self._files

        def assign_home_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, chunk in iter_group_chunks(batches):
                if not reader.has_rows(group):
                    continue
                regions, cells = reader.homes(group, to_feature_matrix(chunk))
                yield from chunk.append_column("_region", [regions]).append_column(
                    "_cell", [cells]
                ).to_batches()

        home_cols = dict.fromkeys(["_region", "_cell"], F.lit(None).cast("bigint"))
        assigned = queries.mapInArrow(
            assign_home_cells, queries.withColumns(home_cols).schema
        )
        # The hash acts as a salt, spreading a hot cell across several tasks.
        partition_keys = ["_group", *home_cols, F.xxhash64(*queries.columns)]
        partitioned = assigned.repartitionByRange(
            get_target_parallelism(queries.sparkSession), *partition_keys
        )
        return answer(
            partitioned.sortWithinPartitions("_group", *home_cols).drop(*home_cols),
            ps,
            reader.has_rows,
            reader.nearest,
        )


class _IndexReader:
    """Executor-side reader for a stored index, which has one folder per region."""

    def __init__(
        self,
        folder: Path,
        k: int,
        fan_out: int,
        has_subregions: bool,
        views: Mapping[str, FoldView] | None = None,
    ) -> None:
        self._folder = folder
        self._k = k
        self._fan_out = fan_out
        self._is_divided = has_subregions
        self._views = views or {}

    def has_rows(self, group: str) -> bool:
        return bool(self._division(group, 0) or self._blocks(group, 0))

    def homes(self, group: str, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the region containing each query, and the query's cell in the first block of that region."""
        regions, cells = np.zeros((2, len(queries)), np.int64)
        for region, (indices,) in self._home_regions(group, queries):
            regions[indices] = region
            for block_path in self._blocks(group, region)[:1]:
                block_cells = deserialize_cells(
                    _read_parquet_folder(block_path, ["cell", "centre", "probes"])
                )
                cells[indices] = self._seen_by(group, block_cells).home(
                    queries[indices]
                )
        return regions, cells

    def nearest(
        self, group: str, queries: np.ndarray, ps: Sequence[int]
    ) -> list[Matches]:
        """Return each query's nearest rows per `p`, searching its home region and then the others within its radius."""
        results = [Matches()] * len(ps)
        home_regions = np.zeros(len(queries), np.int64)

        def search_region(
            region: int, query_indices: Sequence[np.ndarray], radii: np.ndarray
        ) -> None:
            for block_path in (
                self._blocks(group, region) if any(map(len, query_indices)) else ()
            ):
                block = LoadedBlock(
                    _read_parquet_folder(block_path), self._views.get(group)
                )
                for search_idx, (p, indices, radius) in enumerate(
                    zip(ps, query_indices, radii)
                ):
                    if len(indices):
                        matches = block.nearest(
                            queries[indices], self._k, p, radius[indices]
                        )
                        results[search_idx] = results[search_idx].merged(
                            matches.among(indices), self._k
                        )

        def get_current_radii() -> np.ndarray:
            return np.stack(
                [matches.radius(len(queries), self._k) for matches in results]
            )

        for region, (indices,) in self._home_regions(group, queries):
            home_regions[indices] = region
            search_region(
                region, [indices] * len(ps), np.full((len(ps), len(queries)), np.inf)
            )
        radii = get_current_radii()

        def within_radius(
            subregions: Cells, search_idx: int, indices: np.ndarray
        ) -> np.ndarray:
            return subregions.within_reach(
                queries[indices], radii[search_idx, indices], ps[search_idx]
            )

        for region, query_indices in self._descend(
            group, queries, [np.arange(len(queries))] * len(ps), within_radius
        ):
            # Keep infinite radii infinite, otherwise approximate results would depend on the region traversal order.
            tightened = np.where(np.isfinite(radii), get_current_radii(), radii)
            search_region(
                region,
                [indices[home_regions[indices] != region] for indices in query_indices],
                tightened,
            )
        return results

    def _home_regions(
        self, group: str, queries: np.ndarray
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        def is_home(subregions: Cells, _: int, indices: np.ndarray) -> np.ndarray:
            return subregions.home(queries[indices])[:, None] == np.arange(
                len(subregions)
            )

        return self._descend(group, queries, [np.arange(len(queries))], is_home)

    def _descend(
        self,
        group: str,
        queries: np.ndarray,
        query_indices: list[np.ndarray],
        selector: Callable[[Cells, int, np.ndarray], np.ndarray],
        region: int = 0,
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield each leaf region chosen by `selector`, with the indices of the queries routed to it for each search."""
        if not (division_path := self._division(group, region)):
            yield region, query_indices
            return
        subregions = self._seen_by(
            group,
            deserialize_subregions(
                _read_parquet_folder(division_path), queries.shape[1]
            ),
        )
        masks = [
            selector(subregions, search_idx, indices)
            for search_idx, indices in enumerate(query_indices)
        ]
        # Traverse the subregions with the most queries first, as they tighten the radii the most.
        for child in np.argsort(-sum(mask.sum(axis=0) for mask in masks)).tolist():
            routed = [
                indices[mask[:, child]] for indices, mask in zip(query_indices, masks)
            ]
            if any(map(len, routed)):
                yield from self._descend(
                    group,
                    queries,
                    routed,
                    selector,
                    child_region_id(region, child, self._fan_out),
                )

    def _seen_by(self, group: str, cells: Cells) -> Cells:
        return self._views[group].cells(cells) if group in self._views else cells

    def _division(self, group: str, region: int) -> Path | None:
        return (
            path
            if self._is_divided
            and (path := self._path("divisions", group, region)).exists()
            else None
        )

    def _blocks(self, group: str, region: int) -> list[Path]:
        return sorted(self._path("cells", group, region).glob("_part=*"))

    def _path(self, table: str, group: str, region: int) -> Path:
        # A missing folder only indicates an empty region if the table itself is accessible.
        if not (self._folder / table / "_SUCCESS").exists():
            raise FileNotFoundError(
                f"the neighbour index in {self._folder} cannot be reached from this executor"
            )
        index_group = ALL_FOLDS if group in self._views else group
        return (
            self._folder
            / table
            / f"region={hashlib.sha256(index_group.encode()).hexdigest()}-{region}"
        )


def _write_by_region(df: DataFrame, folder: str, *subpartition_cols: str) -> None:
    keyed_df = df.withColumn(
        "region", F.concat_ws("-", F.sha2("_group", 256), "_region")
    )
    keyed_df.write.options(**_PARQUET_OPTIONS).partitionBy(
        "region", *subpartition_cols
    ).parquet(folder)


def _read_parquet_folder(folder: Path, columns: list[str] | None = None) -> pa.Table:
    return pa.concat_tables(
        pq.ParquetFile(file).read(columns, use_threads=False)
        for file in folder.glob("*.parquet")
    )
