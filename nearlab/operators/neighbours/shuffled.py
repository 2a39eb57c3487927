"""Shuffle-based neighbour search that co-partitions queries and blocks, for training sets of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.functions.vectors import value_hash
from nearlab.operators.joins import first_per_key, salted_join
from nearlab.operators.neighbours.blocks import NEIGHBOURS_TYPE, to_feature_matrix
from nearlab.operators.neighbours.cells import Cells
from nearlab.operators.neighbours.index import (
    BLOCK_KEYS,
    REGION_KEYS,
    CellSelector,
    Index,
    LoadedBlock,
    assign_root_region,
)
from nearlab.operators.neighbours.tiles import meet
from nearlab.sources.scratch import checkpoint

_SEARCH_KEYS = ["_query", "p"]
_QUERY_TYPE = "struct<a:bigint,b:bigint>"
_NEIGHBOUR_LISTS_SCHEMA = f"_query {_QUERY_TYPE}, p int, neighbours {NEIGHBOURS_TYPE}"


class ShuffledSearch:
    """A kNN join implemented as two equi-joins on the block key, based on Lu, Shen, Chen and Ooi (VLDB 2012).

    The first joins each query to its home region. The k-th distance found there is an upper bound on the search
    radius, and the second joins the query only to the regions within that radius. A query therefore probes a block at
    most once per metric, however many of its cells it needs. Queries are deduplicated before searching.
    """

    def __init__(self, index: Index) -> None:
        self.k = index.k
        self._index = index
        self._cells = checkpoint(index.cells)

    def search(self, queries: DataFrame, ps: Sequence[int]) -> DataFrame:
        passthrough_cols = [
            name for name in queries.columns if name not in ("_group", "features")
        ]
        keyed = checkpoint(
            queries.withColumn(
                "_query", F.struct(*value_hash("_group", "features")).cast(_QUERY_TYPE)
            )
        )
        distinct = checkpoint(
            first_per_key(
                keyed.select("_group", "_query", "features"), ["_query"], ["_group"]
            )
        )
        searches = self._descend(distinct).withColumn("p", F.explode(F.lit(list(ps))))
        results = self._merge(
            self._visit(searches.withColumn("_radius", F.lit(math.inf)))
        )
        if self._index.levels:
            home_results = checkpoint(results)
            results = self._merge(
                home_results.unionByName(
                    self._visit(self._further_visits(searches, home_results))
                )
            )
        joined = salted_join(
            keyed.select("_query", *passthrough_cols),
            results,
            ["_query"],
            spread="*",
            how="inner",
        )
        return joined.select(*passthrough_cols, "p", "neighbours")

    def _further_visits(
        self, searches: DataFrame, home_results: DataFrame
    ) -> DataFrame:
        """Return one row per search and non-home region within the radius given by `home_results`."""

        def within_radius(regions: Cells, rows: pa.RecordBatch) -> np.ndarray:
            mask = np.empty((len(rows), len(regions)), bool)
            for p, indices, queries, radius in _group_queries_by_metric(rows):
                mask[indices] = regions.within_reach(queries, radius, p)
            return mask

        radii = home_results.select(
            *_SEARCH_KEYS, F.get("neighbours", self.k - 1)["distance"].alias("_radius")
        )
        with_radius = searches.withColumnRenamed("_region", "_home").join(
            radii, _SEARCH_KEYS, "left"
        )
        probes = self._descend(
            checkpoint(with_radius.fillna(math.inf, "_radius")), within_radius
        )
        return probes.filter(F.col("_region") != F.col("_home"))

    def _descend(
        self, queries: DataFrame, selector: CellSelector | None = None
    ) -> DataFrame:
        queries = assign_root_region(queries)
        for level in self._index.levels:
            queries = self._index.step_down(queries, level, "_query", selector)
        return queries

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Return the `neighbours` within the radius, if any, for each search and each block of the region it probes."""
        k = self.k

        def search_block(
            block_table: pa.Table, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            if not len(block_table):
                return
            block = LoadedBlock(block_table)
            for batch in batches:
                for p, indices, queries, radius in _group_queries_by_metric(batch):
                    matches = block.nearest(queries, k, p, radius)
                    matched, inverse = np.unique(matches.query, return_inverse=True)
                    neighbours = matches._replace(query=inverse).to_arrow(len(matched))
                    columns = [
                        batch["_query"].take(indices[matched]),
                        np.full(len(matched), p, np.int32),
                        neighbours,
                    ]
                    yield pa.record_batch(columns, [*_SEARCH_KEYS, "neighbours"])

        block_probes = self._index.in_blocks(
            probes.select(*REGION_KEYS, *_SEARCH_KEYS, "features", "_radius")
        )
        return meet(
            block_probes,
            self._cells,
            BLOCK_KEYS,
            "_query",
            self._index.limits.task_rows,
            search_block,
            _NEIGHBOUR_LISTS_SCHEMA,
        )

    def _merge(self, lists: DataFrame) -> DataFrame:
        """Merge `neighbours` into one top-k list per search.

        Only the k lists with the nearest first entries can contribute to the result.
        """
        nearest = F.col("neighbours")[0]
        candidates = first_per_key(
            lists, _SEARCH_KEYS, [nearest["distance"], nearest["id"]], self.k
        )
        merged = F.slice(
            F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, self.k
        )
        return candidates.groupBy(*_SEARCH_KEYS).agg(merged.alias("neighbours"))


def _group_queries_by_metric(
    rows: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each distinct `p` with the indices, query vectors and radii of its rows."""
    ps = rows["p"].to_numpy()
    queries = to_feature_matrix(rows)
    radius = rows["_radius"].to_numpy()
    for p in np.unique(ps).tolist():
        indices = np.flatnonzero(ps == p)
        yield p, indices, queries[indices], radius[indices]
