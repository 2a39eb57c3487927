"""Exact neighbour search for large-scale cross-validation, with one stored index shared by all folds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.operators.neighbours.index import Index, bytes_per_row
from nearlab.operators.neighbours.limits import SearchLimits
from nearlab.operators.neighbours.stored import ALL_FOLDS, StoredSearch
from nearlab.operators.neighbours.views import FoldView, ScalerBounds
from nearlab.operators.scaling import MinMaxScaler
from nearlab.sources.folders import mounted_path
from nearlab.sources.scratch import new_scratch_path


class FoldSearch:
    """Finds out-of-fold neighbours, with the same results as a `NeighbourSearch` over each fold's training set.

    `NeighbourSearch` shuffles and stores a row once per fold that trains on it. This class stores it once, unscaled.
    A task loading a block for a fold excludes that fold's rows and scales the rest with the fold's training bounds.
    """

    def __init__(
        self,
        rows: DataFrame,
        k: int,
        scaler: MinMaxScaler,
        fold_bounds: Mapping[int, ScalerBounds],
        index_dir: str,
    ) -> None:
        train_df = rows.select(
            F.lit(ALL_FOLDS).alias("_group"),
            F.col("id").cast("bigint"),
            F.col("label").cast("int"),
            F.lit(1).alias("draws"),
            F.col("features").cast("array<double>"),
            F.col("fold").cast("int").alias("_fold"),
        )
        shared_bounds = ScalerBounds.around(fold_bounds.values())
        index = Index(
            train_df,
            lambda df: df,
            k,
            1.0,
            SearchLimits.of(rows.sparkSession),
            shared_bounds,
        )
        views = {
            str(fold): FoldView(fold, bounds, shared_bounds)
            for fold, bounds in fold_bounds.items()
        }
        self._scaler = scaler
        self._stored = StoredSearch(index, index_dir, views)

    @classmethod
    def if_large(
        cls, rows: DataFrame, k: int, scaler: MinMaxScaler
    ) -> FoldSearch | None:
        """Build a search over `rows`, which must have a `fold` column.

        Return None if the training sets are small enough to broadcast or shuffle, or scratch storage is not mounted.
        """
        spark = rows.sparkSession
        limits = SearchLimits.of(rows.sparkSession)
        fold_stats = scaler.with_bounds(
            rows.groupBy("fold").count().withColumn("role", F.lit("train"))
        ).collect()
        n_bytes = sum(
            row["count"] * bytes_per_row(len(row["_units"] or ())) for row in fold_stats
        )
        if n_bytes * (len(fold_stats) - 1) <= max(
            limits.broadcast_bytes, limits.shuffled_bytes
        ):
            return None
        index_dir = mounted_path(spark, new_scratch_path(spark, "neighbours"))
        fold_bounds = {
            row["fold"]: ScalerBounds(
                *np.array([row["_origins"], row["_units"]], float)
            )
            for row in fold_stats
        }
        return cls(rows, k, scaler, fold_bounds, index_dir) if index_dir else None

    def nearest(self, queries: DataFrame, ps: Sequence[int]) -> DataFrame:
        """Find neighbours as `NeighbourSearch.nearest` does, excluding rows in each query's own `fold`."""
        typed_cols = {
            "_group": F.col("fold").cast("string"),
            "features": F.col("features").cast("array<double>"),
        }
        return self._stored.search(
            self._scaler.transform(queries.withColumns(typed_cols)), ps
        )
