"""Find the k nearest training rows for each query without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.operators.neighbours.broadcast import BroadcastSearch
from nearlab.operators.neighbours.index import Index
from nearlab.operators.neighbours.limits import SearchLimits
from nearlab.operators.neighbours.shuffled import ShuffledSearch
from nearlab.operators.neighbours.stored import StoredSearch
from nearlab.operators.scaling import MinMaxScaler
from nearlab.protocol import METRICS
from nearlab.sources.folders import mounted_path
from nearlab.sources.scratch import new_scratch_path, get_target_parallelism

# A stored index has at least one file per group.
_MAX_STORED_GROUPS = 10_000


class NeighbourSearch:
    """A reusable k-nearest-neighbour search that partitions the training rows into cells once.

    `train` has a unique integer `id`, an integer `label`, the array `features` and, optionally, `draws`: the number of
    neighbours the row counts as. With `by`, a query only matches training rows with the same values in those columns,
    and nulls never match. A `recall` below 1 makes the search approximate: each query probes only as many cells as are
    needed to achieve that recall on a sample of the training rows. Even then, a query's result is independent of the
    other queries and of how rows are partitioned or distributed. If given, `scaler` is applied to both sides.
    """

    def __init__(
        self,
        train: DataFrame,
        k: int,
        by: Sequence[str] = (),
        recall: float = 1.0,
        scaler: MinMaxScaler | None = None,
    ) -> None:
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                f"need k >= 1 and 0 < recall <= 1, not k={k} and recall={recall}"
            )
        self.by, self._scaler = list(by), scaler
        limits = SearchLimits.of(train.sparkSession)
        draws = F.col("draws") if "draws" in train.columns else F.lit(1)
        casts = {
            "id": F.col("id").cast("bigint"),
            "label": F.col("label").cast("int"),
            "draws": draws.cast("int"),
        }
        index = Index(
            self._with_group(train).withColumns(casts), self._scaled, k, recall, limits
        )
        self._strategy = _choose_strategy(index)

    def nearest(self, queries: DataFrame, ps: Sequence[int]) -> DataFrame:
        """Return one row per query and Minkowski exponent `p`.

        The output has the query's columns except `features`, plus `p` and `neighbours`. `neighbours` lists up to k
        nearest `(distance, id, label)`, with ties broken by ascending id. Queries with no training rows are dropped.
        """
        if not set(ps) <= set(METRICS):
            raise ValueError(f"p must be one of {METRICS}, not {ps}")
        queries = self._with_group(queries)
        # A query costs far more to search than to shuffle. StoredSearch does its own repartitioning.
        if not isinstance(self._strategy, StoredSearch):
            queries = queries.repartition(
                get_target_parallelism(queries.sparkSession),
                F.xxhash64(*queries.columns),
            )
        return self._strategy.search(self._scaled(queries), ps)

    def _scaled(self, rows: DataFrame) -> DataFrame:
        return self._scaler.transform(rows) if self._scaler else rows

    def _with_group(self, rows: DataFrame) -> DataFrame:
        group_key = F.to_json(F.struct(*self.by)) if self.by else F.lit("")
        valid_df = rows.dropna(subset=self.by) if self.by else rows
        return valid_df.withColumns(
            {"_group": group_key, "features": F.col("features").cast("array<double>")}
        )


def _choose_strategy(index: Index) -> BroadcastSearch | StoredSearch | ShuffledSearch:
    if not index.levels and index.n_bytes <= index.limits.broadcast_bytes:
        return BroadcastSearch(index)
    if (
        index.n_bytes > index.limits.shuffled_bytes
        and index.n_groups <= _MAX_STORED_GROUPS
    ):
        spark = index.cells.sparkSession
        if folder := mounted_path(spark, new_scratch_path(spark, "neighbours")):
            return StoredSearch(index, folder)
    return ShuffledSearch(index)


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    p: int,
    by: Sequence[str] = (),
    recall: float = 1.0,
    scaler: MinMaxScaler | None = None,
) -> DataFrame:
    """Return one row per query and neighbour.

    The output has the query's columns except `features`, plus `rank`, `neighbour_id`, `neighbour_label` and `distance`.
    """
    return _explode_neighbours(
        NeighbourSearch(train, k, by, recall, scaler).nearest(queries, [p])
    )


def knn_self_join(
    rows: DataFrame,
    k: int,
    p: int,
    by: Sequence[str] = (),
    recall: float = 1.0,
    scaler: MinMaxScaler | None = None,
) -> DataFrame:
    """Run `knn_join` of the training rows against themselves, excluding self-matches but not a row's duplicates."""
    neighbours_df = NeighbourSearch(rows, k + 1, by, recall, scaler).nearest(rows, [p])
    without_self = F.filter(
        "neighbours", lambda neighbour: neighbour["id"] != F.col("id")
    )
    return _explode_neighbours(
        neighbours_df.withColumn("neighbours", F.slice(without_self, 1, k))
    )


def _explode_neighbours(df: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in df.columns if name not in ("p", "neighbours")]
    return df.select(
        *passthrough_cols,
        F.posexplode_outer("neighbours").alias("_position", "_neighbour"),
    ).select(
        *passthrough_cols,
        (F.col("_position") + 1).alias("rank"),
        F.col("_neighbour.id").alias("neighbour_id"),
        F.col("_neighbour.label").alias("neighbour_label"),
        "_neighbour.distance",
    )
