"""Partition the pairwise comparisons within a group into tiles small enough for a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearlab.operators.joins import join_group_summary
from nearlab.sources.scratch import materialize, get_target_parallelism

_BUNDLE_ROWS = 96


def build_pair_tiles(
    members: DataFrame, group_col: str, key_col: str, resolved: Column, weight: Column
) -> DataFrame:
    """Replicate members into tiles so each pair in a group is assigned to exactly one tile, unless both are `resolved`.

    A tile (`group_col`, `low`, `high`) pairs an unresolved bucket from `with_hash_buckets` with itself or a later one.
    The bucket id, `slab`, identifies each row's side. Fully resolved groups produce no tiles, regardless of size.
    """
    n_partners = F.when(
        F.col("slab") < F.col("open_slabs"), F.col("all_slabs")
    ).otherwise(F.col("open_slabs"))
    return (
        with_hash_buckets(members, group_col, key_col, resolved, weight)
        .select(
            *members.columns,
            "slab",
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("_partner"),
        )
        .withColumns(
            {"low": F.least("slab", "_partner"), "high": F.greatest("slab", "_partner")}
        )
        .drop("_partner")
    )


def with_hash_buckets(
    members: DataFrame, group_col: str, key_col: str, resolved: Column, weight: Column
) -> DataFrame:
    """Hash unresolved and `resolved` members by `key_col` into separate buckets, each with a total `weight` of about 1.

    Adds `slab` (the bucket id), `open_slabs` (the group's count of unresolved buckets, which are numbered first) and
    `all_slabs` (its total bucket count). Fully resolved groups are dropped.
    """
    flagged = members.withColumns({"_settled": resolved, "_load": weight})
    bucket_counts = flagged.groupBy(group_col).agg(
        F.ceil(F.sum(F.when(F.col("_settled"), 0).otherwise(F.col("_load")))).alias(
            "open_slabs"
        ),
        F.ceil(F.sum(F.when(F.col("_settled"), F.col("_load")).otherwise(0))).alias(
            "_settled_slabs"
        ),
    )
    n_unresolved = F.col("open_slabs")
    n_resolved = F.col("_settled_slabs")
    key_hash = F.xxhash64(key_col)
    bucket = F.when(
        F.col("_settled"), n_unresolved + F.pmod(key_hash, n_resolved)
    ).otherwise(F.pmod(key_hash, n_unresolved))
    return (
        join_group_summary(
            flagged, materialize(bucket_counts.filter(n_unresolved > 0)), [group_col]
        )
        .filter(n_unresolved.isNotNull())
        .select(
            *members.columns,
            bucket.alias("slab"),
            n_unresolved,
            (n_unresolved + n_resolved).alias("all_slabs"),
        )
    )


def apply_to_tiles(
    tiles: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to tiles keyed by the numeric `key_cols`, like `applyInArrow` but batching small tiles together."""

    def batch_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered = []
        for batch in batches:
            rows, offset = pa.Table.from_batches([*buffered, batch]), 0
            for start in (
                np.flatnonzero(
                    np.diff([rows[name].to_numpy() for name in key_cols]).any(axis=0)
                )
                + 1
            ):
                if start - offset >= _BUNDLE_ROWS:
                    yield rows[offset:start]
                    offset = start
            buffered = rows[offset:].to_batches()
        if buffered:
            yield pa.Table.from_batches(buffered)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_batch in batch_tiles(batches):
            yield from func(tile_batch).to_batches()

    return (
        tiles.repartition(get_target_parallelism(tiles.sparkSession), *key_cols)
        .sortWithinPartitions(*key_cols)
        .mapInArrow(process_partition, schema)
    )


def get_tile_side_indices(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices for each side of a tile. They are identical if the tile pairs a bucket with itself."""
    return [
        np.flatnonzero(tile["slab"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    ]
