"""Skew-aware cogroup of any number of query rows with the bounded part of the index that each one needs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearlab.operators.joins import join_group_summary
from nearlab.sources.scratch import materialize, get_target_parallelism

# A key counts as large if this many keys of its size would fill a task.
_LARGE_KEYS_PER_TASK = 16
# Keeps tasks short enough to retry cheaply.
_MAX_BUFFERED_QUERIES = 2**20

CogroupFn = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def meet(
    visitors: DataFrame,
    hosts: DataFrame,
    on: Sequence[str],
    spread: str,
    least_visitors: int,
    visit: CogroupFn,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup `visitors` (the probe side) with `hosts` (the build side) by key and apply `visit`.

    Each call receives all build rows for a key, possibly none, and an iterator over a subset of its probe rows. Only
    the build rows are held in memory. Probe rows of large keys are ordered by key, salted with a hash of the `spread`
    column and split into equal ranges, one per task. This balances the load while adding at most one extra copy of a
    key's build rows per task. Build rows with no matching probe rows are not shuffled. `visitors` is scanned twice.
    """
    size, start = F.col("_size"), F.col("_start")
    key_counts = materialize(visitors.groupBy(*on).agg(F.count("*").alias("_size")))
    n_rows, n_keys = key_counts.agg(F.sum(size), F.count("*")).fillna(0).first()
    max_useful_tasks = max(n_keys, n_rows // least_visitors, 1)
    n_tasks = max(
        min(max_useful_tasks, get_target_parallelism(visitors.sparkSession)),
        math.ceil(n_rows / _MAX_BUFFERED_QUERIES),
    )

    is_large = size * (n_tasks * _LARGE_KEYS_PER_TASK) >= n_rows
    large_key_ranges = key_counts.filter(is_large).withColumns(
        {
            "_start": F.sum(size).over(Window.orderBy(*on)) - size,
            "_total": F.sum(size).over(Window.partitionBy()),
        }
    )
    key_stats = materialize(
        large_key_ranges.unionByName(
            key_counts.filter(~is_large), allowMissingColumns=True
        )
    )

    def get_task_id(offset: Column | int) -> Column:
        range_task_id = F.floor((start + offset) / F.col("_total") * n_tasks)
        return F.coalesce(range_task_id, F.pmod(F.xxhash64(*on), F.lit(n_tasks))).cast(
            "int"
        )

    probe_df = join_group_summary(visitors, key_stats, on).withColumn(
        "task", get_task_id(F.pmod(F.xxhash64(spread), size))
    )
    matched_build_df = join_group_summary(hosts, key_stats, on).filter(size.isNotNull())
    replicated_df = matched_build_df.withColumn(
        "task", F.explode(F.sequence(get_task_id(0), get_task_id(size - 1)))
    )
    tile_cols = ("task", F.xxhash64(*on).alias("tile"))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        build_batches, build_tile_id = [], None
        for (tile_id, is_build), group in groupby(
            _split_sorted_batches(batches), key=lambda item: item[0]
        ):
            rows = (batch for _, batch in group)
            if is_build:
                build_batches, build_tile_id = list(rows), tile_id
            else:
                yield from visit(
                    (
                        pa.Table.from_batches(build_batches)
                        if tile_id == build_tile_id
                        else pa.table({})
                    ),
                    rows,
                )

    return (
        replicated_df.select(*tile_cols, F.struct(*hosts.columns).alias("host"))
        .unionByName(
            probe_df.select(*tile_cols, F.struct(*visitors.columns).alias("visitor")),
            allowMissingColumns=True,
        )
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("tile", F.col("host").isNull())
        .mapInArrow(process_partition, schema)
    )


def _split_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split sorted batches wherever the tile or join side changes, and yield each slice keyed by its tile and side."""
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        is_build = batch["host"].is_valid().to_numpy(False)
        boundaries = (
            np.flatnonzero((tiles[1:] != tiles[:-1]) | (is_build[1:] != is_build[:-1]))
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(tiles)]):
            rows = batch["host" if is_build[start] else "visitor"][start:end]
            yield (tiles[start], is_build[start]), pa.record_batch(
                rows.flatten(), [field.name for field in rows.type]
            )
