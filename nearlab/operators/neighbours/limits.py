"""Configurable size limits for neighbour search."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.nearlab.neighbours."


@dataclass(frozen=True)
class SearchLimits:
    """Size limits, each configurable in the Spark session as `spark.nearlab.neighbours.<name>`.

    No limit affects the results of an exact search. The first four determine the index structure, so they can affect
    the results of an approximate search; the last three only control how the work is distributed.
    """

    # Size limit for a block: the training rows that a task holds in memory at once.
    block_bytes: int = 128 * 2**20
    # Target number of training rows per cell, for exact and approximate search respectively.
    cell_rows: int = 8192
    probed_cell_rows: int = 2048
    # Maximum number of subregions per region, which bounds the centroid count and the sample used to fit them.
    fan_out: int = 1024
    # An index with one block per group is broadcast up to this size.
    broadcast_bytes: int = 128 * 2**20
    # Other indexes are shuffled up to this size. Larger ones are written to the shared directory if it is mounted.
    shuffled_bytes: int = 128 * 2**20
    # Minimum number of queries required to replicate a shuffled block to an additional task.
    task_rows: int = 8192

    def rows_per_cell(self, recall: float) -> int:
        return self.cell_rows if recall == 1 else self.probed_cell_rows

    @classmethod
    def of(cls, spark: SparkSession) -> SearchLimits:
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + field.name, str(field.default)))
                for field in fields(cls)
            )
        )
