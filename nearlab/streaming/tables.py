"""Sink tables for streaming queries.

Each micro-batch is stored as a separate part. Replaying a batch creates a new version of that part, so writes are
idempotent. Write cost scales with the size of the batch rather than the size of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.operators.joins import first_per_key
from nearlab.sources.store import Store

_SNAPSHOT_SUFFIX = "-snapshot"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. If `schema` is set, reading before the first batch returns an empty DataFrame."""

    name: str
    schema: str | None = None

    def write(self, store: Store, df: DataFrame, batch_id: int) -> DataFrame:
        return store.save(_part(self.name, batch_id), df)

    def read(self, store: Store) -> DataFrame:
        if self.schema and not store.parts(self.name):
            return store.spark.createDataFrame([], self.schema)
        return store.load_parts(self.name)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per `key`.

    Each batch stores only the changed rows, and reads return the latest row per key. Changes are periodically
    compacted into a snapshot, so readers never have more than `snapshot_every` parts to merge.
    """

    name: str
    key: tuple[str, ...]
    snapshot_every: int = 64

    def seed(self, store: Store, initial_df: DataFrame) -> None:
        """Write the initial rows that precede the first batch. Do nothing if the table already exists."""
        if not store.parts(self.name):
            self.write(store, initial_df, -1)

    def write(self, store: Store, updates_df: DataFrame, batch_id: int) -> DataFrame:
        batch_id_col = F.lit(batch_id).cast("bigint")
        saved_df = store.save(
            _part(self.name, batch_id), updates_df.withColumn("_batch", batch_id_col)
        )
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            store.save(
                _part(self.name, batch_id) + _SNAPSHOT_SUFFIX,
                self.read(store).withColumn("_batch", batch_id_col),
            )
        return saved_df.drop("_batch")

    def read(self, store: Store) -> DataFrame:
        parts = store.parts(self.name)
        active_parts = parts[
            max(
                (i for i, part in enumerate(parts) if part.endswith(_SNAPSHOT_SUFFIX)),
                default=0,
            ) :
        ]
        df = store.load_parts(self.name, active_parts)
        return (
            first_per_key(df, self.key, [F.desc("_batch")])
            if len(active_parts) > 1
            else df
        ).drop("_batch")


def _part(table_name: str, batch_id: int) -> str:
    return f"{table_name}/part-{batch_id + 1:010d}"
