"""Start streaming queries that checkpoint progress and state to their store, so they resume after a restart."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nearlab.session import unless_set
from nearlab.sources.scratch import get_target_parallelism
from nearlab.sources.store import Store

# Duplicates and late rows must be recognised after any delay, so there is no watermark to evict state. Use RocksDB to
# keep this unbounded state on disk instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


def start(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to `write_batch`, which must tolerate a last-batch replay.

    If `every` is a trigger interval such as "1 minute", run until stopped; otherwise process available data and stop.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .option("checkpointLocation", store.path("progress"))
    )
    spark = stream_df.sparkSession
    # Each state partition is a separate RocksDB instance, so Spark's default of 200 is far too many for a small cluster.
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": get_target_parallelism(spark),
    }
    # A query copies the session config at startup, so the overrides are only needed while it starts.
    with _settings_lock, unless_set(spark, settings):
        return writer.foreachBatch(write_batch).start()
