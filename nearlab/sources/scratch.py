"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUMMARY_ROWS = 10_000

_TASKS_PER_CORE = 4
_folder_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir`, which may be left unset only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="nearlab-")
            )
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` on the executors and unpersist it on exit. Unlike a checkpoint, this leaves no files behind."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse: as a local relation if it has at most `SUMMARY_ROWS` rows, otherwise as a checkpoint."""
    # Arrow rejects a null struct whose fields are declared non-nullable.
    schema = df.schema.toNullable()
    nullable_df = df.select(
        *(
            df[i].cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        )
    )
    head = nullable_df.limit(SUMMARY_ROWS + 1).toArrow()
    if head.num_rows > SUMMARY_ROWS:
        return checkpoint(df)
    return df.sparkSession.createDataFrame(head, schema)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster with CPU-bound work, regardless of input size."""
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        cores,
        partitions if dynamic_allocation else min(partitions, _TASKS_PER_CORE * cores),
    )
