"""Versioned Parquet tables that never expose partial writes from an interrupted job."""

from __future__ import annotations

import hashlib
import logging
import threading
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from nearlab.sources.folders import make_folder, glob_paths
from nearlab.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_VERSION_GLOB = "v" + "[0-9]" * 6


class Store:
    """Versioned table storage in a job's output folder.

    Each save writes a new version, `<folder>/<table>/v000001` and so on, and reads use the latest version committed
    with a `_SUCCESS` marker. Nothing is overwritten or deleted, so readers still see the previous version during a write
    or after a failed one. Tables written incrementally are saved as parts named `<table>/<part>`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._stages: dict[str, DataFrame] = {}
        self._stage_locks: dict[str, threading.Lock] = {}

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Store:
        """Return the store in `folder`, or a new store under the checkpoint directory if no folder is given."""
        return cls(spark, folder or new_scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def reserve(self, **run_metadata: object) -> None:
        """Bind the store to a job's settings and inputs, so a run with different ones cannot reuse its stages."""
        for key, value in run_metadata.items():
            marker = f"_{key}-" + hashlib.sha256(repr(value).encode()).hexdigest()[:16]
            if not all(
                path.endswith(marker)
                for path in glob_paths(self.spark, self.path(f"_{key}-*"))
            ):
                raise ValueError(
                    f"{self.folder} holds the results of a run with other {key}; choose a new folder"
                )
            make_folder(self.spark, self.path(marker))

    def has(self, table: str) -> bool:
        return bool(self._finished(table))

    def save(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as the table's next version, and return the stored rows."""
        existing_versions = [
            int(path[-6:])
            for path in glob_paths(self.spark, self.path(f"{table}/{_VERSION_GLOB}"))
        ]
        path = self.path(f"{table}/v{max(existing_versions, default=0) + 1:06d}")
        start_time = time.monotonic()
        df.write.option(_SUCCESS_MARKER_SETTING, "true").partitionBy(
            *partition_by
        ).parquet(path)
        _log.info("wrote %s in %.1f s", path, time.monotonic() - start_time)
        return self.spark.read.schema(df.schema).parquet(path)

    def load(self, table: str) -> DataFrame:
        versions = self._finished(table)
        if not versions:
            raise FileNotFoundError(f"{self.path(table)} has no finished version")
        _log.info("reading %s", versions[-1])
        return self.spark.read.parquet(versions[-1])

    def stage(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Load the table if this or an earlier run committed it; otherwise build and save it. Thread-safe."""
        with self._stage_locks.setdefault(table, threading.Lock()):
            if table not in self._stages:
                self._stages[table] = (
                    self.load(table) if self.has(table) else self.save(table, build())
                )
            return self._stages[table]

    def parts(self, table: str) -> list[str]:
        """Return the sorted names of the table's committed parts."""
        return sorted(self._newest_parts(table))

    def load_parts(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Load the given parts of the table, or all committed parts by default."""
        latest_paths = self._newest_parts(table)
        if not latest_paths:
            raise FileNotFoundError(f"{self.path(table)} has no finished part")
        return self.spark.read.parquet(
            *(latest_paths[part] for part in (latest_paths if parts is None else parts))
        )

    def _newest_parts(self, table: str) -> dict[str, str]:
        return {path.split("/")[-2]: path for path in self._finished(f"{table}/*")}

    def _finished(self, table: str) -> list[str]:
        markers = glob_paths(self.spark, self.path(f"{table}/{_VERSION_GLOB}/_SUCCESS"))
        return [marker.removesuffix("/_SUCCESS") for marker in markers]
