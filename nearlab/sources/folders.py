"""Path utilities built on the Hadoop FileSystem API, so they work on any file system that Spark supports."""

from __future__ import annotations

from contextlib import AbstractContextManager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from nearlab.session import unless_set

_FILE_OPEN_COST_BYTES = 128 * 2**10


def coalesce_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost so each task reads up to about 1,000 small files instead of the default 32."""
    return unless_set(spark, {"spark.sql.files.openCostInBytes": _FILE_OPEN_COST_BYTES})


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def count_matches(spark: SparkSession, pattern: str) -> int:
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return len(file_system.globStatus(path) or ())


def get_qualified_path(spark: SparkSession, location: str) -> str:
    """Return the absolute, URL-encoded path as it appears in Spark's file metadata, without the scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().getRawPath()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """Return the local file system path of `folder`, or None if it is in HDFS or an object store."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
