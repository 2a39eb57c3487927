"""Checksums that let a job's store detect whether its input has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearlab.functions.vectors import quoted
from nearlab.sources.folders import get_qualified_path, coalesce_small_files

# Bits dropped from each 64-bit line hash so that the decimal sums cannot overflow for any file.
_SPARE_BITS = 24


def table_digest(df: DataFrame) -> str:
    """Compute a checksum of all values in `df` in one scan, independent of row order and partitioning."""
    # xxhash64 skips nulls, so include null flags to distinguish the same value in different columns.
    row_hash = F.xxhash64(
        "*",
        F.expr(f"array({', '.join(f'isnull({quoted(name)})' for name in df.columns)})"),
    )
    n_rows, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))
    ).first()
    return f"{n_rows}:{hash_sum}"


def folder_digest(spark: SparkSession, folder: str) -> str:
    """Compute a checksum of a folder's relative file paths and contents in one scan, independent of its location.

    Files of any size and format are read as lines, in input splits. Each line's hash is weighted by its line number, so
    the checksum depends on line order but not on split boundaries.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    relative_path = F.substring_index(
        "_metadata.file_path", get_qualified_path(spark, folder), -1
    ).alias("name")
    file_sizes = reader.load(str(folder), format="binaryFile").select(
        relative_path, "length"
    )
    lines = reader.text(str(folder), lineSep="\n").select(
        relative_path,
        F.col("_metadata.file_block_start").alias("split"),
        F.shiftright(F.xxhash64("value"), _SPARE_BITS)
        .cast("decimal(13, 0)")
        .alias("hash"),
        F.monotonically_increasing_id().alias("serial"),
    )
    split_stats = lines.groupBy("name", "split").agg(
        F.count("*").alias("n_lines"),
        F.sum("hash").alias("plain"),
        (
            F.sum(F.col("hash") * F.col("serial")) - F.sum("hash") * F.max("serial")
        ).alias("from_last_line"),
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("name").orderBy("split"))
    split_checksums = split_stats.select(
        "name", (F.col("from_last_line") + F.col("plain") * last_line_no).alias("share")
    )
    with coalesce_small_files(spark):
        return table_digest(
            split_checksums.groupBy("name")
            .agg(F.sum("share").alias("content"))
            .union(file_sizes)
        )
