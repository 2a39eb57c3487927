"""Schemas and readers for the lab tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from nearlab.protocol import FEATURES

MAX_BYTES_PER_BATCH = 256 * 2**30

_NUMBERS, _TEXTS = (
    ", ".join(f"{name} {data_type}" for name in FEATURES)
    for data_type in ("double", "string")
)
SCHEMAS = {
    "labs": "lab_id bigint, lab_name string",
    "specimens": f"id bigint, diagnosis string, {_NUMBERS}, lab_id bigint, measured_at timestamp_ntz",
    "intake_rows": (
        f"row_id bigint, id bigint, diagnosis string, {_TEXTS}, lab_id bigint, "
        "measured_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "csv_uploads": "upload_id bigint, lab_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "scan_requests": "request_id bigint, id bigint, lab_id bigint, requested_at timestamp_ntz, features array<double>",
    "pathology_reports": "report_id bigint, id bigint, diagnosis string, reported_at timestamp_ntz",
    "tuning_log": (
        "study_id bigint, phase string, k int, weight string, p int, split_no int, case_id bigint, "
        "label int, prediction int, logged_at timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, table: str, key: str
) -> DataFrame:
    """Read a table for CPU-bound work, repartitioning by `key` if it has fewer partitions than there are cores."""
    df = read_table(spark, data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    # The file source requires a directory unless the path is a glob pattern, and a table may be a single file.
    return (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[table])
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that limits micro-batch size and does not skip files with old modification times."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge="36500d"
    )
