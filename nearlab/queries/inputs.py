"""Shared helpers for reading the lab tables used as query inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.functions.vectors import all_finite
from nearlab.operators.features import coerce_numeric, labelled_vectors
from nearlab.protocol import FEATURES
from nearlab.sources.digests import table_digest
from nearlab.sources.store import Store
from nearlab.sources.tables import read_table, read_repartitioned_table
from nearlab.sources.uploads import unpack_uploads


def read_labelled_specimens(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read specimens with a known diagnosis and finite features as `id`, `label`, `features` and `extra_cols`."""
    return labelled_vectors(
        read_table(spark, data_dir, "specimens"),
        "id",
        "diagnosis",
        FEATURES,
        extra_cols,
    )


def read_complete_requests(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read deduplicated scan requests with complete, finite features as `request_id`, `features` and `extra_cols`."""
    requests_df = read_table(spark, data_dir, "scan_requests").filter(
        all_finite(F.col("features"), len(FEATURES))
    )
    return requests_df.select("request_id", "features", *extra_cols).dropDuplicates(
        ["request_id"]
    )


def read_raw_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw intake records, repartitioned for queries that process every field."""
    return read_repartitioned_table(spark, data_dir, "intake_rows", "row_id")


def read_numeric_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the intake records with their features parsed as doubles."""
    return coerce_numeric(read_raw_intake(spark, data_dir), FEATURES)


def stage_uploaded_files(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> str:
    """Write uploads as CSV files and return their folder: a new one, or one in `out_folder` that resumed jobs reuse."""
    uploads_df = read_table(spark, data_dir, "csv_uploads")
    store = Store.at(spark, out_folder)
    if out_folder:
        store.reserve(uploads=table_digest(uploads_df))
    unpack_uploads(uploads_df, store.path("uploads"))
    return store.path("uploads")


def with_lab_name(df: DataFrame, data_dir: str) -> DataFrame:
    return df.join(read_table(df.sparkSession, data_dir, "labs"), "lab_id", "left")
