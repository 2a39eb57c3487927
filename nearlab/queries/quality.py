"""Data quality queries for the intake records and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.functions.cells import missing_to_null
from nearlab.functions.vectors import columns_to_array
from nearlab.operators import audit, ordering
from nearlab.operators.features import encode_label
from nearlab.plans.registry import create_registry, merge_intake
from nearlab.protocol import FEATURES
from nearlab.queries.inputs import read_numeric_intake, read_raw_intake, with_lab_name
from nearlab.sources.store import Store
from nearlab.sources.tables import read_table

RECORD_COLUMNS = ("id", "diagnosis", *FEATURES)
_ROW_ID_RENAMES = {"first_seen": "first_row_id", "last_seen": "last_row_id"}


def intake_audit(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Save and return counts and percentages of duplicate rows, duplicate ids, and missing and non-numeric values."""
    report = audit.audit_report(
        read_raw_intake(spark, data_dir), "id", "diagnosis", FEATURES
    )
    return Store.at(spark, out_folder).save("audit", report)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw intake records."""
    return ordering.preview(
        read_table(spark, data_dir, "intake_rows").select("row_id", *RECORD_COLUMNS),
        ["row_id"],
    )


def registry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each registry column."""
    return audit.schema_profile(read_table(spark, data_dir, "specimens"))


def label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct intake diagnoses in order of first appearance. Invalid values have a null `label`."""
    intake_df = read_table(spark, data_dir, "intake_rows").withColumn(
        "diagnosis", missing_to_null(F.col("diagnosis"))
    )
    diagnoses = ordering.dense_row_index(
        audit.distinct_values(intake_df, "diagnosis", "row_id"), ["first_seen"]
    )
    return (
        encode_label(diagnoses, "diagnosis")
        .withColumnsRenamed(_ROW_ID_RENAMES)
        .select(
            F.col("row_index").cast("int").alias("position"),
            "diagnosis",
            "label",
            "first_row_id",
            "n_rows",
        )
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate intake record with its copy number and the row id of the first occurrence."""
    duplicates = audit.duplicate_rows(
        read_table(spark, data_dir, "intake_rows"),
        RECORD_COLUMNS,
        "row_id",
        carry=["id"],
    )
    return duplicates.withColumnsRenamed(_ROW_ID_RENAMES)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids in the intake. An id with more than one version has conflicting records."""
    duplicate_ids = audit.duplicate_keys(
        read_table(spark, data_dir, "intake_rows"), "id", RECORD_COLUMNS[1:], "row_id"
    )
    return duplicate_ids.withColumnsRenamed(_ROW_ID_RENAMES)


def approx_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lab's row count and approximate distinct counts of patients and records."""
    counts = audit.sketched_distinct_counts(
        read_table(spark, data_dir, "intake_rows"), "id", RECORD_COLUMNS, ["lab_id"]
    )
    return counts.withColumnRenamed("n_keys", "n_ids")


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per registry column, omitting columns that have none."""
    return audit.null_audit(read_table(spark, data_dir, "specimens"))


def non_numeric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intake features that have missing or non-numeric values, with the percentage and first example."""
    return audit.non_numeric_audit(
        read_table(spark, data_dir, "intake_rows"), FEATURES, "row_id"
    )


def non_numeric_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lab's intake features that have missing or non-numeric values, with the first example."""
    report = audit.non_numeric_audit(
        read_table(spark, data_dir, "intake_rows"), FEATURES, "row_id", ["lab_id"]
    )
    return with_lab_name(report, data_dir).select(
        "lab_id",
        "feature",
        "lab_name",
        "n_rows",
        "n_missing",
        "n_non_numeric",
        "example",
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the intake features as numbers and count the resulting nulls per record."""
    n_null = len(FEATURES) - F.size(F.array_compact(columns_to_array(FEATURES)))
    return read_numeric_intake(spark, data_dir).select(
        "row_id", "id", *FEATURES, n_null.alias("n_null")
    )


def dense_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive indices to the intake records, ordered by measurement time with nulls last."""
    intake_df = read_table(spark, data_dir, "intake_rows").select(
        "row_id", "measured_at"
    )
    return ordering.dense_row_index(
        intake_df, [F.asc_nulls_last("measured_at"), "row_id"]
    ).select("row_id", "row_index")


def registry_upsert(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Upsert each patient's latest valid intake record into a saved copy of the registry and return the result."""
    store = Store.at(spark, out_folder)
    create_registry(read_table(spark, data_dir, "specimens"), store)
    return merge_intake(read_raw_intake(spark, data_dir), store)
