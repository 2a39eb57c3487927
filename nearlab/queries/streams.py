"""Queries that run a streaming job until all available input is processed, then return its output table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.operators.classify import Classifier
from nearlab.operators.outliers import Fences
from nearlab.protocol import FEATURES, Config
from nearlab.queries.inputs import read_labelled_specimens
from nearlab.sources.store import Store
from nearlab.sources.tables import read_table, stream_table
from nearlab.sources.uploads import unpack_uploads
from nearlab.streaming import files, labels, monitors, scoring, searches


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Ingest the uploaded CSV files and return per-file counts of records, malformed lines and usable rows."""
    store = Store.at(spark, out_folder)
    unpack_uploads(read_table(spark, data_dir, "csv_uploads"), store.path("uploads"))
    return files.ingest_backlog(store.path("uploads"), store)


def stream_daily_audit(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Aggregate class counts and data quality counts for the intake records by measurement date and lab."""
    store = Store.at(spark, out_folder)
    monitors.audit_daily(
        stream_table(spark, data_dir, "intake_rows"), store
    ).awaitTermination()
    return monitors.DAILY_AUDIT.read(store)


def stream_duplicate_keys(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Return the duplicate patient ids in the intake and flag those with conflicting diagnoses."""
    store = Store.at(spark, out_folder)
    monitors.watch_repeated_ids(
        stream_table(spark, data_dir, "intake_rows"), store
    ).awaitTermination()
    return monitors.REPEATED_IDS.read(store)


def stream_scaler_bounds(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Compute each feature's min-max scaling bounds over the intake records."""
    store = Store.at(spark, out_folder)
    monitors.track_bounds(
        stream_table(spark, data_dir, "intake_rows"), store
    ).awaitTermination()
    return monitors.BOUNDS.read(store)


def stream_fence_screen(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Validate new readings against the registry's outlier fences and return each failing feature with the reason."""
    store = Store.at(spark, out_folder)
    fences = Fences.independent(read_table(spark, data_dir, "specimens"), FEATURES)
    scoring.validate_requests(
        stream_table(spark, data_dir, "scan_requests"), fences, store
    ).awaitTermination()
    return scoring.QUARANTINE.read(store).select("request_id", F.inline("failures"))


def stream_knn_scoring(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Return one result per scan request: the majority label of its 22 nearest specimens, or a rejected status."""
    store = Store.at(spark, out_folder)
    requests = stream_table(spark, data_dir, "scan_requests")
    classifier = Classifier(
        read_labelled_specimens(spark, data_dir), Config(22, "uniform", 2)
    )
    scoring.classify_requests(
        requests, classifier, len(FEATURES), store
    ).awaitTermination()
    return scoring.ANSWERS.read(store)


def stream_attach_labels(
    spark: SparkSession,
    data_dir: str,
    out_folder: str | None = None,
    busy_ids: Sequence[int] = (),
) -> DataFrame:
    """Join each scan request to every diagnosis reported for its patient within the following two weeks.

    `busy_ids` lists patient ids to treat as hot keys and spread across tasks, even if the tables show no skew yet.
    """
    store = Store.at(spark, out_folder)
    tables = ("scan_requests", "pathology_reports")
    hot_keys = labels.busy_patients(
        *(read_table(spark, data_dir, table) for table in tables), busy_ids
    )
    requests, reports = (stream_table(spark, data_dir, table) for table in tables)
    labels.join_requests_with_reports(
        requests, reports, hot_keys, store
    ).awaitTermination()
    return labels.PAIRS.read(store)


def stream_label_upsert(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Return each patient's current label from the latest report, falling back to the registry label."""
    store = Store.at(spark, out_folder)
    reports = stream_table(spark, data_dir, "pathology_reports")
    labels.upsert_latest_labels(
        read_table(spark, data_dir, "specimens"), reports, store
    ).awaitTermination()
    return labels.CURRENT_LABELS.read(store)


def stream_leaderboard(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Return the best configuration so far for each hyperparameter search in the tuning log."""
    store = Store.at(spark, out_folder)
    searches.follow_searches(
        stream_table(spark, data_dir, "tuning_log"), store
    ).awaitTermination()
    return searches.LEADERS.read(store)
