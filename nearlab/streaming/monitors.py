"""Running aggregates over a stream of raw, string-typed records. No watermark is set, so late rows always count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearlab.functions.cells import is_missing, is_number, label_code, to_numeric
from nearlab.functions.vectors import name_at, columns_to_array
from nearlab.operators.scaling import feature_bounds
from nearlab.protocol import FEATURES
from nearlab.sources.store import Store
from nearlab.streaming.runner import start
from nearlab.streaming.tables import UpsertTable

DAILY_AUDIT = UpsertTable("daily_audit", ("measured_day", "lab_id"))
REPEATED_IDS = UpsertTable("repeated_ids", ("id",))
BOUNDS = UpsertTable("bounds", ("feature",))


def audit_daily(
    records: DataFrame,
    store: Store,
    features: Sequence[str] = FEATURES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert class counts and missing/non-numeric row counts into `DAILY_AUDIT`, per measurement day and lab."""
    label = label_code(F.col("diagnosis"))
    counts_df = records.groupBy(
        F.to_date("measured_at").alias("measured_day"), "lab_id"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(label == 1).alias("n_m"),
        F.count_if(label == 0).alias("n_b"),
        F.count_if(
            F.exists(
                columns_to_array(["id", "diagnosis", *features], "string"), is_missing
            )
        ).alias("n_missing"),
        F.count_if(~F.forall(columns_to_array(features, "string"), is_number)).alias(
            "n_non_numeric"
        ),
    )
    return start(counts_df, store, partial(DAILY_AUDIT.write, store), "update", every)


def watch_repeated_ids(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert duplicate ids into `REPEATED_IDS`, setting `conflict` when their diagnoses disagree."""
    label = label_code(F.col("diagnosis"))
    duplicates_df = (
        records.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            (F.count("*") - 1).alias("n_repeats"),
            F.min("row_id").alias("first_row_id"),
            F.max("received_at").alias("last_received_at"),
            (F.min(label) < F.max(label)).eqNullSafe(True).alias("conflict"),
        )
        .filter(F.col("n_repeats") > 0)
    )
    return start(
        duplicates_df, store, partial(REPEATED_IDS.write, store), "update", every
    )


def track_bounds(
    records: DataFrame,
    store: Store,
    features: Sequence[str] = FEATURES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the count, minimum and maximum of each feature's finite values into `BOUNDS`."""
    numeric_df = records.select(
        F.transform(columns_to_array(features, "string"), to_numeric).alias("features")
    )
    bounds_df = (
        feature_bounds(numeric_df)
        .filter(F.col("n_values") > 0)
        .select(
            name_at("position", features).alias("feature"),
            "n_values",
            "min_value",
            "max_value",
        )
    )
    return start(bounds_df, store, partial(BOUNDS.write, store), "update", every)
