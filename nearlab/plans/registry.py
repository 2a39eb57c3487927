"""Upsert intake records into the registry, which holds one current row per patient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.functions.vectors import columns_to_array, quoted, unpack
from nearlab.operators.features import coerce_numeric, get_invalid_record_reason
from nearlab.operators.joins import first_per_key
from nearlab.plans.stages import run_concurrently
from nearlab.protocol import FEATURES
from nearlab.sources.digests import table_digest
from nearlab.sources.scratch import checkpoint
from nearlab.sources.store import Store


def create_registry(specimens: DataFrame, store: Store) -> None:
    """Initialise the `registry` table from `specimens`, unless it was already initialised from the same rows."""
    store.reserve(specimens=table_digest(specimens))
    if not store.has("registry"):
        store.save("registry", specimens)


def merge_intake(
    intake_df: DataFrame, store: Store, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Upsert each patient's latest valid record into `registry` and write invalid records to `quarantine`.

    A record replaces an existing row only if it was measured later, so the merge is idempotent.
    The merged registry is saved as a new table version and returned. Its `action` and `source_row_id` columns track
    each row's cumulative change across all merges, relative to the initial specimens.
    """
    invalid_reason = F.coalesce(
        get_invalid_record_reason("id", "diagnosis", features),
        F.when(F.col("measured_at").isNull(), "missing_measured_at"),
    )
    is_invalid = F.col("reason").isNotNull()
    # Parse the raw strings once, and retain them only for quarantined rows.
    validated_df = checkpoint(
        coerce_numeric(
            intake_df.withColumn("text", columns_to_array(features, "string")), features
        )
        .withColumn("reason", invalid_reason)
        .withColumn("text", F.when(is_invalid, F.col("text")))
    )
    raw_cols = dict(zip(features, unpack("text", features)))
    quarantine_df = validated_df.filter(is_invalid).select(
        *(raw_cols.get(name, name) for name in intake_df.columns), "reason"
    )
    latest_df = first_per_key(
        validated_df.filter(~is_invalid).drop("text"),
        ["id"],
        [F.desc("measured_at"), F.desc("row_id")],
    )
    merged_df = _upsert(
        store.load("registry"),
        latest_df,
        ["diagnosis", *features, "lab_id", "measured_at"],
    )
    registry_df, _ = run_concurrently(
        store.spark,
        lambda: store.save("registry", merged_df),
        lambda: store.save("quarantine", quarantine_df),
    )
    return registry_df


def _upsert(
    registry_df: DataFrame, updates_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    values = F.struct(*map(quoted, columns))
    old, new = F.col("old"), F.col("new")
    is_newer = new.isNotNull() & (
        old["measured_at"].isNull() | (old["measured_at"] < new["measured_at"])
    )
    if "action" not in registry_df.columns:
        registry_df = registry_df.withColumns(
            {"action": F.lit("kept"), "source_row_id": F.lit(None).cast("bigint")}
        )
    action = F.when(is_newer & (F.col("action") == "kept"), "updated").otherwise(
        F.nvl("action", F.lit("inserted"))
    )
    return (
        registry_df.select("id", "action", "source_row_id", values.alias("old"))
        .join(updates_df.select("id", "row_id", values.alias("new")), "id", "full")
        .select(
            "id",
            action.alias("action"),
            F.when(is_newer, F.col("row_id"))
            .otherwise(F.col("source_row_id"))
            .alias("source_row_id"),
            F.when(is_newer, new).otherwise(old).alias("current"),
        )
        .select("id", "action", "source_row_id", "current.*")
    )
