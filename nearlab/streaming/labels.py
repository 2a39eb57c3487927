"""Streaming joins and label upserts for diagnosis reports."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearlab.operators.features import encode_label
from nearlab.operators.labels import latest_labels, usable_reports
from nearlab.sources.store import Store
from nearlab.streaming.runner import start
from nearlab.streaming.tables import AppendTable, UpsertTable

PAIRS = AppendTable(
    "pairs",
    "request_id bigint, report_id bigint, id bigint, label int, wait_seconds bigint",
)
CURRENT_LABELS = UpsertTable("labels", ("id",))

_SALTS_PER_TASK = 2


def busy_patients(
    requests: DataFrame, reports: DataFrame, known_hot_ids: Sequence[int] = ()
) -> DataFrame:
    """Return the patient ids that are hot keys in past requests or reports, with `request_salts` and `report_salts`.

    Each side has at most `_SALTS_PER_TASK` hot keys per shuffle partition, so the result is safe to broadcast.
    The ids in `known_hot_ids`, such as a control slide's, get enough salts to spread across all tasks even if
    no data has arrived yet.
    """
    spark = requests.sparkSession
    total_salts = _SALTS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def find_hot_keys(df: DataFrame, salt_count_col: str) -> DataFrame:
        row_fraction = F.col("count") / df.select(F.count("*")).scalar()
        salt_counts = (
            df.groupBy("id")
            .count()
            .select(
                "id",
                F.ceil(row_fraction * total_salts).cast("int").alias(salt_count_col),
            )
        )
        return salt_counts.filter(F.col("id").isNotNull() & (F.col(salt_count_col) > 1))

    detected_keys = find_hot_keys(requests, "request_salts").join(
        find_hot_keys(reports, "report_salts"), "id", "full"
    )
    salts_per_side = math.ceil(math.sqrt(total_salts))
    known_keys = spark.createDataFrame(
        [
            (patient_id, salts_per_side, salts_per_side)
            for patient_id in set(known_hot_ids)
        ],
        detected_keys.schema,
    )
    return (
        detected_keys.filter(~F.col("id").isin(*known_hot_ids)).union(known_keys)
        if known_hot_ids
        else detected_keys
    )


def join_requests_with_reports(
    requests: DataFrame,
    reports: DataFrame,
    hot_keys: DataFrame,
    store: Store,
    days: int = 14,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each request to every diagnosis reported for its patient up to `days` days later, and append to `PAIRS`.

    Either side may arrive first, and arbitrarily late. The join key includes the id and a time bucket of `days` days,
    so a frequently tested patient's requests are compared only with reports close in time. The ids in `hot_keys`, from
    `busy_patients`, are also salted to reduce skew. The first run's `hot_keys` is saved and reused by all later runs.
    """
    salt_counts = F.broadcast(store.stage("busy_patients", lambda: hot_keys))

    def get_time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_date(F.to_date(timestamp_col)) / days)

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        """Deduplicate rows, assign each a salt for its own side, and replicate it across the other side's salts."""
        return (
            df.dropDuplicates([f"{side}_id"])
            .join(salt_counts, "id", "left")
            .fillna(1, ["request_salts", "report_salts"])
            .withColumn(
                f"{side}_salt", F.pmod(F.hash(f"{side}_id"), F.col(f"{side}_salts"))
            )
            .withColumn(
                f"{other_side}_salt",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_salts") - 1)),
            )
            .drop("request_salts", "report_salts")
        )

    valid_requests = requests.filter(F.col("id").isNotNull()).select(
        "request_id", "id", "requested_at"
    )
    current_and_next_bucket = F.explode(
        F.array(get_time_bucket("requested_at"), get_time_bucket("requested_at") + 1)
    )
    salted_requests = add_salts(valid_requests, "request", "report").withColumn(
        "period", current_and_next_bucket
    )
    salted_reports = add_salts(usable_reports(reports), "report", "request").withColumn(
        "period", get_time_bucket("reported_at")
    )
    wait_time = F.col("reported_at") - F.col("requested_at")
    pairs = (
        salted_requests.join(
            salted_reports, ["id", "period", "request_salt", "report_salt"]
        )
        .filter(wait_time.between(F.lit(timedelta(0)), F.lit(timedelta(days=days))))
        .select(
            "request_id",
            "report_id",
            "id",
            "label",
            wait_time.cast("bigint").alias("wait_seconds"),
        )
    )
    return start(pairs, store, partial(PAIRS.write, store), "append", trigger_interval)


def upsert_latest_labels(
    specimens: DataFrame,
    reports: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Seed `CURRENT_LABELS` with the registry's labels, then upsert each patient's latest reported label."""
    latest = latest_labels(reports)
    null_report_columns = (
        F.lit(None).cast(latest.schema[name].dataType).alias(name)
        for name in ("report_id", "reported_at")
    )
    CURRENT_LABELS.seed(
        store,
        encode_label(specimens, "diagnosis").select(
            "id", "label", *null_report_columns
        ),
    )
    return start(
        latest, store, partial(CURRENT_LABELS.write, store), "update", trigger_interval
    )
