"""Validate and classify streaming requests. Requests are deduplicated by `request_id`, with no watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearlab.functions.vectors import all_finite
from nearlab.operators.classify import Classifier
from nearlab.operators.features import get_invalid_vector_reason
from nearlab.operators.outliers import Fences
from nearlab.sources.scratch import cached
from nearlab.sources.store import Store
from nearlab.streaming.runner import start
from nearlab.streaming.tables import AppendTable

PASSED = AppendTable("passed")
QUARANTINE = AppendTable("quarantine")
ANSWERS = AppendTable("answers")


def validate_requests(
    requests: DataFrame, fences: Fences, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append requests whose features lie within all outlier `fences` to `PASSED`, and the rest to `QUARANTINE`.

    Quarantined rows include a `reason` and, unless the feature count is wrong, a list of `failures`.
    """
    n_features = len(fences.features)
    failures = F.when(F.size("features") == n_features, F.col("failures"))
    reason = F.coalesce(
        get_invalid_vector_reason(F.col("features"), n_features),
        F.when(F.size("failures") > 0, "outside_fences"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = fences.screen(batch_df, F.col("features")).withColumns(
            {"failures": failures, "reason": reason}
        )
        with cached(validated_df):
            PASSED.write(
                store,
                validated_df.filter(F.col("reason").isNull()).drop(
                    "failures", "reason"
                ),
                batch_id,
            )
            QUARANTINE.write(
                store, validated_df.filter(F.col("reason").isNotNull()), batch_id
            )

    return start(
        requests.dropDuplicates(["request_id"]), store, write_batch, "append", every
    )


def classify_requests(
    requests: DataFrame,
    classifier: Classifier,
    n_features: int,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append each request's `prediction` to `ANSWERS`, marking those without `n_features` finite values "rejected"."""
    status = (
        F.when(F.col("prediction").isNull(), "rejected")
        .otherwise("scored")
        .alias("status")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            predictions_df = classifier.predict(
                batch_df.filter(all_finite(F.col("features"), n_features))
            )
            responses_df = batch_df.join(predictions_df, "request_id", "left").select(
                "request_id", status, "prediction"
            )
            ANSWERS.write(store, responses_df, batch_id)

    deduplicated_df = requests.select("request_id", "features").dropDuplicates(
        ["request_id"]
    )
    return start(deduplicated_df, store, write_batch, "append", every)
