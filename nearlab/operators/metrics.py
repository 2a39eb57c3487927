"""Classification metrics for a DataFrame with the true class in `label` and the predicted class in `prediction`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.functions import scores
from nearlab.operators.joins import join_group_summary
from nearlab.sources.scratch import materialize

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


def count_outcomes(positive: int = 1) -> list[Column]:
    """Return aggregate expressions for `tn`, `fp`, `fn` and `tp`, ignoring rows with a null label or prediction."""
    actual = F.col("label") == positive
    predicted = F.col("prediction") == positive
    outcomes = (
        ~actual & ~predicted,
        ~actual & predicted,
        actual & ~predicted,
        actual & predicted,
    )
    return [
        F.count_if(outcome).alias(name)
        for name, outcome in zip(CONFUSION_COLUMNS, outcomes)
    ]


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), positive: int = 1
) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp` per group. Supports streaming DataFrames."""
    return predictions.groupBy(*by).agg(*count_outcomes(positive))


def confusion_matrix(
    predictions: DataFrame, classes: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_rows` per group for every (`label`, `prediction`) pair from the `classes` array, including zeros.

    Groups without predictions are omitted.
    """
    group_cols = [*by, "label", "prediction"]
    counts = materialize(
        predictions.groupBy(*group_cols).agg(F.count("*").alias("n_rows"))
    )
    class_pairs = (
        counts.select(*by, classes.alias("classes"))
        .distinct()
        .withColumn("label", F.explode("classes"))
        .withColumn("prediction", F.explode("classes"))
    )
    return join_group_summary(class_pairs, counts, group_cols).select(
        *group_cols, F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


def counts_to_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the output of `confusion_counts` into the long format of `confusion_matrix`."""
    cells = (
        F.struct(
            F.lit(i // 2).alias("label"),
            F.lit(i % 2).alias("prediction"),
            F.col(name).alias("n_rows"),
        )
        for i, name in enumerate(CONFUSION_COLUMNS)
    )
    return counts.select(*by, F.inline(F.array(*cells)))


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `accuracy`, the fraction of correct predictions, per group. Supports any number of classes."""
    return predictions.groupBy(*by).agg(
        F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("accuracy")
    )


def f1_score(
    predictions: DataFrame, by: Sequence[str] = (), positive: int = 1
) -> DataFrame:
    """Compute `f1` for the `positive` class per group, returning 0 where it is undefined."""
    return confusion_counts(predictions, by, positive).select(
        *by, scores.f1().alias("f1")
    )
