"""Queries that detect and remove outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.functions.cells import label_code
from nearlab.functions.vectors import all_finite, columns_to_array
from nearlab.operators import features, outliers
from nearlab.operators.ordering import dense_row_index
from nearlab.operators.outliers import FenceRule, Fences
from nearlab.operators.sampling import train_test_split
from nearlab.protocol import FEATURES
from nearlab.queries.inputs import read_numeric_intake
from nearlab.sources.scratch import checkpoint
from nearlab.sources.store import Store
from nearlab.sources.tables import read_table

RANK_ERROR = 0.001
_QUANTILE_RENAMES = {"q_low": "q15", "q_high": "q85"}


def quantile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact outlier fences over the whole registry, and count the values outside them."""
    fences_df = outliers.quantile_fences(
        read_table(spark, data_dir, "specimens"), FEATURES
    )
    return fences_df.drop("n_not_finite").withColumnsRenamed(_QUANTILE_RENAMES)


def approx_quantile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's outlier fences over all intake records, with a quantile rank error of at most 0.1%."""
    fences_df = outliers.sketched_fences(
        read_numeric_intake(spark, data_dir), FEATURES, RANK_ERROR
    )
    return fences_df.withColumnsRenamed(_QUANTILE_RENAMES)


def fence_filter(spark: SparkSession, data_dir: str, feature: str = "f04") -> DataFrame:
    """Return the specimens whose `feature` value is within its fences, inclusive and with a rounding tolerance."""
    specimens_df = read_table(spark, data_dir, "specimens").select(
        "id", "diagnosis", feature
    )
    lower_bound, upper_bound = Fences.independent(
        specimens_df, [feature]
    ).passing_ranges()[feature]
    return outliers.fence_filter(specimens_df, feature, lower_bound, upper_bound)


def remove_outliers(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Remove outlier specimens, save the inliers and row counts, and return the inliers with a new row index."""
    specimens_df = read_table(spark, data_dir, "specimens")
    store = Store.at(spark, out_folder)
    inliers_df = store.save(
        "survivors", outliers.remove_outliers(specimens_df, FEATURES)
    )
    store.save(
        "row_counts",
        _count_stage_rows({"loaded": specimens_df, "without_outliers": inliers_df}),
    )
    return dense_row_index(inliers_df.select("id", "diagnosis"), ["id"])


def outlier_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's fences and removed row counts during sequential outlier removal."""
    specimens_df = read_table(spark, data_dir, "specimens")
    trace_df = Fences.sequential(specimens_df, FEATURES).trace(specimens_df)
    return trace_df.select(
        "feature",
        "n_before",
        "lo",
        "hi",
        "n_not_finite",
        "n_below",
        "n_above",
        "n_after",
    )


def remove_outliers_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each specimen with the feature, if any, that makes it an outlier under its own lab's fences."""
    specimens_df = read_table(spark, data_dir, "specimens")
    return (
        Fences.sequential(specimens_df, FEATURES, by=["lab_id"])
        .flag(specimens_df)
        .select("id", "lab_id", "removed_by")
    )


def approx_outlier_removal(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Filter complete intake records by approximate fences, save the inliers, and return the per-feature trace."""
    complete_df = checkpoint(read_numeric_intake(spark, data_dir)).filter(
        all_finite(columns_to_array(FEATURES), len(FEATURES))
    )
    fences = Fences.sequential(
        complete_df, FEATURES, FenceRule(tolerance=0.0, rank_error=RANK_ERROR)
    )
    Store.at(spark, out_folder).save("survivors", fences.keep(complete_df))
    trace_df = fences.trace(complete_df).withColumnsRenamed(_QUANTILE_RENAMES)
    return trace_df.select("feature", "n_before", "q15", "q85", "lo", "hi", "n_after")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and malignant specimens remaining at each preprocessing stage."""
    specimens_df = read_table(spark, data_dir, "specimens")
    usable_df = specimens_df.filter(features.is_usable("diagnosis", FEATURES))
    inliers_df = checkpoint(
        outliers.remove_outliers(usable_df, FEATURES).select("id", "diagnosis")
    )
    split_df = train_test_split(inliers_df)
    splits = {
        role: split_df.filter(F.col("role") == role) for role in ("train", "test")
    }
    return _count_stage_rows(
        {
            "loaded": specimens_df,
            "usable": usable_df,
            "without_outliers": inliers_df,
            **splits,
        }
    )


def _count_stage_rows(stages: dict[str, DataFrame]) -> DataFrame:
    return features.stage_counts(stages, label_code(F.col("diagnosis")) == 1)
