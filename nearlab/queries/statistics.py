"""Queries for feature distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.functions.vectors import nan_to_null, columns_to_array
from nearlab.operators import correlation, distributions
from nearlab.operators.drift import drift_report
from nearlab.operators.features import select_features
from nearlab.protocol import FEATURES
from nearlab.queries.inputs import (
    read_complete_requests,
    read_numeric_intake,
    read_labelled_specimens,
)
from nearlab.sources.scratch import checkpoint, materialize
from nearlab.sources.store import Store
from nearlab.sources.tables import read_table


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of registry rows per diagnosis."""
    return distributions.class_distribution(
        read_table(spark, data_dir, "specimens"), "diagnosis"
    )


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each registry feature, with the bin count chosen from the data."""
    return distributions.feature_histogram(
        read_table(spark, data_dir, "specimens"), FEATURES
    )


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each registry feature at 200 points."""
    return distributions.feature_density(
        read_table(spark, data_dir, "specimens"), FEATURES
    )


def approx_feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's density over all intake records, with enough accuracy for plotting."""
    numeric_df = checkpoint(read_numeric_intake(spark, data_dir).select(*FEATURES))
    return distributions.feature_density(
        numeric_df, FEATURES, terms=distributions.PLOT_TERMS, floor=0.0
    )


def reading_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift and out-of-range counts for new readings against the training data, per lab and feature."""
    readings = read_complete_requests(spark, data_dir, "lab_id")
    return drift_report(
        read_labelled_specimens(spark, data_dir), readings, FEATURES, ["lab_id"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of registry features."""
    return correlation.correlation_matrix(
        read_table(spark, data_dir, "specimens"), FEATURES
    )


def second_order_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlations between the columns of the feature correlation matrix."""
    return correlation.second_order_correlation(
        materialize(correlation_matrix(spark, data_dir))
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highly correlated feature pairs."""
    return correlation.correlated_pairs(correlation_matrix(spark, data_dir))


def feature_keep_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each feature should be kept or dropped as redundant."""
    return correlation.feature_keep_mask(correlation_matrix(spark, data_dir))


def drop_correlated(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Save the registry without its redundant features and return each row's retained features as an array."""
    specimens = read_table(spark, data_dir, "specimens").select(
        "id", "diagnosis", *FEATURES
    )
    pruned_df = Store.at(spark, out_folder).save(
        "specimens", correlation.drop_correlated(specimens, FEATURES)
    )
    feature_cols = select_features(pruned_df, "id", "diagnosis")
    return pruned_df.select(
        "id",
        "diagnosis",
        F.lit(",".join(feature_cols)).alias("kept_names"),
        nan_to_null(columns_to_array(feature_cols)).alias("kept_features"),
    )
