"""Queries that prepare model input from the registry: feature vectors, scaling, labels, splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.functions.vectors import is_finite, name_at, columns_to_array, unpack
from nearlab.operators import features, labels, sampling
from nearlab.operators.scaling import MinMaxScaler, feature_bounds, merge_bounds
from nearlab.protocol import FEATURES
from nearlab.queries.inputs import read_labelled_specimens
from nearlab.sources.store import Store
from nearlab.sources.tables import read_table


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the registry's diagnosis and feature columns, dropping the patient id, lab id and timestamp."""
    specimens = read_table(spark, data_dir, "specimens")
    feature_cols = features.select_features(
        specimens, "id", "diagnosis", "lab_id", "measured_at"
    )
    return specimens.select("diagnosis", *feature_cols)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each specimen's diagnosis as a numeric label, or null if it does not exactly match a known class."""
    return features.encode_label(
        read_table(spark, data_dir, "specimens").select("id", "diagnosis"), "diagnosis"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's label and feature vector, and flag whether it is usable for training."""
    return features.assemble_features(
        read_table(spark, data_dir, "specimens"), "id", "diagnosis", FEATURES
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Save each feature's bounds and return the registry scaled to [0, 1]. Non-finite values become null."""
    finite_features = F.transform(
        columns_to_array(FEATURES), lambda value: F.when(is_finite(value), value)
    )
    features_df = read_table(spark, data_dir, "specimens").select(
        "id", finite_features.alias("features")
    )
    bounds = feature_bounds(features_df).withColumn(
        "feature", name_at("position", FEATURES)
    )
    scaler = MinMaxScaler(Store.at(spark, out_folder).save("bounds", bounds))
    return scaler.transform(features_df).select("id", *unpack("features", FEATURES))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each scan request to its patient's latest reported diagnosis."""
    requests = (
        read_table(spark, data_dir, "scan_requests")
        .select("request_id", "id")
        .distinct()
    )
    latest_labels = labels.latest_labels(
        read_table(spark, data_dir, "pathology_reports")
    )
    return labels.attach_labels(requests, latest_labels, "id", "request_id").select(
        "request_id", "id", "report_id", "label"
    )


def train_test_split(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Save an 80/20 train/test split of the usable specimens with its row counts, and return the assignments."""
    store = Store.at(spark, out_folder)
    split_df = store.save(
        "split",
        sampling.train_test_split(read_labelled_specimens(spark, data_dir)),
        partition_by=["role"],
    )
    dfs_by_role = {
        role: split_df.filter(F.col("role") == role) for role in ("train", "test")
    }
    store.save("row_counts", features.stage_counts(dfs_by_role, F.col("label") == 1))
    return split_df.select("id", "label", "role")


def kfold_assign(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Save the five-fold train/validation splits and return each usable specimen's validation fold."""
    splits = sampling.kfold_expand(
        sampling.kfold_assign(read_labelled_specimens(spark, data_dir))
    )
    saved_splits = Store.at(spark, out_folder).save(
        "folds", splits, partition_by=["fold", "role"]
    )
    return saved_splits.filter(F.col("role") == "validation").select(
        "id", "label", "fold"
    )


def kfold_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable specimen's role (train or validation) in each of the five folds."""
    splits = sampling.kfold_expand(
        sampling.kfold_assign(read_labelled_specimens(spark, data_dir))
    )
    return splits.select("fold", "role", "id", "label")


def kfold_scaler_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's min and max for the training and validation sets of every fold."""
    fold_bounds = feature_bounds(
        sampling.kfold_assign(read_labelled_specimens(spark, data_dir)), ["fold"]
    )
    return merge_bounds(sampling.kfold_expand(fold_bounds), ["fold", "role"]).select(
        "fold",
        "role",
        name_at("position", FEATURES).alias("feature"),
        F.col("n_values").alias("n_rows"),
        "min_value",
        "max_value",
    )


def bootstrap_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw five samples of the usable specimens with replacement, each 80% of the input size."""
    sample = sampling.bootstrap_sample(
        read_labelled_specimens(spark, data_dir).select("id", "label")
    )
    return sample.select("iteration", "draw", "id", "label")


def out_of_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-bag specimens for each bootstrap sample, comparing rows by value rather than by id."""
    assignments = sampling.bootstrap_assign(read_labelled_specimens(spark, data_dir))
    return sampling.out_of_bag(assignments).select("iteration", "id", "label")
