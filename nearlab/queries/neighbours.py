"""Queries for nearest-neighbour search and k-NN classification of scan requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.functions import scores
from nearlab.functions.vectors import all_finite, minkowski, columns_to_array
from nearlab.functions.votes import share, sum_vote_weights
from nearlab.operators import neighbours
from nearlab.operators.classify import Classifier
from nearlab.operators.joins import salted_join
from nearlab.operators.labels import attach_labels, latest_labels
from nearlab.operators.metrics import CONFUSION_COLUMNS, count_outcomes
from nearlab.operators.scaling import MinMaxScaler
from nearlab.protocol import FEATURES, MAX_NEIGHBOURS, RECALL, Config
from nearlab.queries.inputs import (
    read_complete_requests,
    read_labelled_specimens,
    with_lab_name,
)
from nearlab.sources.tables import read_table


def minkowski_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances from each request to the same patient's registry row, with scaling fitted on the registry."""
    registry_df = read_table(spark, data_dir, "specimens").select(
        "id", columns_to_array(FEATURES).alias("features")
    )
    registry_df = registry_df.filter(all_finite(F.col("features"), len(FEATURES)))
    scaler = MinMaxScaler.fit(registry_df)
    requests_df = read_complete_requests(spark, data_dir, "id")
    pairs_df = salted_join(
        requests_df,
        registry_df.toDF("id", "registered"),
        ["id"],
        spread="request_id",
        how="inner",
    )
    pairs_df = scaler.transform(scaler.transform(pairs_df), "registered")
    request_vector = F.col("features")
    registry_vector = F.col("registered")
    return pairs_df.select(
        "request_id",
        "id",
        minkowski(request_vector, registry_vector, 1).alias("manhattan"),
        minkowski(request_vector, registry_vector, 2).alias("euclidean"),
    )


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 30 nearest labelled specimens for each request by Euclidean distance."""
    pairs_df = _find_nearest_specimens(spark, data_dir, MAX_NEIGHBOURS)
    return pairs_df.select("request_id", "rank", "neighbour_id", "label", "distance")


def approx_knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `knn_join` by searching only the index cells near each request."""
    pairs_df = _find_nearest_specimens(spark, data_dir, MAX_NEIGHBOURS, recall=RECALL)
    return pairs_df.select("request_id", "rank", "neighbour_id", "distance")


def knn_join_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's five nearest labelled specimens within the same lab, using per-lab scaling."""
    pairs_df = _find_nearest_specimens(spark, data_dir, 5, by=["lab_id"])
    return pairs_df.select(
        "request_id", "rank", "lab_id", "neighbour_id", "label", "distance"
    )


def knn_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each labelled specimen's 30 nearest other specimens by Manhattan distance, and flag matching labels."""
    specimens_df = read_labelled_specimens(spark, data_dir)
    pairs_df = neighbours.knn_self_join(
        specimens_df, MAX_NEIGHBOURS, p=1, scaler=MinMaxScaler.fit(specimens_df)
    )
    same_label = F.col("label") == F.col("neighbour_label")
    return pairs_df.select(
        "id", "rank", "neighbour_id", "distance", same_label.alias("same_label")
    )


def knn_predict_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request by majority vote of its 22 nearest specimens, and include the vote counts."""
    vote_cols = (
        sum_vote_weights(F.col("ballots"), label).cast("int").alias(f"votes_{label}")
        for label in (0, 1)
    )
    return _classify_requests(spark, data_dir, Config(22, "uniform", 2)).select(
        "request_id", *vote_cols, "prediction"
    )


def knn_predict_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request by distance-weighted vote of its 22 nearest specimens, with the malignant vote share."""
    predictions_df = _classify_requests(spark, data_dir, Config(22, "distance", 1))
    return predictions_df.select(
        "request_id", share(F.col("ballots"), 1).alias("share_1"), "prediction"
    )


def approx_knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request by majority vote of 22 approximate neighbours, searching only nearby index cells."""
    return _classify_requests(spark, data_dir, Config(22, "uniform", 1), RECALL).select(
        "request_id", "prediction"
    )


def served_quality_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the `knn_predict_uniform` predictions against the reported diagnoses for each lab."""
    labels_df = latest_labels(read_table(spark, data_dir, "pathology_reports")).select(
        "id", "label"
    )
    requests_df = attach_labels(
        read_complete_requests(spark, data_dir, "id", "lab_id"),
        labels_df,
        "id",
        "request_id",
    )
    lab_counts_df = (
        Classifier(read_labelled_specimens(spark, data_dir), Config(22, "uniform", 2))
        .predict(requests_df)
        .groupBy("lab_id")
        .agg(F.count("*").alias("n_predicted"), *count_outcomes())
    )
    return with_lab_name(lab_counts_df, data_dir).select(
        "lab_id",
        "lab_name",
        "n_predicted",
        (F.col("n_predicted") - scores.n_scored()).alias("n_unlabelled"),
        *CONFUSION_COLUMNS,
        scores.accuracy().alias("accuracy"),
        scores.f1().alias("f1"),
    )


def _find_nearest_specimens(
    spark: SparkSession,
    data_dir: str,
    k: int,
    by: Sequence[str] = (),
    recall: float = 1.0,
) -> DataFrame:
    train_df = read_labelled_specimens(spark, data_dir, *by)
    requests_df = read_complete_requests(spark, data_dir, *by)
    pairs_df = neighbours.knn_join(
        requests_df, train_df, k, 2, by, recall, MinMaxScaler.fit(train_df, by)
    )
    return pairs_df.withColumnRenamed("neighbour_label", "label")


def _classify_requests(
    spark: SparkSession, data_dir: str, config: Config, recall: float = 1.0
) -> DataFrame:
    classifier = Classifier(
        read_labelled_specimens(spark, data_dir), config, recall=recall
    )
    return classifier.predict(read_complete_requests(spark, data_dir))
