"""Queries on the raw prediction log of other teams' tuning studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.functions import scores
from nearlab.operators import metrics, ranking
from nearlab.operators.ranking import BOOTSTRAP, CONFIG_KEYS, KFOLDS
from nearlab.operators.tuning_logs import (
    SEARCH_KEYS,
    SEARCH_PHASES,
    deduplicate_predictions,
    holdout_rows,
    is_scored,
    search_scores,
)
from nearlab.protocol import FOLDS, Grid
from nearlab.sources.store import Store
from nearlab.sources.tables import read_table

_MODEL_KEYS = ["study_id", *CONFIG_KEYS]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout confusion matrix for each study and configuration."""
    counts_df = metrics.confusion_counts(
        holdout_rows(read_table(spark, data_dir, "tuning_log")), _MODEL_KEYS
    )
    return metrics.counts_to_matrix(counts_df, _MODEL_KEYS)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout accuracy for each study and configuration."""
    return metrics.accuracy(
        holdout_rows(read_table(spark, data_dir, "tuning_log")), _MODEL_KEYS
    )


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout F1 for each study and configuration."""
    return metrics.f1_score(
        holdout_rows(read_table(spark, data_dir, "tuning_log")), _MODEL_KEYS
    )


def accuracy_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and the skipped row count per study, phase and configuration, pooling all splits."""
    return (
        deduplicate_predictions(read_table(spark, data_dir, "tuning_log"))
        .withColumn("prediction", F.when(is_scored(), F.col("prediction")))
        .groupBy(*SEARCH_KEYS, *CONFIG_KEYS)
        .agg(
            F.count_if(F.col("prediction").isNull()).alias("n_skipped"),
            *metrics.count_outcomes(),
        )
        .withColumns(
            {
                "n_scored": scores.n_scored(),
                "accuracy": scores.accuracy(),
                "f1": scores.f1(),
            }
        )
        .select(*SEARCH_KEYS, *CONFIG_KEYS, "n_scored", "n_skipped", "accuracy", "f1")
    )


def score_log(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Save and return the F1 of each searched configuration and split."""
    return Store.at(spark, out_folder).save(
        "scores", search_scores(read_table(spark, data_dir, "tuning_log"))
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank configurations by mean F1 within each study and tuning method."""
    return ranking.leaderboard(
        search_scores(read_table(spark, data_dir, "tuning_log")), SEARCH_KEYS
    )


def top_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five configurations per search, with their holdout F1 where available."""
    return (
        ranking.top_configs(leaderboard(spark, data_dir))
        .join(f1_score(spark, data_dir), _MODEL_KEYS, "left")
        .select(
            *SEARCH_KEYS,
            "rank",
            *CONFIG_KEYS,
            "mean_f1",
            F.col("f1").alias("holdout_f1"),
        )
    )


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout scores and their difference for each study's best cross-validation and bootstrap configurations."""
    counts_df = metrics.confusion_counts(
        holdout_rows(read_table(spark, data_dir, "tuning_log")), _MODEL_KEYS
    )
    method = F.when(F.col("phase") == "kfold", KFOLDS).otherwise(BOOTSTRAP)
    best_df = (
        ranking.top_configs(leaderboard(spark, data_dir), 1)
        .join(counts_df, _MODEL_KEYS)
        .withColumns(
            {
                "method": method,
                "accuracy_pct": scores.accuracy_pct(),
                "f1_pct": scores.f1_pct(),
            }
        )
    )
    return ranking.compare_methods(best_df, ["study_id"]).drop(*CONFIG_KEYS)


def param_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fits that each partial or interrupted search still needs to complete the full grid."""
    search_df = read_table(spark, data_dir, "tuning_log").filter(
        F.col("phase").isin(*SEARCH_PHASES)
    )
    return ranking.missing_fits(
        search_df, is_scored(), Grid(), "split_no", FOLDS, SEARCH_KEYS
    )
