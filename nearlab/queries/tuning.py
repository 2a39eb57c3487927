"""Queries that tune and evaluate classifiers on the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.functions.vectors import all_finite
from nearlab.functions.votes import share
from nearlab.operators import tuning
from nearlab.operators.classify import Classifier
from nearlab.operators.metrics import confusion_matrix
from nearlab.operators.ranking import CONFIG_KEYS, leaderboard, top_configs
from nearlab.operators.sampling import kfold_expand, train_test_split
from nearlab.plans import promotion
from nearlab.plans.model import fit_model, score_requests
from nearlab.plans.registry import create_registry, merge_intake
from nearlab.plans.resumable_search import resumable_cv_scores
from nearlab.plans.study import SplitFirstStudy, Study
from nearlab.protocol import RECALL, Config, Protocol, Scaling
from nearlab.queries.inputs import read_raw_intake, read_labelled_specimens
from nearlab.sources.scratch import checkpoint
from nearlab.sources.store import Store
from nearlab.sources.tables import read_table

EMBEDDING_WIDTH = 64
_LEADERBOARD_COLUMNS = (*CONFIG_KEYS, "mean_f1", "rank")


def holdout_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout test metrics for a k-NN classifier with k=22 and uniform weights."""
    split = checkpoint(train_test_split(read_labelled_specimens(spark, data_dir)))
    return tuning.holdout_evaluate(split, [Config(22, "uniform", 2)]).drop(*CONFIG_KEYS)


def cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 120 configurations by mean F1 in five-fold cross-validation."""
    return tuning.cv_grid_search(read_labelled_specimens(spark, data_dir)).select(
        *_LEADERBOARD_COLUMNS
    )


def approx_cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `cv_grid_search` by scoring every row but limiting the neighbour search to nearby cells."""
    return tuning.cv_grid_search(
        read_labelled_specimens(spark, data_dir), Protocol(recall=RECALL)
    ).select(*_LEADERBOARD_COLUMNS)


def bootstrap_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 120 configurations by mean out-of-bag F1 across five bootstrap samples."""
    return tuning.bootstrap_grid_search(
        read_labelled_specimens(spark, data_dir)
    ).select(*_LEADERBOARD_COLUMNS)


def compare_scalings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each configuration's mean F1 and rank under per-split and training-set scaling, on the same folds.

    Serving scales by the training bounds, so a large gap indicates training-serving skew in the per-split search.
    """
    splits = kfold_expand(
        checkpoint(
            tuning.assign_folds(read_labelled_specimens(spark, data_dir), Protocol())
        )
    )

    def build_leaderboard(scaling: Scaling) -> DataFrame:
        scores = tuning.split_scores(
            splits, "fold", Protocol(scaling=scaling), all_folds=True
        )
        ranked = leaderboard(scores).select(*_LEADERBOARD_COLUMNS)
        return ranked.withColumnsRenamed(
            {"mean_f1": f"mean_f1_{scaling}", "rank": f"rank_{scaling}"}
        )

    return build_leaderboard("per_split").join(
        build_leaderboard("train"), list(CONFIG_KEYS)
    )


def cv_search_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best cross-validated configuration for each lab, using only that lab's specimens."""
    specimens = read_labelled_specimens(spark, data_dir, "lab_id").filter(
        F.col("lab_id").isNotNull()
    )
    best_configs = top_configs(tuning.cv_grid_search(specimens, by=["lab_id"]), 1)
    lab_counts = specimens.groupBy("lab_id").agg(F.count("*").alias("n_rows"))
    return lab_counts.join(best_configs, "lab_id").select(
        "lab_id", "n_rows", *CONFIG_KEYS, "mean_f1"
    )


def cv_search_resume(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Run a cross-validated search for two folds, resume it for the remaining folds, and return the scores."""
    specimens = read_labelled_specimens(spark, data_dir)
    protocol = Protocol(scaling="train")
    store = Store.at(spark, out_folder)
    resumable_cv_scores(specimens, store, protocol, max_folds=2)
    return resumable_cv_scores(specimens, Store(spark, store.folder), protocol)


def cv_tune_and_test(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Cross-validate on the cleaned training set and return the best configuration with its test metrics."""
    return _build_study(spark, data_dir, out_folder).tune_and_test("kfold")


def bootstrap_tune_and_test(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Run a bootstrap search on the cleaned training set and return the best configuration with its test metrics."""
    return _build_study(spark, data_dir, out_folder).tune_and_test("bootstrap")


def compare_feature_sets(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Return the top five cross-validated configurations with and without the redundant features."""
    return _build_study(spark, data_dir, out_folder).compare_feature_sets()


def split_first_study(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Tune and test as in `cv_tune_and_test`, but without leaking test data into outlier removal or scaling."""
    specimens = read_table(spark, data_dir, "specimens")
    study = SplitFirstStudy(
        specimens, Store.at(spark, out_folder), Protocol(scaling="train")
    )
    return study.holdout("kfold").drop("search")


def fit_save_and_score(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Tune and save a classifier, then score all scan requests using only the saved model."""
    store = Store.at(spark, out_folder)
    fit_model(
        read_table(spark, data_dir, "specimens"), Store(spark, store.path("model"))
    )
    requests = read_table(spark, data_dir, "scan_requests")
    return score_requests(requests, Store(spark, store.path("model")), store)


def feature_importance(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Compute permutation feature importance on the test set for the best `cv_tune_and_test` configuration."""
    return _build_study(spark, data_dir, out_folder).importance("kfold")


def decision_threshold_study(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Compute sensitivity and specificity per threshold for the `cv_tune_and_test` model, and flag the best threshold."""
    return _build_study(spark, data_dir, out_folder).choose_threshold()


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_folder: str | None = None
) -> DataFrame:
    """Compare the current model with a candidate retrained with new intake records and reports; promote the better one."""
    store = Store.at(spark, out_folder)
    specimens = read_table(spark, data_dir, "specimens")
    create_registry(specimens, store)
    merged = merge_intake(read_raw_intake(spark, data_dir), store)
    updated = promotion.with_reported_diagnoses(
        merged, read_table(spark, data_dir, "pathology_reports")
    )
    return promotion.retrain_and_promote(specimens, updated, store)


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled specimen from the other four folds, including its weighted malignant vote share."""
    splits = kfold_expand(
        checkpoint(
            tuning.assign_folds(read_labelled_specimens(spark, data_dir), Protocol())
        )
    )
    is_train = F.col("role") == "train"
    classifier = Classifier(
        splits.filter(is_train), Config(22, "distance", 2), by=["fold"]
    )
    predictions = classifier.predict(splits.filter(~is_train))
    return predictions.select(
        "id", "fold", "label", share(F.col("ballots"), 1).alias("share_1"), "prediction"
    )


def multiclass_knn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout confusion matrix for multiclass k-NN on the high-dimensional embeddings."""
    embeddings = (
        read_table(spark, data_dir, "embeddings")
        .select(
            F.col("vec_id").alias("id"),
            "label",
            F.col("embedding").cast("array<double>").alias("features"),
        )
        .filter(
            F.col("label").isNotNull() & all_finite(F.col("features"), EMBEDDING_WIDTH)
        )
    )
    split = checkpoint(train_test_split(embeddings))
    predictions = tuning.holdout_predictions(split, [Config(22, "uniform", 2)])
    return confusion_matrix(
        predictions, classes=split.select(F.collect_set("label")).scalar()
    )


def _build_study(spark: SparkSession, data_dir: str, out_folder: str | None) -> Study:
    return Study(read_table(spark, data_dir, "specimens"), Store.at(spark, out_folder))
