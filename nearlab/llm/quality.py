"""A weakly supervised document quality classifier that needs no labelled data.

Heuristic labeling functions vote on every document. Expectation-maximisation estimates their accuracies from their
agreement, giving the probability that each document is high quality. These soft labels train a logistic regression on
hashed features, which also scores documents on which the labeling functions abstain or disagree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.llm.label_model import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    logistic,
)
from nearlab.llm.tasks import chunk_slices
from nearlab.llm.text_signals import TextBatch

TRAINING_DOCUMENTS = 24_000
N_BUCKETS = 2**18
THRESHOLD = 0.5

# Limits the distinct vote patterns collected to the driver to about half a million.
_MAX_LABELING_FUNCTIONS = 19
_SHARD_DOCUMENTS, _SHARD_BYTES = 2000, 16 * 2**20
_STEPS = 150
_LEARNING_RATE = 1.0
_MOMENTUM = 0.95
_WEIGHT_DECAY = 1e-5
# Weights are summed as fixed-point integers in this unit, so the result does not depend on summation order.
_WEIGHT_UNIT = 2.0**-20


@dataclass(frozen=True)
class QualityClassifier:
    """Labeling functions, their label model, and regression `weights`: one per hash bucket, then the intercept."""

    labellers: Sequence[LabelingFunction]
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        training_documents: int = TRAINING_DOCUMENTS,
        n_buckets: int = N_BUCKETS,
    ) -> QualityClassifier:
        """Fit the classifier on the `text` column of `docs`.

        Votes are counted over all rows. The regression is trained on up to about `training_documents` distinct texts,
        sampled by hash so that duplicates and row order do not bias it. Null and empty texts are ignored; if there are
        no others, every text that contains words scores 0.5.
        """
        if not 2 <= len(labeling_functions) <= _MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there must be from 2 to {_MAX_LABELING_FUNCTIONS} labellers"
            )
        texts = docs.select("text").filter(F.col("text") != "")
        # Encode each row's votes as a bitmask with one bit per labeling function.
        bits = 1 << np.arange(len(labeling_functions))
        vote_mask = _apply_text_udf(
            lambda batch: _build_vote_matrix(batch, labeling_functions) @ bits, "long"
        ).alias("ballot")
        vote_stats = texts.select(
            vote_mask, F.octet_length("text").alias("size")
        ).groupBy("ballot")
        vote_stats = (
            vote_stats.agg(F.count("*"), F.sum("size")).toArrow().sort_by("ballot")
        )
        vote_masks, counts, sizes = (column.to_numpy() for column in vote_stats.columns)
        label_model = LabelModel.fit(vote_masks[:, None] & bits > 0, counts)

        sample_rate = min(1.0, training_documents / max(counts.sum(), 1))
        n_shards = max(
            1,
            math.ceil(
                sample_rate
                * max(counts.sum() / _SHARD_DOCUMENTS, sizes.sum() / _SHARD_BYTES)
            ),
        )

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard_texts = shard["text"].combine_chunks().sort()
            feature_blocks = []
            targets = []
            for chunk in chunk_slices(shard_texts):
                batch = TextBatch(shard_texts[chunk])
                votes = _build_vote_matrix(batch, labeling_functions)
                rows, buckets, values = batch.hashed_features(
                    n_buckets, votes.sum(axis=1)
                )
                feature_blocks.append((rows + chunk.start, buckets, values))
                targets.append(label_model.posterior(votes))
            weights = _fit_logistic_regression(
                *map(np.concatenate, [*zip(*feature_blocks), targets]), n_buckets
            )
            units = np.rint(weights / (n_shards * _WEIGHT_UNIT)).astype(np.int64)
            return pa.table(
                {"bucket": np.flatnonzero(units), "units": units[units != 0]}
            )

        sample = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(2**52)) < sample_rate * 2**52
        ).distinct()
        sharded = sample.withColumn(
            "shard", F.pmod(F.hash("text"), F.lit(n_shards))
        ).repartitionById(n_shards, "shard")
        # Each task fits a model on one shard of the sample, and the weights are averaged across shards.
        fitted = sharded.groupBy("shard").applyInArrow(
            fit_shard, "bucket bigint, units bigint"
        )
        buckets, units = (
            column.to_numpy()
            for column in fitted.groupBy("bucket").sum("units").toArrow().columns
        )
        return cls(
            labeling_functions,
            label_model,
            np.bincount(buckets, units * _WEIGHT_UNIT, n_buckets + 1),
        )

    def score(self) -> Column:
        """Return the probability that column `text` is high quality, using the full text. Null or blank scores 0."""
        weights = self.weights
        labeling_functions = self.labellers

        def predict_batch(batch: TextBatch) -> np.ndarray:
            features = batch.hashed_features(
                len(weights) - 1,
                _build_vote_matrix(batch, labeling_functions).sum(axis=1),
            )
            return np.where(
                batch.n_words > 0, _predict(weights, *features, len(batch.n_words)), 0.0
            )

        return _apply_text_udf(predict_batch, "double")


def score_quality(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Fit a classifier on documents (`doc_id`, `text`) and return `doc_id`, `quality_score` and `kept` for each row.

    The threshold is inclusive. Null and blank texts are rejected. Scores depend only on the text, so null and duplicate
    ids are processed normally and identical texts get the same score. Empty input gives an empty result.
    """
    scored = docs.select(
        "doc_id", QualityClassifier.fit(docs).score().alias("quality_score")
    )
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` marks as `kept`, preserving all columns."""
    return docs.filter(QualityClassifier.fit(docs).score() >= threshold)


def _apply_text_udf(
    batch_fn: Callable[[TextBatch], np.ndarray], return_type: str
) -> Column:
    @F.arrow_udf(return_type)
    def text_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [batch_fn(TextBatch(texts[chunk])) for chunk in chunk_slices(texts)]
            )
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it when pushing down a filter on its result.
    return text_quality.asNondeterministic()(F.col("text").cast("string"))


def _build_vote_matrix(
    batch: TextBatch, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    return np.column_stack(
        [labeling_function.objects(batch) for labeling_function in labeling_functions]
    )


def _predict(
    weights: np.ndarray,
    rows: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return logistic(np.bincount(rows, weights[buckets] * values, n_rows) + weights[-1])


def _fit_logistic_regression(
    rows: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    n_buckets: int,
) -> np.ndarray:
    """Fit logistic regression weights to the target probabilities using Nesterov accelerated gradient descent."""
    n_rows = len(targets)
    weights = np.zeros(n_buckets + 1)
    velocity = np.zeros(n_buckets + 1)
    for _ in range(_STEPS):
        lookahead = weights + _MOMENTUM * velocity
        errors = (_predict(lookahead, rows, buckets, values, n_rows) - targets) / n_rows
        gradient = np.append(
            np.bincount(buckets, errors[rows] * values, n_buckets), errors.sum()
        )
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * (
            gradient + _WEIGHT_DECAY * lookahead
        )
        weights += velocity
    return weights
