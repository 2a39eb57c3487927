"""k-NN voting over `neighbours`, an array of `(distance, id, label)` sorted by ascending distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def ballots(neighbours: Column, weighting: str) -> Column:
    """Return one `(label, weight)` vote per neighbour.

    "distance" weighting uses 1 / distance. If any neighbours are at distance 0, they get weight 1 and the rest get 0.
    """

    def compute_weight(distance: Column) -> Column:
        if weighting == "uniform":
            return F.lit(1.0)
        exact_match = neighbours[0]["distance"] == 0
        return F.when(exact_match, (distance == 0).cast("double")).otherwise(
            1.0 / distance
        )

    return F.transform(
        neighbours,
        lambda nbr: F.struct(
            nbr["label"].alias("label"), compute_weight(nbr["distance"]).alias("weight")
        ),
    )


def sum_vote_weights(votes: Column, label: Column | int | None = None) -> Column:
    """Sum the weights of the votes for `label`, or of all votes if `label` is None."""
    matching_votes = (
        votes if label is None else F.filter(votes, lambda vote: vote["label"] == label)
    )
    return F.aggregate(
        matching_votes, F.lit(0.0), lambda acc, vote: acc + vote["weight"]
    )


def share(votes: Column, label: int) -> Column:
    """Return the fraction of the total vote weight assigned to `label`."""
    return F.try_divide(sum_vote_weights(votes, label), sum_vote_weights(votes))


def majority_label(votes: Column) -> Column:
    """Return the label with the highest total weight, for any number of classes. Ties go to the smallest label."""
    sort_keys = F.transform(
        F.array_distinct(votes["label"]),
        lambda label: F.struct(-sum_vote_weights(votes, label), label.alias("label")),
    )
    return F.array_min(sort_keys)["label"]


def majority_labels_by_k(
    neighbours: Column, ks: Sequence[int], weightings: Sequence[str]
) -> Column:
    """Return the `majority_label` of the k nearest neighbours per weighting and k, flattened with `ks` varying fastest.

    Cumulative sums cover every k in one pass. Spark has no cumulative sum for arrays, and emulating one with a fold
    costs more than the neighbour search itself, so this is a vectorised UDF.
    """

    @F.arrow_udf("array<int>")
    def count_votes(neighbour_lists: pa.Array) -> pa.Array:
        sizes = neighbour_lists.value_lengths().to_numpy()
        flat = neighbour_lists.flatten()
        is_valid = np.arange(max(*ks, sizes.max())) < sizes[:, None]
        labels = np.zeros(is_valid.shape, np.int32)
        distances = np.full(is_valid.shape, np.inf)
        labels[is_valid], distances[is_valid] = (
            flat.field("label").to_numpy(),
            flat.field("distance").to_numpy(),
        )
        with np.errstate(divide="ignore", over="ignore"):
            weights = {
                "uniform": is_valid,
                "distance": np.where(
                    distances[:, :1] == 0, distances == 0, 1 / distances
                ),
            }
        stacked_weights = np.stack(
            [weights[weighting] for weighting in weightings], axis=1
        )
        shape = (len(neighbour_lists), len(weightings), len(ks))
        best_labels = np.zeros(shape, np.int32)
        best_scores = np.full(shape, -1.0)
        for label in np.unique(labels[is_valid]):
            scores = np.where(labels[:, None] == label, stacked_weights, 0).cumsum(
                axis=2
            )[:, :, np.subtract(ks, 1)]
            best_labels[scores > best_scores] = label
            best_scores = np.maximum(best_scores, scores)
        return pa.FixedSizeListArray.from_arrays(
            best_labels.ravel(), len(weightings) * len(ks)
        ).cast(pa.list_(pa.int32()))

    return count_votes(neighbours)
