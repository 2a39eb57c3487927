"""Evaluate classifier configurations with cross-validation, bootstrap sampling or a holdout set.

Splits and configurations are represented as columns rather than looped over. Each split is scaled once and searched
once per distance metric at the largest k. Those neighbour lists are reused for every smaller k and both weightings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.functions import scores
from nearlab.functions.vectors import name_at
from nearlab.functions.votes import ballots, majority_label, majority_labels_by_k
from nearlab.operators.metrics import CONFUSION_COLUMNS, confusion_counts
from nearlab.operators.neighbours import NeighbourSearch
from nearlab.operators.neighbours.folds import FoldSearch
from nearlab.operators.ranking import (
    CONFIG_KEYS,
    config_columns,
    leaderboard,
    planned_fits,
    score_log,
)
from nearlab.operators.sampling import (
    bootstrap_assign,
    bootstrap_expand,
    kfold_assign,
    kfold_expand,
)
from nearlab.operators.scaling import MinMaxScaler
from nearlab.protocol import WEIGHTS, Config, Grid, Protocol
from nearlab.sources.scratch import checkpoint


class SplitSearch:
    """Scales each `by` split and indexes its training rows (`role` "train") to search for up to `k` neighbours.

    `all_folds` indicates that the splits are the complete output of `kfold_expand`, so they can share one index.
    """

    def __init__(
        self,
        splits_df: DataFrame,
        k: int,
        protocol: Protocol,
        by: Sequence[str] = (),
        all_folds: bool = False,
    ) -> None:
        scaler = MinMaxScaler.for_splits(splits_df, protocol.scaling, by)
        is_train = F.col("role") == "train"
        self.k = k
        self._others = splits_df.filter(~is_train).select(
            *by, "role", "id", "label", "features"
        )
        # Approximate results depend on the index cells, so approximate search uses a separate index per fold.
        can_share = (
            all_folds
            and list(by) == ["fold"]
            and protocol.recall == 1
            and "draws" not in splits_df.columns
        )
        shared_search = (
            FoldSearch.if_large(self._others, k, scaler) if can_share else None
        )
        self._search = shared_search or NeighbourSearch(
            splits_df.filter(is_train), k, by, protocol.recall, scaler
        )

    def neighbours(self, ps: Sequence[int]) -> DataFrame:
        """Find the `neighbours` of each split's held-out rows among its training rows, for each exponent `p`."""
        return self._search.nearest(self._others, ps).drop("role")


def grid_predictions(knn_df: DataFrame, grid: Grid) -> DataFrame:
    """Return one `prediction` per row, `k` and `weight`, given the `neighbours` at the grid's largest k."""
    index, n_ks = F.col("_slot"), len(grid.ks)
    predictions = F.posexplode_outer(
        majority_labels_by_k(F.col("neighbours"), grid.ks, grid.weights)
    )
    return (
        knn_df.select("*", predictions.alias("_slot", "prediction"))
        .withColumn("k", F.lit(list(grid.ks))[index % n_ks])
        .withColumn("weight", name_at((index / n_ks).cast("int"), grid.weights))
        .drop("neighbours", "_slot")
    )


def split_scores(
    df: DataFrame,
    split: str,
    protocol: Protocol,
    by: Sequence[str] = (),
    all_folds: bool = False,
) -> DataFrame:
    """Compute the `score_log` of the full grid on precomputed splits. `split` names the split number column."""
    knn_df = SplitSearch(
        df, max(protocol.grid.ks), protocol, [*by, split], all_folds
    ).neighbours(protocol.grid.ps)
    return score_log(grid_predictions(knn_df, protocol.grid), split=split, by=by)


def assign_folds(
    rows: DataFrame, protocol: Protocol, by: Sequence[str] = ()
) -> DataFrame:
    """Apply `kfold_assign`, dropping groups with fewer rows than folds because they cannot be cross-validated."""
    return kfold_assign(
        rows, "id", protocol.folds, protocol.seed, by, min_rows=protocol.folds
    )


def cv_scores(
    rows: DataFrame, protocol: Protocol = Protocol(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_scored` and `f1` per group, configuration and `fold` from rows of `id`, `label` and `features`."""
    assigned_df = checkpoint(assign_folds(rows, protocol, by))
    return split_scores(
        kfold_expand(assigned_df, protocol.folds), "fold", protocol, by, all_folds=True
    )


def bootstrap_scores(rows: DataFrame, protocol: Protocol = Protocol()) -> DataFrame:
    """Compute out-of-bag `n_scored` and `f1` per configuration and `iteration`, fitting on each bootstrap sample.

    An iteration with no out-of-bag rows scores 0. As in `cv_scores`, the result is empty with fewer rows than folds.
    """
    assigned_df = checkpoint(
        bootstrap_assign(rows, iterations=protocol.iterations, seed=protocol.seed)
    )
    planned_df = planned_fits(
        rows.sparkSession, protocol.grid, "iteration", protocol.iterations
    )
    return (
        planned_df.filter(assigned_df.select(F.count("*")).scalar() >= protocol.folds)
        .join(
            split_scores(bootstrap_expand(assigned_df), "iteration", protocol),
            [*CONFIG_KEYS, "iteration"],
            "left",
        )
        .fillna({"n_scored": 0, "f1": 0.0})
    )


def cv_grid_search(
    rows: DataFrame, protocol: Protocol = Protocol(), by: Sequence[str] = ()
) -> DataFrame:
    """Run a cross-validated grid search and return one leaderboard per `by` group."""
    return leaderboard(cv_scores(rows, protocol, by), by)


def bootstrap_grid_search(
    rows: DataFrame, protocol: Protocol = Protocol()
) -> DataFrame:
    """Run a grid search on bootstrap samples and return the leaderboard."""
    return leaderboard(bootstrap_scores(rows, protocol))


def holdout_predictions(
    split_df: DataFrame,
    configs: Sequence[Config],
    protocol: Protocol = Protocol(),
    search: SplitSearch | None = None,
) -> DataFrame:
    """Return each configuration's `prediction` for the test rows of a `train_test_split`. Supports multiclass labels.

    Pass a prebuilt `search` for the split to overlap index construction with configuration selection.
    """
    k = max(config.k for config in configs)
    search = search or SplitSearch(split_df, k, protocol)
    if search.k < k:
        raise ValueError(
            f"the search finds {search.k} neighbours, but a configuration needs {k}"
        )
    knn_df = search.neighbours(sorted({config.p for config in configs}))
    config_structs = [
        F.struct(*config_columns(config)) for config in dict.fromkeys(configs)
    ]
    neighbours = F.col("neighbours")
    weighted_votes = F.coalesce(
        *(
            F.when(F.col("weight") == weight, ballots(neighbours, weight))
            for weight in WEIGHTS
        )
    )
    return (
        knn_df.withColumn("config", F.explode(F.array(*config_structs)))
        .filter(F.col("config.p") == F.col("p"))
        .select(
            "id",
            "label",
            "config.*",
            F.slice(neighbours, 1, F.col("config.k")).alias("neighbours"),
        )
        .withColumn("ballots", weighted_votes)
        .select(
            "id",
            "label",
            *CONFIG_KEYS,
            majority_label(F.col("ballots")).alias("prediction"),
        )
    )


def holdout_evaluate(
    split_df: DataFrame,
    configs: Sequence[Config],
    protocol: Protocol = Protocol(),
    search: SplitSearch | None = None,
) -> DataFrame:
    """Return `n_train`, `n_test` and the test set's confusion counts, `accuracy_pct` and `f1_pct` per configuration."""
    n_train = split_df.select(F.count_if(F.col("role") == "train")).scalar()
    return confusion_counts(
        holdout_predictions(split_df, configs, protocol, search), CONFIG_KEYS
    ).select(
        *CONFIG_KEYS,
        n_train.alias("n_train"),
        scores.n_scored().alias("n_test"),
        *CONFUSION_COLUMNS,
        scores.accuracy_pct().alias("accuracy_pct"),
        scores.f1_pct().alias("f1_pct"),
    )
