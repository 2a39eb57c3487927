"""Pipeline stages of a diagnosis study: profiling, cleaning, splitting, tuning and evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.functions.cells import label_code
from nearlab.functions.vectors import columns_to_array
from nearlab.operators.correlation import (
    correlation_matrix,
    feature_keep_mask,
    kept_features,
)
from nearlab.operators.distributions import (
    class_distribution,
    feature_density,
    feature_histogram,
)
from nearlab.operators.features import is_usable, labelled_vectors, stage_counts
from nearlab.operators.importance import permutation_importance
from nearlab.operators.metrics import counts_to_matrix
from nearlab.operators.outliers import remove_outliers
from nearlab.operators.ranking import (
    BOOTSTRAP,
    CONFIG_KEYS,
    KFOLDS,
    compare_methods,
    leaderboard,
    top_configs,
)
from nearlab.operators.sampling import kfold_expand, train_test_split
from nearlab.operators.thresholds import best_threshold, threshold_curves, vote_shares
from nearlab.operators.tuning import (
    SplitSearch,
    assign_folds,
    bootstrap_scores,
    cv_scores,
    holdout_evaluate,
)
from nearlab.plans.stages import stage, run_concurrently
from nearlab.protocol import Config, Protocol
from nearlab.sources.digests import table_digest
from nearlab.sources.scratch import checkpoint
from nearlab.sources.store import Store

# Cross-validation on all features, cross-validation on the selected features, and bootstrap on all features.
SEARCHES = {"kfold": cv_scores, "pruned": cv_scores, "bootstrap": bootstrap_scores}


class Study:
    """A study pipeline over `patients`, a table with a unique `id`, a `diagnosis` and the protocol's features.

    Only rows with a known diagnosis and finite features are used. Each stage is a table in `store`; calling one also
    runs any missing upstream stages. A store created with different patients or a different protocol is rejected.
    That check scans `patients`, unless the caller passes a `digest` of its source data.
    """

    def __init__(
        self,
        patients: DataFrame,
        store: Store,
        protocol: Protocol = Protocol(),
        digest: str | None = None,
    ) -> None:
        self.reserve(store, protocol)
        self.store = store
        self.protocol = protocol
        self.features = protocol.features
        self.usable = patients.filter(is_usable("diagnosis", self.features))
        store.reserve(patients=digest or table_digest(patients))

    @classmethod
    def reserve(cls, store: Store, protocol: Protocol) -> None:
        """Reserve the store, rejecting one already used by a different study type or protocol."""
        store.reserve(settings=(cls.__name__, protocol))

    @stage
    def class_shares(self) -> DataFrame:
        return class_distribution(self.usable, "diagnosis")

    @stage
    def histograms(self) -> DataFrame:
        return feature_histogram(self.usable, self.features)

    @stage
    def densities(self) -> DataFrame:
        return feature_density(self.usable, self.features)

    @stage
    def survivors(self) -> DataFrame:
        return remove_outliers(self.usable, self.features)

    @stage
    def correlations(self) -> DataFrame:
        return correlation_matrix(self.survivors(), self.features)

    @stage
    def keep_mask(self) -> DataFrame:
        return feature_keep_mask(self.correlations())

    def kept_features(self) -> list[str]:
        return kept_features(self.keep_mask(), self.features)

    @stage
    def split(self) -> DataFrame:
        """Assign each inlier a train/test `role`. Outlier removal and feature selection are fitted on test rows too."""
        return train_test_split(self.survivors(), seed=self.protocol.seed)

    def side(self, role: str) -> DataFrame:
        return self.split().filter(F.col("role") == role)

    @stage
    def model_ready(self, role: str) -> DataFrame:
        """Return the "train" or "test" rows with unscaled `features` and `kept_features` vectors."""
        selected = self.kept_features()
        df = self.side(role).withColumns(
            {
                "kept_names": F.lit(",".join(selected)),
                "kept_features": columns_to_array(selected),
            }
        )
        vectors_df = labelled_vectors(
            df,
            "id",
            "diagnosis",
            self.features,
            ["role", "kept_names", "kept_features"],
        )
        return vectors_df.select(
            "id", "role", "label", "features", "kept_names", "kept_features"
        )

    def row_counts(self, upstream_stages: Mapping[str, DataFrame]) -> DataFrame:
        """Count the total and positive rows at each preprocessing stage."""

        def count_rows() -> DataFrame:
            study_stages = {"usable": self.usable, "without_outliers": self.survivors()}
            splits = {role: self.side(role) for role in ("train", "test")}
            return stage_counts(
                {**upstream_stages, **study_stages, **splits},
                label_code(F.col("diagnosis")) == 1,
            )

        return self.store.stage("row_counts", count_rows)

    @stage
    def scores(self, search: str) -> DataFrame:
        """Compute F1 per configuration and fold or iteration for one of the `SEARCHES`, using only training rows."""
        features = self.kept_features() if search == "pruned" else self.features
        return SEARCHES[search](
            labelled_vectors(self.side("train"), "id", "diagnosis", features),
            self.protocol,
        )

    @stage
    def leaderboard(self, search: str) -> DataFrame:
        return leaderboard(self.scores(search))

    @stage
    def top_five(self, *searches: str) -> DataFrame:
        return top_configs(self._leaderboards(searches))

    @stage
    def holdout(self, *searches: str) -> DataFrame:
        """Refit each search's best configuration on all training rows and features, and score it on the test set."""
        split_df = labelled_vectors(
            self.split(), "id", "diagnosis", self.features, ["role"]
        )
        # The index works for any configuration in the grid, so build it while the searches run.
        build_index = partial(
            SplitSearch, split_df, max(self.protocol.grid.ks), self.protocol
        )
        leaderboards_df, index = run_concurrently(
            self.store.spark, partial(self._leaderboards, searches), build_index
        )
        best_df = top_configs(leaderboards_df, 1).select(
            "search", *CONFIG_KEYS, "mean_f1"
        )
        # A search with too few rows has no best configuration, so the join below returns no rows.
        configs = [Config(*row) for row in best_df.select(*CONFIG_KEYS).collect()] or [
            Config()
        ]
        return best_df.join(
            holdout_evaluate(split_df, configs, self.protocol, index), list(CONFIG_KEYS)
        )

    @stage
    def confusion(self, *searches: str) -> DataFrame:
        return counts_to_matrix(self.holdout(*searches), ["search", *CONFIG_KEYS])

    @stage
    def importance(self, search: str) -> DataFrame:
        """Compute permutation feature importance on the test set for a search's best configuration."""
        best_params = (
            top_configs(self.leaderboard(search), 1).select(*CONFIG_KEYS).first()
        )
        df = labelled_vectors(self.split(), "id", "diagnosis", self.features, ["role"])
        return permutation_importance(
            df if best_params else df.limit(0),
            Config(*best_params or ()),
            self.protocol,
        )

    @stage
    def vote_shares(self) -> DataFrame:
        """Compute each row's `score` with the best cross-validated configuration, out-of-fold for training rows."""
        best_params = (
            top_configs(self.leaderboard("kfold"), 1).select(*CONFIG_KEYS).first()
        )
        df = labelled_vectors(self.split(), "id", "diagnosis", self.features, ["role"])
        df, config = df if best_params else df.limit(0), Config(*best_params or ())

        def score_folds() -> DataFrame:
            folds_df = checkpoint(
                assign_folds(
                    df.filter(F.col("role") == "train").drop("role"), self.protocol
                )
            )
            return vote_shares(
                kfold_expand(folds_df, self.protocol.folds),
                config,
                self.protocol,
                ["fold"],
            )

        val_df, test_df = run_concurrently(
            self.store.spark,
            score_folds,
            partial(vote_shares, df, config, self.protocol),
        )
        return val_df.withColumn("role", F.lit("validation")).union(
            test_df.withColumn("role", F.lit("test"))
        )

    @stage
    def threshold_curves(self) -> DataFrame:
        return threshold_curves(self.vote_shares(), ["role"])

    @stage
    def operating_point(self) -> DataFrame:
        """Return the best cross-validated configuration with its decision threshold, tuned on the validation rows."""
        threshold = best_threshold(
            self.threshold_curves().filter(F.col("role") == "validation")
        ).scalar()
        return top_configs(self.leaderboard("kfold"), 1).select(
            *CONFIG_KEYS, "mean_f1", threshold.alias("threshold_pct")
        )

    @stage
    def report(self) -> DataFrame:
        """Return the test scores of the best cross-validation and bootstrap configurations, and their difference."""
        method = F.when(F.col("search") == "kfold", KFOLDS).otherwise(BOOTSTRAP)
        return compare_methods(
            self.holdout("kfold", "bootstrap").withColumn("method", method)
        )

    def tune_and_test(self, search: str) -> DataFrame:
        """Run one search, save its tables, and return the best configuration with its test scores."""
        run_concurrently(
            self.store.spark,
            partial(self.top_five, search),
            partial(self.confusion, search),
        )
        return self.holdout(search).drop("search")

    def choose_threshold(self) -> DataFrame:
        """Save the `operating_point`, and return the validation and test curves with its threshold marked `chosen`."""
        threshold = self.operating_point().select("threshold_pct").scalar()
        return self.threshold_curves().withColumn(
            "chosen", F.col("threshold_pct") == threshold
        )

    def compare_feature_sets(self) -> DataFrame:
        """Return the top five configurations for the full and pruned feature sets, cross-validated on the same folds."""
        is_pruned = F.col("search") == "pruned"
        return self.top_five("kfold", "pruned").select(
            F.when(is_pruned, "pruned").otherwise("all").alias("feature_set"),
            "rank",
            F.when(is_pruned, len(self.kept_features()))
            .otherwise(len(self.features))
            .alias("n_features"),
            *CONFIG_KEYS,
            "mean_f1",
        )

    def _leaderboards(self, searches: Sequence[str]) -> DataFrame:
        leaderboard_dfs = run_concurrently(
            self.store.spark,
            *(partial(self.leaderboard, search) for search in searches),
        )
        tagged_dfs = (
            df.withColumn("search", F.lit(search))
            for search, df in zip(searches, leaderboard_dfs)
        )
        return reduce(DataFrame.unionByName, tagged_dfs)


class SplitFirstStudy(Study):
    """A study that holds out the test set before preprocessing and keeps all test rows, including outliers.

    With "train" scaling, no test data leaks into the model.
    """

    @stage
    def dealt(self) -> DataFrame:
        return train_test_split(self.usable, seed=self.protocol.seed)

    @stage
    def survivors(self) -> DataFrame:
        return remove_outliers(
            self.dealt().filter(F.col("role") == "train"), self.features
        )

    def split(self) -> DataFrame:
        return self.survivors().unionByName(
            self.dealt().filter(F.col("role") == "test")
        )
