"""Aggregate scores per configuration and split into leaderboards and method comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.functions import scores
from nearlab.operators.metrics import confusion_counts
from nearlab.protocol import Config, Grid

CONFIG_KEYS = ("k", "weight", "p")
# Row labels for the method comparison.
KFOLDS = "KFolds"
BOOTSTRAP = "Bootstrap"
DIFFERENCE = "ABS(Difference)"
# Mean scores that match to this many decimals are tied. Ties are broken by the configuration values.
_RANK_DECIMALS = 6


def config_columns(config: Config) -> list[Column]:
    """Return a configuration as the literal columns `k`, `weight` and `p`."""
    return [F.lit(getattr(config, name)).alias(name) for name in CONFIG_KEYS]


def param_grid(spark: SparkSession, grid: Grid = Grid()) -> DataFrame:
    """Return one row of `k`, `weight` and `p` per configuration."""
    columns = zip(*map(astuple, grid.configs()))
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), CONFIG_KEYS), "k int, weight string, p int"
    )


def planned_fits(
    spark: SparkSession, grid: Grid, split: str, n_splits: int
) -> DataFrame:
    """Return one row per configuration and split, with the 1-based split number in the column named by `split`."""
    return param_grid(spark, grid).withColumn(
        split, F.explode(F.sequence(F.lit(1), F.lit(n_splits)))
    )


def score_log(*predictions: DataFrame, split: str, by: Sequence[str] = ()) -> DataFrame:
    """Union `predictions` and compute `n_scored` and `f1` per group, configuration and `split`. Supports streaming."""
    keys = [*by, *CONFIG_KEYS, split]
    counts_df = confusion_counts(reduce(DataFrame.unionByName, predictions), keys)
    return counts_df.select(
        *keys, scores.n_scored().alias("n_scored"), scores.f1().alias("f1")
    )


def leaderboard(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_splits`, the unweighted `mean_f1` and a 1-based `rank` per group and configuration of a `score_log`.

    A group has one entry per configuration regardless of how many rows were scored, so it is ranked as a sorted array.
    """
    # The first rounding removes floating-point noise from the summation order, which could flip a halfway case.
    score = F.round(F.round("mean_f1", 2 * _RANK_DECIMALS), _RANK_DECIMALS)
    ranked_configs = F.sort_array(
        F.collect_list(F.struct(-score, *CONFIG_KEYS, "n_splits", "mean_f1"))
    )
    return (
        scores_df.groupBy(*by, *CONFIG_KEYS)
        .agg(F.count("*").cast("int").alias("n_splits"), F.avg("f1").alias("mean_f1"))
        .groupBy(*by)
        .agg(ranked_configs.alias("standings"))
        .select(*by, F.posexplode("standings").alias("place", "entry"))
        .select(*by, "entry.*", (F.col("place") + 1).alias("rank"))
        .select(*by, *CONFIG_KEYS, "n_splits", "mean_f1", "rank")
    )


def top_configs(leaderboard_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` configurations of each leaderboard."""
    return leaderboard_df.filter(F.col("rank") <= n)


def best_config(leaderboard_df: DataFrame) -> Config | None:
    """Return the top-ranked configuration of a single leaderboard, or None if it is empty."""
    best_row = top_configs(leaderboard_df, 1).select(*CONFIG_KEYS).first()
    return best_row and Config(*best_row)


def missing_fits(
    df: DataFrame,
    is_done: Column,
    grid: Grid,
    split: str,
    n_splits: int,
    by: Sequence[str],
) -> DataFrame:
    """Return, per group, the (configuration, split) pairs of the full grid with no row in `df` matching `is_done`.

    Each fit is encoded as an integer ID, so a group's completed fits form one small set of integers.
    """
    fit_keys = [*CONFIG_KEYS, split]
    fit_id = F.lit(0)
    for name, values in zip(
        fit_keys, (grid.ks, grid.weights, grid.ps, range(1, n_splits + 1))
    ):
        fit_id = (
            fit_id * len(values)
            + F.nullifzero(F.array_position(F.lit(list(values)), F.col(name)))
            - 1
        )
    all_fit_ids = F.sequence(
        F.lit(0).cast("bigint"), F.lit(len(grid.configs()) * n_splits - 1)
    )
    planned_df = planned_fits(df.sparkSession, grid, split, n_splits).withColumn(
        "number", fit_id
    )
    return (
        df.select(*by, F.when(is_done, fit_id).alias("number"))
        .distinct()
        .groupBy(*by)
        .agg(F.array_except(all_fit_ids, F.collect_list("number")).alias("numbers"))
        .select(*by, F.explode("numbers").alias("number"))
        .join(F.broadcast(planned_df), "number")
        .select(*by, *fit_keys)
    )


def compare_methods(results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the results of both tuning methods, plus a row with the absolute differences of their scores.

    `results_df` has one row per group and `method` (`KFOLDS` or `BOOTSTRAP`) with the best configuration, its
    `accuracy_pct` and its `f1_pct`. Groups missing either method are dropped.
    """
    metrics = ("accuracy_pct", "f1_pct")

    def get_result(method: str) -> Column:
        return F.max(
            F.when(
                F.col("method") == method, F.struct("method", *CONFIG_KEYS, *metrics)
            )
        )

    def abs_diff(metric: str) -> Column:
        return F.round(
            F.abs(F.col("a")[metric] - F.col("b")[metric]), scores.SCORE_DECIMALS
        )

    difference = F.struct(
        F.lit(DIFFERENCE).alias("method"),
        *(F.lit(None).alias(name) for name in CONFIG_KEYS),
        *(abs_diff(name).alias(name) for name in metrics),
    )
    return (
        results_df.groupBy(*by)
        .agg(get_result(KFOLDS).alias("a"), get_result(BOOTSTRAP).alias("b"))
        .dropna(subset=["a", "b"])
        .select(*by, F.inline(F.array("a", "b", difference)))
    )
