"""Feature drift detection: compare new readings with the distribution and range of the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.functions.vectors import all_finite, name_at
from nearlab.operators.joins import join_group_summary
from nearlab.operators.ordering import running_totals, range_partition_and_sort
from nearlab.sources.scratch import materialize

# Critical value coefficient for the two-sample Kolmogorov-Smirnov test at significance level 0.001.
DRIFT_FACTOR = 1.95

# Sort order for tied values: training counts appear both before and after the readings.
_BEFORE, _READINGS, _AFTER = range(3)


def drift_report(
    train_df: DataFrame,
    readings_df: DataFrame,
    feature_names: Sequence[str],
    by: Sequence[str] = (),
    factor: float = DRIFT_FACTOR,
) -> DataFrame:
    """Compare each group in `readings_df` with all of `train_df`, for each of the `features` in `feature_names`.

    Returns one row per group and `feature` with `n_readings`, `n_train`, `n_outside` (readings strictly outside the
    training range), `max_gap` (the exact Kolmogorov-Smirnov statistic) and `drifted`, which is true if `max_gap`
    exceeds `factor * sqrt(1 / n_readings + 1 / n_train)`. Null keys form their own group. Only rows whose features are
    all finite are included; the result is empty if either input has no such rows.

    Both inputs are aggregated to value counts and sorted together once, which avoids replicating the training rows per
    group. The maximum gap occurs at or just below one of a group's values, where running totals give both empirical CDFs.
    """

    def count_values(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        valid_df = df.filter(all_finite(F.col("features"), len(feature_names)))
        values_df = valid_df.select(
            *group_cols, F.posexplode("features").alias("_feature", "_value")
        )
        return values_df.groupBy(values_df.columns).agg(F.count("*").alias("_n"))

    train_counts_df = count_values(train_df, ()).withColumn(
        "_kind", F.explode(F.lit([_BEFORE, _AFTER]))
    )
    pooled_df = (
        count_values(readings_df, by)
        .withColumn("_kind", F.lit(_READINGS))
        .unionByName(train_counts_df, allowMissingColumns=True)
    )
    sorted_df = range_partition_and_sort(
        pooled_df, ["_feature", "_value", "_kind", *by]
    )
    n = F.col("_n")
    kind = F.col("_kind")
    first_feature_df = sorted_df.filter(F.col("_feature") == 0)
    n_train = first_feature_df.filter(kind == _BEFORE).agg(F.sum(n)).first()[0] or 0
    group_sizes_df = materialize(
        first_feature_df.filter(kind == _READINGS)
        .groupBy(*by)
        .agg(F.sum(n).alias("n_readings"))
    )

    train_count_exprs = {
        "_old_up_to": F.when(kind == _BEFORE, n),
        "_old_below": F.when(kind == _AFTER, n),
    }
    cumulative_df = running_totals(sorted_df, ["_feature"], train_count_exprs).filter(
        (kind == _READINGS) & F.lit(n_train > 0)
    )
    cumulative_df = join_group_summary(
        running_totals(cumulative_df, ["_feature", *by], {"_new_up_to": n}),
        group_sizes_df,
        by,
    )
    n_readings_col = F.col("n_readings")
    n_train_col = F.lit(n_train).cast("long")
    gap_at = F.col("_new_up_to") / n_readings_col - F.try_divide(
        "_old_up_to", n_train_col
    )
    gap_below = (F.col("_new_up_to") - n) / n_readings_col - F.try_divide(
        "_old_below", n_train_col
    )
    is_out_of_range = (F.col("_old_up_to") == 0) | (F.col("_old_below") == n_train_col)
    return (
        cumulative_df.groupBy(
            *by,
            name_at("_feature", feature_names).alias("feature"),
            n_readings_col,
            n_train_col.alias("n_train"),
        )
        .agg(
            F.sum(F.when(is_out_of_range, n).otherwise(0)).alias("n_outside"),
            F.max(F.greatest(F.abs(gap_at), F.abs(gap_below))).alias("max_gap"),
        )
        .withColumn(
            "drifted",
            F.col("max_gap")
            > factor * F.sqrt(1 / n_readings_col + 1 / max(n_train, 1)),
        )
    )
