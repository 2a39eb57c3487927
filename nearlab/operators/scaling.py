"""Min-max scaling of the array column `features`."""

from __future__ import annotations

from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.functions.vectors import is_finite, rescale
from nearlab.operators.joins import join_group_summary
from nearlab.protocol import Scaling
from nearlab.sources.scratch import materialize


def feature_bounds(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_values`, `min_value` and `max_value` of finite values per group and `position`. Supports streaming."""
    finite = F.when(is_finite(F.col("value")), F.col("value"))
    return (
        df.select(*by, F.posexplode_outer("features").alias("position", "value"))
        .groupBy(*by, "position")
        .agg(
            F.count(finite).alias("n_values"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
        )
        .filter(F.col("position").isNotNull())
    )


def merge_bounds(bounds_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up the `feature_bounds` of disjoint sets of rows to the coarser grouping `by`."""
    return bounds_df.groupBy(*by, "position").agg(
        F.sum("n_values").alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


class MinMaxScaler:
    """Maps each feature's bounds to 0 and 1, without clipping. A constant feature becomes 0."""

    def __init__(self, bounds_df: DataFrame, by: Sequence[str] = ()) -> None:
        """Create a scaler from the output of `feature_bounds`, either newly computed or loaded from storage."""
        data_range = F.col("max_value") - F.col("min_value")
        scale = F.when(data_range > 0, data_range).otherwise(1.0).alias("unit")
        sorted_bounds = F.sort_array(
            F.collect_list(F.struct("position", "min_value", scale))
        )
        agg_exprs = sorted_bounds["min_value"].alias("_origins"), sorted_bounds[
            "unit"
        ].alias("_units")
        self._bounds = materialize(bounds_df.groupBy(*by).agg(*agg_exprs))
        self._by = list(by)

    @classmethod
    def fit(cls, df: DataFrame, by: Sequence[str] = ()) -> MinMaxScaler:
        return cls(feature_bounds(df, by), by)

    @classmethod
    def for_splits(
        cls, splits_df: DataFrame, scaling: Scaling, by: Sequence[str] = ()
    ) -> MinMaxScaler:
        """Fit a scaler for the training and held-out rows of each `by` split. Training rows have `role` "train"."""
        if scaling not in get_args(Scaling):
            raise ValueError(
                f"scaling must be one of {get_args(Scaling)}, not {scaling!r}"
            )
        if scaling == "per_split":
            return cls.fit(splits_df, [*by, "role"])
        return cls.fit(splits_df.filter(F.col("role") == "train"), by)

    def transform(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Scale an array column. The result is null for rows whose group has no bounds."""
        scaled = rescale(F.col(column), F.col("_origins"), F.col("_units"))
        return (
            self.with_bounds(df).withColumn(column, scaled).drop("_origins", "_units")
        )

    def with_bounds(self, df: DataFrame) -> DataFrame:
        """Add each group's `_origins` (offsets) and `_units` (divisors), the arrays used by `transform`."""
        return join_group_summary(df, self._bounds, self._by)


def minmax_scale(
    df: DataFrame, fit_on: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Min-max scale `df` using its own bounds, or those of `fit_on` if given."""
    return MinMaxScaler.fit(df if fit_on is None else fit_on, by).transform(df)
