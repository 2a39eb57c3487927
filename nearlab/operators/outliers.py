"""Outlier detection with Tukey-style fences, placed a multiple of the interquantile range beyond two quantiles."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.functions.vectors import is_finite, name_at, columns_to_array, quoted
from nearlab.operators.joins import join_group_summary
from nearlab.operators.quantiles import quantile_pairs
from nearlab.protocol import FENCE_FACTOR, FENCE_QUANTILES

REASONS = ("not_finite", "below", "above")

# A KLL sketch of size k has a normalized rank error of about 3 / k at 99% confidence, so 8 / k is a safe bound.
_SKETCH_SAFETY_FACTOR = 8
_SKETCH_MERGE_GROUPS = 256

Number = TypeVar("Number", Column, float)


@dataclass(frozen=True)
class FenceRule:
    """Parameters for computing outlier fences. Also serves as the `QuantileFilter` for sequential fitting.

    A value within the relative `tolerance` of a fence is treated as on it, so rounding errors never cause an outlier.
    `rank_error` is the allowed quantile rank error as a fraction of the rows, which saves passes over the data.
    """

    quantiles: tuple[float, float] = FENCE_QUANTILES
    factor: float = FENCE_FACTOR
    tolerance: float = 1e-12
    rank_error: float = 0.0

    def fences(self, q_low: Number, q_high: Number) -> tuple[Number, Number]:
        margin = (q_high - q_low) * self.factor
        return q_low - margin, q_high + margin

    def lets_through(
        self, values: np.ndarray, q_low: float, q_high: float
    ) -> np.ndarray:
        lo, hi = self.fences(q_low, q_high)
        return (values >= lo - abs(lo) * self.tolerance) & (
            values <= hi + abs(hi) * self.tolerance
        )

    def truncate(
        self, rows: DataFrame, estimates: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        values = F.col("values")
        truncated = F.slice(values, 1, _first_outlier_position(values) + 1)
        return self.with_limits(rows, estimates, by).select(
            *by, truncated.alias("values")
        )

    def with_limits(
        self, df: DataFrame, estimates: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Add `_limits`, each feature's valid range. A feature without fences accepts all finite values."""
        return join_group_summary(
            df, estimates, by, F.transform("stats", self.passing_range).alias("_limits")
        )

    def passing_range(self, feature_stats: Column) -> Column:
        """Return the `lowest` and `highest` valid value for one element of `stats`."""
        max_float, (lo, hi) = sys.float_info.max, self.fences(
            feature_stats["q_low"], feature_stats["q_high"]
        )
        return F.struct(
            F.greatest(
                lo * (1 - F.signum(lo) * self.tolerance), F.lit(-max_float)
            ).alias("lowest"),
            F.least(hi * (1 + F.signum(hi) * self.tolerance), F.lit(max_float)).alias(
                "highest"
            ),
        )


class Fences:
    """Fitted outlier fences for each feature, either global or per `by` group."""

    def __init__(
        self,
        stats: DataFrame,
        features: Sequence[str],
        rule: FenceRule,
        by: Sequence[str] = (),
    ) -> None:
        self.features = list(features)
        self.rule = rule
        self.by = list(by)
        self._stats = stats

    @classmethod
    def independent(
        cls,
        df: DataFrame,
        features: Sequence[str],
        rule: FenceRule = FenceRule(),
        by: Sequence[str] = (),
    ) -> Fences:
        """Fit each feature's fences on all of its finite values."""
        return cls(
            quantile_pairs(df, features, rule.quantiles, by, rule.rank_error),
            features,
            rule,
            by,
        )

    @classmethod
    def sequential(
        cls,
        df: DataFrame,
        features: Sequence[str],
        rule: FenceRule = FenceRule(),
        by: Sequence[str] = (),
    ) -> Fences:
        """Fit each feature's fences on the rows that are within the fences of all preceding features.

        To avoid several scans per feature, each pass refits all features at once, filtering each feature's input with
        the previous pass's fences. The first feature depends on no fence, the second only on the first, and so on, so
        the fixed point is identical to fitting one feature at a time. A small change in one fence barely affects the
        next, so a million rows converge in about eight passes, and a table that fits in the sample takes one.
        """
        return cls(
            quantile_pairs(
                df, features, rule.quantiles, by, rule.rank_error, gate=rule
            ),
            features,
            rule,
            by,
        )

    def table(self) -> DataFrame:
        """Return one row per group and feature with `n` (fitted value count), `q_low`, `q_high`, `lo` and `hi`."""
        lo, hi = self.rule.fences(F.col("entry.q_low"), F.col("entry.q_high"))
        return self._stats.select(
            *self.by, F.posexplode("stats").alias("position", "entry")
        ).select(
            *self.by,
            name_at("position", self.features).alias("feature"),
            F.coalesce("entry.n", F.lit(0)).alias("n"),
            "entry.q_low",
            "entry.q_high",
            lo.alias("lo"),
            hi.alias("hi"),
        )

    def passing_ranges(self) -> dict[str, tuple[float, float]]:
        """Return each feature's lowest and highest valid value, including the tolerance. Requires ungrouped fences."""
        if self.by:
            raise ValueError("grouped fences have a passing range per group")
        (ranges,) = self._stats.select(
            F.transform("stats", self.rule.passing_range)
        ).first()
        return dict(zip(self.features, map(tuple, ranges)))

    def keep(self, df: DataFrame) -> DataFrame:
        """Keep rows whose features are all finite and within their fences. Uses predicate pushdown if ungrouped."""
        if self.by:
            is_valid = _first_outlier_position(columns_to_array(self.features)) == len(
                self.features
            )
            return self._with_limits(df).filter(is_valid).drop("_limits")
        ranges = [
            (quoted(name), lo, hi) for name, (lo, hi) in self.passing_ranges().items()
        ]
        return df.filter(
            " AND ".join(
                f"{name} >= {lo!r}D AND {name} <= {hi!r}D" for name, lo, hi in ranges
            )
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add `removed_by`, the row's first invalid feature, and the `reason`. Both are null for valid rows."""
        values = columns_to_array(self.features)
        position = F.col("_position")
        reason = _outlier_reason(F.get(values, position), F.get("_limits", position))
        return (
            self._with_limits(df)
            .withColumn("_position", _first_outlier_position(values))
            .withColumn("removed_by", name_at(position, self.features))
            .withColumn("reason", F.when(position < len(self.features), reason))
            .drop("_limits", "_position")
        )

    def screen(self, df: DataFrame, values: Column) -> DataFrame:
        """Add `failures`, with one `(feature, reason)` struct for each invalid element of the `values` array."""
        checks = F.zip_with(
            F.lit(self.features),
            F.zip_with(values, "_limits", _outlier_reason),
            lambda feature, reason: F.struct(
                feature.alias("feature"), reason.alias("reason")
            ),
        )
        failures = F.filter(checks, lambda check: check["reason"].isNotNull())
        return self._with_limits(df).withColumn("failures", failures).drop("_limits")

    def count_outside(self, df: DataFrame) -> DataFrame:
        """Return `table` with per-feature counts of values in `df` that are non-finite, below or above the fences."""
        values = self._with_limits(df).select(
            "*",
            F.posexplode(columns_to_array(self.features)).alias("_position", "_value"),
        )
        reason = _outlier_reason(F.col("_value"), F.col("_limits")[F.col("_position")])
        return self._tally(
            values.withColumns(
                {"feature": name_at("_position", self.features), "reason": reason}
            )
        )

    def trace(self, df: DataFrame) -> DataFrame:
        """Return `table` for sequential fences with each step's input, removed and output row counts for `df`."""
        flagged_df = self.flag(df).select(
            *self.by, F.col("removed_by").alias("feature"), "reason"
        )
        return self._tally(flagged_df).withColumns(
            {
                "n_before": F.col("n") + F.col("n_not_finite"),
                "n_after": F.col("n") - F.col("n_below") - F.col("n_above"),
            }
        )

    def _with_limits(self, df: DataFrame) -> DataFrame:
        return self.rule.with_limits(df, self._stats, self.by)

    def _tally(self, flagged_df: DataFrame) -> DataFrame:
        keys = [*self.by, "feature"]
        count_exprs = (
            F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
            for reason in REASONS
        )
        counts_df = flagged_df.groupBy(*keys).agg(*count_exprs)
        return (
            self.table()
            .unionByName(counts_df, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("n", "q_low", "q_high", "lo", "hi")
                ),
                *(
                    F.coalesce(F.max(f"n_{reason}"), F.lit(0)).alias(f"n_{reason}")
                    for reason in REASONS
                ),
            )
            .filter(F.col("n").isNotNull())
        )


def fence_filter(
    df: DataFrame, feature: str, lo: float | None, hi: float | None
) -> DataFrame:
    """Keep rows with `lo <= feature <= hi`, dropping missing values. The predicate is pushed down to the scan."""
    return df.filter(F.col(quoted(feature)).between(lo, hi))


def quantile_fences(
    df: DataFrame, features: Sequence[str], rule: FenceRule = FenceRule()
) -> DataFrame:
    """Fit exact fences for each feature independently and return them with outlier counts."""
    return Fences.independent(df, features, rule).count_outside(df)


def sketched_fences(
    df: DataFrame,
    features: Sequence[str],
    rank_error: float,
    rule: FenceRule = FenceRule(),
) -> DataFrame:
    """Approximate `Fences.independent(...).table()` in a single scan, using KLL sketches accurate to `rank_error`.

    The per-task sketches are merged in two stages so that no single task receives them all.
    """
    sketch_size = math.ceil(_SKETCH_SAFETY_FACTOR / rank_error)
    sketch = F.col("sketch")
    finite_value = F.when(is_finite(F.col("value")), F.col("value"))
    quantiles = F.when(
        F.col("n") > 0,
        F.kll_sketch_get_quantile_double(sketch, F.lit(list(rule.quantiles))),
    )
    lo, hi = rule.fences(F.col("q_low"), F.col("q_high"))
    return (
        df.withColumn("_merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .select(
            "_merger",
            F.posexplode(columns_to_array(features)).alias("position", "value"),
        )
        .groupBy("position", "_merger")
        .agg(
            F.count(finite_value).alias("n"),
            F.kll_sketch_agg_double(finite_value, sketch_size).alias("sketch"),
        )
        .groupBy("position")
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_double(sketch, sketch_size).alias("sketch"),
        )
        .withColumns(
            {
                "feature": name_at("position", features),
                "q_low": quantiles[0],
                "q_high": quantiles[1],
            }
        )
        .select("feature", "n", "q_low", "q_high", lo.alias("lo"), hi.alias("hi"))
    )


def remove_outliers(
    df: DataFrame,
    features: Sequence[str],
    rule: FenceRule = FenceRule(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Drop outlier rows feature by feature, refitting the fences on the remaining rows at each step."""
    return Fences.sequential(df, features, rule, by).keep(df)


def _first_outlier_position(values: Column) -> Column:
    """Return the index of the first value outside its `_limits`, or the array length if all values are valid.

    Groups that were not seen during fitting have no limits, so all their finite values are valid.
    """

    def is_valid(value: Column, limit: Column) -> Column:
        return F.coalesce(
            value.between(limit["lowest"], limit["highest"]), is_finite(value)
        )

    valid_mask = F.coalesce(
        F.zip_with(values, "_limits", is_valid), F.transform(values, is_finite)
    )
    return (F.array_position(F.array_append(valid_mask, False), False) - 1).cast("int")


def _outlier_reason(value: Column, limit: Column) -> Column:
    not_finite, below, above = REASONS
    return (
        F.when(~is_finite(value), not_finite)
        .when(value < limit["lowest"], below)
        .when(value > limit["highest"], above)
    )
