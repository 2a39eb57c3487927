"""Exact quantiles of many features without sorting or collecting their values.

A bounded sample provides the initial estimate. Each pass over the data then builds a log-scale histogram per feature,
centred on the estimate, so bucket width grows with the distance from it. The cumulative counts identify the bucket
containing the target rank, and the next estimate is taken from that bucket. Every pass narrows it at least sevenfold,
and usually far more, until it is a single value: one pass for a small table, two for a million rows. A pass is one
`groupBy` with partial aggregation, so duplicate values and large groups cost nothing extra. For exact quantiles, the
sample affects only the number of passes, never the result.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.functions.vectors import is_finite, columns_to_array
from nearlab.operators.joins import join_group_summary
from nearlab.sources.scratch import cached, materialize

_log = logging.getLogger(__name__)

BUCKETS_PER_E_FOLD = 8
# The expected number of values in a group's sample: 32 MB of doubles.
SAMPLE_VALUES = 4_000_000

# Maximum number of consecutive passes in which no feature converges before the search fails.
_PATIENCE = 100
_STATS_TYPE = "array<struct<n:bigint,min_value:double,max_value:double,q_low:double,q_high:double>>"
_STATS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "n": pa.int64(),
            **dict.fromkeys(
                ("min_value", "max_value", "q_low", "q_high"), pa.float64()
            ),
        }
    )
)


class QuantileFilter(Protocol):
    """Uses a feature's quantiles to filter the rows included for subsequent features."""

    def lets_through(
        self, values: np.ndarray, q_low: float, q_high: float
    ) -> np.ndarray:
        """Return a boolean mask of the feature's sampled values that pass the filter."""

    def truncate(
        self, rows: DataFrame, estimates: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Truncate each row's `values` after the first invalid element, using its group's `stats` in `estimates`."""


def quantile_pairs(
    df: DataFrame,
    features: Sequence[str],
    quantiles: tuple[float, float],
    by: Sequence[str] = (),
    rank_error: float = 0.0,
    gate: QuantileFilter | None = None,
) -> DataFrame:
    """Compute two quantiles of each feature's finite values, using linear interpolation as in pandas.

    Returns a materialized DataFrame with one row per group. Its `stats` array holds, for each feature,
    `(n, min_value, max_value, q_low, q_high)`, or null if it has no finite values. `df` is scanned three times, and
    a fourth time to populate a cache if one pass is not enough. Each pass skips converged features and groups.

    With a `rank_error`, an estimate is accepted if its rank is off by at most that fraction of the values. The result
    then depends on the sample, so rows are sampled by a hash of all columns, which should include a key. With a `gate`,
    the estimates determine which values are included, so the passes continue until the estimates reach a fixed point.
    """
    width = len(features)
    until_stable = gate is not None

    def init_estimates(sample: pa.Table) -> pa.Table:
        stats = [None] * width
        matrix = (
            pc.list_flatten(sample["values"])
            .to_numpy(zero_copy_only=False)
            .reshape(-1, width)
        )
        valid_mask = np.ones(len(matrix), bool)
        for position, values in enumerate(matrix.T):
            distinct, counts = np.unique(
                values[valid_mask & np.isfinite(values)], return_counts=True
            )
            if len(distinct):
                hist = _Histogram(distinct, distinct, counts)
                quantile_values = [hist.quantile(quantile)[0] for quantile in quantiles]
                stats[position] = (*hist.extent, *quantile_values)
                valid_mask &= (
                    gate.lets_through(values, *quantile_values) if gate else True
                )
        return _build_estimates_row(sample, by, stats, n_final=0)

    def refine_estimates(group: pa.Table) -> pa.Table:
        (previous,) = group.select(["stats", "n_final"]).drop_null().to_pylist()
        stats = [
            entry and tuple(entry.values())
            for entry in previous["stats"][: previous["n_final"]]
        ]
        stats = stats + [None] * (width - len(stats))
        n_final = width
        buckets_pdf = (
            group.select(["position", "smallest", "largest", "size"])
            .drop_null()
            .to_pandas()
        )
        for position, feature_pdf in buckets_pdf.sort_values("smallest").groupby(
            "position"
        ):
            hist = _Histogram(
                *(
                    feature_pdf[name].to_numpy()
                    for name in ("smallest", "largest", "size")
                )
            )
            prev_stats = previous["stats"][position] or {}
            q_low, low_final = hist.refine(
                quantiles[0],
                prev_stats.get("q_low", math.nan),
                rank_error,
                until_stable,
            )
            q_high, high_final = hist.refine(
                quantiles[1],
                prev_stats.get("q_high", math.nan),
                rank_error,
                until_stable,
            )
            stats[position] = (*hist.extent, q_low, q_high)
            if not (low_final and high_final):
                n_final = min(n_final, position)
        return _build_estimates_row(group, by, stats, n_final)

    def map_groups(
        func: Callable[[pa.Table], pa.Table], rows: DataFrame, groups: DataFrame
    ) -> DataFrame:
        """Apply `func` to each group. `groups` has one row per group, which preserves groups missing from `rows`."""
        return materialize(
            rows.unionByName(groups, allowMissingColumns=True)
            .groupBy(*by)
            .applyInArrow(func, schema)
        )

    values = columns_to_array(features).alias("values")
    rows = df.select(*by, values)
    sample_key = F.xxhash64("*") / 2.0**64 + 0.5 if rank_error else F.rand(0)
    schema = rows.select(
        *by, F.lit(None).cast(_STATS_TYPE).alias("stats"), F.lit(0).alias("n_final")
    ).schema
    sizes = materialize(rows.groupBy(*by).agg(F.count("*").alias("_size")))
    joined = join_group_summary(
        df.select(*by, values, sample_key.alias("_lot")), sizes, by
    )
    estimates = map_groups(
        init_estimates,
        joined.where(F.col("_lot") * F.col("_size") < SAMPLE_VALUES / width),
        sizes,
    )
    min_pending, last_progress_pass = math.inf, 0
    with ExitStack() as cache_stack:
        for pass_number in itertools.count(1):
            input_df = gate.truncate(rows, estimates, by) if gate else rows
            estimates = map_groups(
                refine_estimates,
                _count_buckets(input_df, estimates, by, width),
                estimates,
            )
            if estimates.where(F.col("n_final") < width).isEmpty():
                return estimates.drop("n_final")
            n_pending = estimates.agg(F.sum(width - F.col("n_final"))).first()[0]
            _log.info(
                "quantile pass %d leaves %d features open", pass_number, n_pending
            )
            if n_pending < min_pending:
                min_pending, last_progress_pass = n_pending, pass_number
            if pass_number - last_progress_pass >= _PATIENCE:
                raise RuntimeError(
                    "the quantiles do not converge; does the input give the same rows in every scan?"
                )
            if pass_number == 1:
                cache_stack.enter_context(cached(rows))


def _count_buckets(
    rows: DataFrame, estimates: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    """Compute `size`, `smallest` and `largest` per group, unconverged `position` and bucket around the estimates.

    Bucket widths grow exponentially, so the number of buckets is bounded even over the full range of doubles.
    """
    value = F.col("value")
    estimate = F.col("stats")[F.col("position")]
    low, high = estimate["q_low"], estimate["q_high"]
    centre = F.coalesce(F.when(value <= low / 2 + high / 2, low), high, F.lit(0.0))
    offset = value - centre
    return (
        join_group_summary(rows, estimates, by)
        .where(F.col("n_final") < width)
        .select(
            *by,
            "stats",
            "n_final",
            F.posexplode_outer("values").alias("position", "value"),
        )
        .where((F.col("position") >= F.col("n_final")) & is_finite(value))
        .groupBy(
            *by,
            "position",
            centre,
            F.signum(offset),
            F.floor(F.log(F.abs(offset)) * BUCKETS_PER_E_FOLD),
        )
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("smallest"),
            F.max(value).alias("largest"),
        )
        .select(*by, "position", "size", "smallest", "largest")
    )


def _build_estimates_row(
    rows: pa.Table, by: Sequence[str], stats: list[tuple | None], n_final: int
) -> pa.Table:
    """Build a single-row table of a group's estimates, in which the first `n_final` features have converged."""
    estimates = {
        "stats": pa.array([stats], _STATS_ARROW_TYPE),
        "n_final": pa.array([n_final], pa.int32()),
    }
    return pa.table({name: rows[name][:1] for name in by} | estimates)


class _Histogram:
    """Histogram of one feature's values, with disjoint buckets in ascending order."""

    def __init__(
        self, bucket_mins: np.ndarray, bucket_maxes: np.ndarray, counts: np.ndarray
    ) -> None:
        self.smallest = bucket_mins
        self.largest = bucket_maxes
        self.sizes = counts
        self.ends = counts.cumsum()
        self.n = int(self.ends[-1])
        self.extent = (self.n, bucket_mins[0], bucket_maxes[-1])

    def quantile(self, quantile: float) -> tuple[float, bool]:
        """Return the best estimate of a quantile and whether it is exact."""
        rank = (self.n - 1) * quantile
        (lower, lower_exact), (upper, upper_exact) = self._value_at(
            math.floor(rank)
        ), self._value_at(math.ceil(rank))
        return _interpolate(lower, upper, rank % 1), lower_exact and upper_exact

    def refine(
        self, quantile: float, prev: float, rank_error: float, until_stable: bool
    ) -> tuple[float, bool]:
        """Return the next estimate and whether it has converged. The previous one, `prev`, is a bucket boundary."""
        frac_lt, frac_le = (
            self.sizes[mask].sum() / self.n
            for mask in (self.largest < prev, self.largest <= prev)
        )
        if (
            rank_error
            and frac_lt < min(quantile + rank_error, 1)
            and frac_le > max(quantile - rank_error, 0)
        ):
            return prev, True
        estimate, is_exact = self.quantile(quantile)
        return estimate, is_exact and (estimate == prev or not until_stable)

    def _value_at(self, rank: int) -> tuple[float, bool]:
        """Return the value at `rank` and whether it is exact rather than interpolated within its bucket."""
        bucket = self.ends.searchsorted(rank, side="right")
        lower = self.smallest[bucket]
        upper = self.largest[bucket]
        max_offset = self.sizes[bucket] - 1
        offset = rank - (self.ends[bucket] - self.sizes[bucket])
        return _interpolate(
            lower, upper, offset / max(max_offset, 1)
        ), lower == upper or offset in (0, max_offset)


def _interpolate(start: float, end: float, fraction: float) -> float:
    """Interpolate linearly without overflow, clamping to the interval to guard against rounding errors."""
    return float(min(max(start * (1 - fraction) + end * fraction, start), end))
