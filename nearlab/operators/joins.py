"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.05
_MIN_SAMPLE_COUNT = 8
_HOT_KEYS_PER_PARTITION = 4
_MIN_SALTS = 8


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str] = (), *columns: Column | str
) -> DataFrame:
    """Left-join `columns` (default: all non-key columns) from `summary_df` onto `df`, using a null-safe match on `by`.

    Without `by`, the summary must have at most one row and becomes a scalar subquery. With `by`, call `materialize` on
    it first: a small summary is then broadcast, which avoids shuffling `df`. Otherwise the join is salted.
    """
    summary_struct = F.struct(
        *(columns or [name for name in summary_df.columns if name not in by])
    ).alias("_summary")
    if not by:
        joined_df = df.withColumn(
            "_summary", summary_df.select(summary_struct).scalar()
        )
    else:
        # Wrap the keys in a struct for a null-safe join: null struct fields compare equal, but null keys do not.
        join_key = F.struct(*by).alias("_by")
        keyed_df = df.select("*", join_key)
        lookup_df = summary_df.select(join_key, summary_struct)
        if summary_df.isLocal():
            joined_df = keyed_df.join(F.broadcast(lookup_df), "_by", "left")
        else:
            joined_df = salted_join(keyed_df, lookup_df, ["_by"], spread="*")
    return joined_df.select("*", "_summary.*").drop("_summary", "_by")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread: str,
    how: str = "left",
) -> DataFrame:
    """Equi-join `df` to `lookup_df`, salting hot keys with a hash of `spread` to distribute their rows across tasks.

    Hot keys are detected by sampling, which costs an extra scan of `df`. Only their lookup rows are replicated; with no
    hot keys, this is a plain join. Sampling affects only the partitioning, never the result.
    """
    hot_keys = _group_hot_keys_by_salt_count(df, on)
    if not hot_keys:
        return df.join(never_broadcast(lookup_df), list(on), how)
    n_salts = F.coalesce(
        *(
            F.when(F.xxhash64(*on).isin(key_hashes), n)
            for n, key_hashes in hot_keys.items()
        ),
        F.lit(1),
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(never_broadcast(replicated_df), [*on, "_salt"], how).drop(
        "_salt"
    )


def _group_hot_keys_by_salt_count(
    df: DataFrame, on: Sequence[str]
) -> dict[int, list[int]]:
    """Return the hashes of keys large enough to skew a shuffle partition, grouped by required salt count."""
    max_hot_keys = _HOT_KEYS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts_df = (
        df.select(F.xxhash64(*on).alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    top_counts = dict(
        counts_df.filter(F.col("count") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("count"), "key")
        .take(max_hot_keys + 1)
    )
    threshold = top_counts.pop(None, 0) / max_hot_keys
    hot_keys = defaultdict(list)
    for key_hash, count in top_counts.items():
        if count >= threshold:
            hot_keys[_MIN_SALTS << int(math.log2(count / threshold))].append(key_hash)
    return hot_keys


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates each array as one element, so it could broadcast a side with long arrays."""
    return df.hint("merge")


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows per key. Spark also applies the limit before the shuffle, which mitigates key skew."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )
