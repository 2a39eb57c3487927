"""Holdout splits, folds and bootstrap samples of exact sizes.

All randomness comes from a hash of the seed and a unique key. Results are therefore deterministic regardless of row
order, partitioning and task retries, and two tables with the same keys are split identically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearlab.functions.vectors import value_hash
from nearlab.operators.joins import join_group_summary, never_broadcast, salted_join
from nearlab.operators.ordering import dense_row_index_with_count
from nearlab.protocol import (
    BOOTSTRAP_ITERATIONS,
    BOOTSTRAP_SHARE,
    FOLDS,
    SEED,
    TEST_SHARE,
)
from nearlab.sources.scratch import checkpoint, materialize

_BUCKETS_PER_E_FOLD = 4
_DRAWS_PER_TASK = 5_000_000
_HASH_BITS = 60


def train_test_split(
    df: DataFrame, key: str = "id", test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add `role`: "test" for `test_share` of the rows, rounded up, and "train" for the rest. Not stratified."""
    fraction = _to_fraction(test_share)

    def get_test_size(n: Column) -> list[Column]:
        return [
            _int_div(
                n * fraction.numerator + (fraction.denominator - 1),
                fraction.denominator,
            )
        ]

    assigned_df = _assign_splits(
        df, shuffle_hash(seed, "split", key), test_share, get_test_size
    )
    return assigned_df.withColumn(
        "role", F.when(F.col("_pile") == 0, "test").otherwise("train")
    ).drop("_pile")


def kfold_assign(
    df: DataFrame,
    key: str = "id",
    folds: int = FOLDS,
    seed: int = SEED,
    by: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Add a 1-based `fold` column. Within each group, fold sizes differ by at most one, with larger folds first.

    Groups with fewer than `min_rows` rows are dropped.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")

    def get_fold_boundaries(n: Column) -> list[Column]:
        return [
            _int_div(n, folds) * fold + F.least(n % folds, F.lit(fold))
            for fold in range(1, folds)
        ]

    assigned_df = _assign_splits(
        df,
        shuffle_hash(seed, "fold", key),
        1 / folds,
        get_fold_boundaries,
        by,
        min_rows,
    )
    return assigned_df.withColumn("fold", F.col("_pile") + 1).drop("_pile")


def kfold_expand(assigned_df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Replicate each row once per `fold`, with `role` set to "validation" in its own fold and "train" in the others."""
    return (
        assigned_df.withColumnRenamed("fold", "_own_fold")
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
        .withColumn(
            "role",
            F.when(F.col("fold") == F.col("_own_fold"), "validation").otherwise(
                "train"
            ),
        )
        .drop("_own_fold")
    )


def bootstrap_sample(
    df: DataFrame,
    key: str = "id",
    fraction: float = BOOTSTRAP_SHARE,
    iterations: int = BOOTSTRAP_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Sample `fraction` of `df` with replacement per iteration, with one row per 1-based `iteration` and `draw`."""
    indexed_df, draws_df = _draws(df, key, fraction, iterations, seed)
    return draws_df.join(indexed_df, "row_index").drop("row_index")


def bootstrap_assign(
    df: DataFrame,
    key: str = "id",
    on: Sequence[str] = ("label", "features"),
    fraction: float = BOOTSTRAP_SHARE,
    iterations: int = BOOTSTRAP_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add the arrays `draws` (draw counts) and `in_bag` (flags), with one element per `bootstrap_sample` iteration.

    A row is in-bag if it was drawn or has the same values in the `on` columns as a row that was. This keeps duplicates
    of training rows from leaking into the validation set. The `on` columns must not contain nulls.
    """
    hashes = ["_value_a", "_value_b"]
    indexed_df, draws_df = _draws(
        df.select(key, *value_hash(*on)).toDF(key, *hashes),
        key,
        fraction,
        iterations,
        seed,
    )
    iteration_indices = range(iterations)
    counts_per_iteration = F.array(
        *(F.count_if(F.col("iteration") == i + 1) for i in iteration_indices)
    )
    counts_df = draws_df.groupBy("row_index").agg(
        counts_per_iteration.cast("array<int>").alias("_draws")
    )
    keys_df = checkpoint(indexed_df.join(counts_df, "row_index", "left"))

    # Only rows with duplicate values can be in-bag without being drawn themselves.
    duplicate_drawn = F.array(
        *(F.some(F.col("_draws")[i] > 0) for i in iteration_indices)
    ).alias("_copy_drawn")
    duplicates_df = (
        keys_df.groupBy(*hashes)
        .agg(duplicate_drawn, F.count("*").alias("_n"))
        .filter(F.col("_n") > 1)
    )
    draw_counts = [F.coalesce(F.col("_draws")[i], F.lit(0)) for i in iteration_indices]
    in_bag = [
        (draw_counts[i] > 0) | F.col("_copy_drawn")[i].eqNullSafe(True)
        for i in iteration_indices
    ]
    assignments_df = salted_join(keys_df, duplicates_df, hashes, spread=key).select(
        key, F.array(*draw_counts).alias("draws"), F.array(*in_bag).alias("in_bag")
    )
    return never_broadcast(df).join(assignments_df, key)


def bootstrap_expand(assigned_df: DataFrame) -> DataFrame:
    """Explode rows by `iteration`, with `role` "train" and a `draws` count if drawn, or "validation" if out-of-bag."""
    return (
        assigned_df.select("*", F.posexplode_outer("draws").alias("_slot", "_draws"))
        .filter((F.col("_draws") > 0) | ~F.col("in_bag")[F.col("_slot")])
        .withColumns({"iteration": F.col("_slot") + 1, "draws": F.col("_draws")})
        .withColumn("role", F.when(F.col("draws") > 0, "train").otherwise("validation"))
        .drop("_slot", "_draws", "in_bag")
    )


def out_of_bag(assigned_df: DataFrame) -> DataFrame:
    """Return the out-of-bag validation rows for each `iteration`, given the output of `bootstrap_assign`."""
    return (
        bootstrap_expand(assigned_df)
        .filter(F.col("role") == "validation")
        .drop("role", "draws")
    )


def shuffle_hash(seed: int, salt: str, *keys: str) -> Column:
    """Return a hex digest of the keys that gives rows a pseudorandom order, different for each seed and salt."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(f"{seed}:{salt}"), *(F.col(key).cast("string") for key in keys)
        )
    )


def _draws(
    df: DataFrame, key: str, fraction: float, iterations: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return `df` with a `row_index` ordered by `key`, and the sampled `row_index` for each `iteration` and `draw`."""
    spark = df.sparkSession
    indexed_df, n_rows = dense_row_index_with_count(df, [key])
    sample_size = int(_to_fraction(fraction) * n_rows)
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        sample_size * iterations // _DRAWS_PER_TASK,
    )
    sampled_index = _leading_bits(
        shuffle_hash(seed, "boot", "iteration", "draw")
    ) % max(n_rows, 1)
    draws_df = (
        spark.range(1, sample_size + 1, numPartitions=n_partitions)
        .select(
            F.explode(F.sequence(F.lit(1), F.lit(iterations))).alias("iteration"),
            F.col("id").alias("draw"),
        )
        .withColumn("row_index", sampled_index)
    )
    return indexed_df, draws_df


def _assign_splits(
    df: DataFrame,
    row_hash: Column,
    split_fraction: float,
    get_boundaries: Callable[[Column], list[Column]],
    by: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Add `_pile`, a 0-based split index. Groups are split in hex hash order after the ranks `get_boundaries(size)`.

    The input rows are neither sorted nor shuffled. Hashes are uniform, so the boundaries fall near multiples of
    `split_fraction` of the hash range, and hashes are counted in buckets that narrow towards those points. Only buckets
    containing a boundary are sorted, each with about the square root of the group's row count. This yields the
    boundary hashes, and each row is assigned to a split by comparing its hash with them.
    """
    position = _leading_bits(F.col("_hash")) / (2.0**_HASH_BITS * split_fraction)
    offset = F.col("_place") - F.rint("_place")
    bucket = F.struct(
        F.rint("_place"),
        F.signum(offset),
        F.floor(F.log(F.abs(offset)) * _BUCKETS_PER_E_FOLD),
    )
    hashes_df = (
        df.select(*by, row_hash.alias("_hash"))
        .withColumn("_place", position)
        .withColumn("_bucket", bucket)
    )

    boundary_ranks = get_boundaries(F.col("_n"))
    running_window = Window.partitionBy(*by, "_cut").orderBy("_place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets_df = (
        hashes_df.groupBy(*by, "_bucket")
        .agg(F.count("*").alias("_size"), F.min("_place").alias("_place"))
        .withColumn("_cut", F.explode(F.lit(list(range(len(boundary_ranks))))))
        .withColumns(
            {
                "_through": F.sum("_size").over(running_window),
                "_n": F.sum("_size").over(full_window),
            }
        )
        .withColumn(
            "_wanted",
            F.array(*boundary_ranks)[F.col("_cut")]
            - F.col("_through")
            + F.col("_size"),
        )
        .filter(F.col("_wanted").between(1, F.col("_size")) & (F.col("_n") >= min_rows))
        .select(*by, "_bucket", "_cut", "_wanted")
    )
    boundaries_df = (
        join_group_summary(hashes_df, materialize(buckets_df), [*by, "_bucket"])
        .filter(F.col("_cut").isNotNull())
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy(*by, "_cut").orderBy("_hash")),
        )
        .filter(F.col("_rank") == F.col("_wanted"))
        .groupBy(*by)
        .agg(F.collect_list("_hash").alias("_cuts"))
    )
    split_index = sum(
        (row_hash > F.get("_cuts", i)).cast("int") for i in range(len(boundary_ranks))
    )
    return (
        join_group_summary(df, materialize(boundaries_df), by)
        .filter(F.size("_cuts") > 0)
        .withColumn("_pile", split_index)
        .drop("_cuts")
    )


def _leading_bits(hex_hash: Column) -> Column:
    return F.conv(F.left(hex_hash, F.lit(_HASH_BITS // 4)), 16, 10).cast("bigint")


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _to_fraction(value: float) -> Fraction:
    """Convert a float to its intended fraction, such as 0.2 to 1/5, so that sizes use exact integer arithmetic."""
    if not 0 < value <= 1:
        raise ValueError(f"a share must lie above 0 and at most at 1, not {value}")
    return Fraction(value).limit_denominator(1_000_000)
