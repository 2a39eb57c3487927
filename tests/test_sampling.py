import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearlab.operators.sampling import (
    bootstrap_assign,
    bootstrap_expand,
    bootstrap_sample,
    kfold_assign,
    out_of_bag,
    train_test_split,
)
from nearlab.protocol import SEED
from tests.compare import collect_sorted_rows


def shuffled(ids, purpose: str, seed: int = SEED) -> list[int]:
    return sorted(
        ids, key=lambda key: hashlib.md5(f"{seed}:{purpose}:{key}".encode()).hexdigest()
    )


@pytest.mark.parametrize(
    ("n", "share", "size"),
    [(1, 0.2, 1), (502, 0.2, 101), (100, 0.07, 7), (9, 1.0, 9), (200_000, 0.2, 40_000)],
)
def test_split_assigns_first_rows_in_hash_order_to_test_set(spark, n, share, size):
    split_df = train_test_split(spark.range(n).repartition(5), test_share=share, seed=3)
    assert {
        key for (key,) in collect_sorted_rows(split_df.filter("role = 'test'"), "id")
    } == set(shuffled(range(n), "split", 3)[:size])
    assert split_df.count() == n


def test_split_plan_has_no_shuffle(spark, capsys):
    train_test_split(spark.range(100)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_kfold_assign_splits_each_group_with_larger_folds_first(spark):
    lab_by_id = {key: math.isqrt(key) or None for key in range(900)}
    assigned_df = kfold_assign(
        spark.createDataFrame(lab_by_id.items(), "id long, lab int"), by=["lab"]
    )
    expected = {}
    for lab in set(lab_by_id.values()):
        shuffled_ids = shuffled(
            [key for key in lab_by_id if lab_by_id[key] == lab], "fold"
        )
        expected.update(
            {
                key: fold
                for fold, keys in enumerate(np.array_split(shuffled_ids, 5), 1)
                for key in keys
            }
        )
    assert dict(collect_sorted_rows(assigned_df, "id", "fold")) == expected


def test_bootstrap_samples_have_exact_sizes_regardless_of_partitioning(spark):
    df = spark.range(0, 401 * 3, 3)
    sample_df = bootstrap_sample(df)
    assert collect_sorted_rows(sample_df.groupBy("iteration").count()) == [
        (iteration, 320) for iteration in range(1, 6)
    ]
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        bootstrap_sample(df.repartition(3))
    )


def test_out_of_bag_excludes_duplicates_of_sampled_rows(spark):
    values = {
        key: (key % 2, [0.0 if key % 3 else -0.0] if key < 30 else [float(key // 4)])
        for key in range(90)
    }
    schema = "id long, label int, features array<double>"
    df = spark.createDataFrame([(key, *value) for key, value in values.items()], schema)
    sample_df = bootstrap_sample(df)
    assigned_df = bootstrap_assign(df)
    sampled = [
        (iteration, values[key])
        for iteration, key in collect_sorted_rows(sample_df, "iteration", "id")
    ]
    expected_oob = [
        (iteration, key)
        for iteration in range(1, 6)
        for key in values
        if (iteration, values[key]) not in sampled
    ]
    assert (
        expected_oob
        and collect_sorted_rows(out_of_bag(assigned_df), "iteration", "id")
        == expected_oob
    )
    in_bag_df = bootstrap_expand(assigned_df).filter(F.col("role") == "train")
    assert collect_sorted_rows(
        in_bag_df, "iteration", "id", "draws"
    ) == collect_sorted_rows(sample_df.groupBy("iteration", "id").count())


def test_rejects_invalid_test_share_and_fold_count(spark):
    with pytest.raises(ValueError):
        train_test_split(spark.range(5), test_share=0)
    with pytest.raises(ValueError):
        kfold_assign(spark.range(5), folds=1)
