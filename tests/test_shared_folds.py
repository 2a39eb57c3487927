from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from nearlab.operators.neighbours.folds import FoldSearch
from nearlab.operators.sampling import kfold_expand
from nearlab.operators.tuning import SplitSearch, cv_scores
from nearlab.protocol import Protocol
from nearlab.queries import tuning, tuning_sql
from tests.compare import assert_same_table, run_sql
from tests.test_stored_search import list_checkpoint_files

ROW_SCHEMA = "id bigint, label int, features array<double>, fold int"


def create_df_with_folds(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        [(i, i % 3, vector.tolist(), i % 5 + 1) for i, vector in enumerate(vectors)],
        ROW_SCHEMA,
    )


def generate_edge_case_vectors() -> np.ndarray:
    """Generate synthetic vectors with many duplicates and ties, and feature ranges that vary widely across folds."""
    vectors = np.random.default_rng(3).normal(size=(900, 4)) * [1, 1000, 0.001, 0] + [
        0,
        0,
        50,
        7,
    ]
    vectors[300:600, :2] = np.round(vectors[300:600, :2] / [1, 1000]) * [1, 1000]
    vectors[600:660], vectors[700:800:5] = vectors[0], vectors[5]
    vectors[1, 0], vectors[2, 1], vectors[3, 3] = 25, -40_000, 7.5
    return vectors


def count_stored_rows(files: set[Path]) -> int:
    cell_tables = [
        pq.ParquetFile(file).read(["ids"]) for file in files if "cells" in file.parts
    ]
    return sum(
        len(ids) // 8 for table in cell_tables for ids in table["ids"].to_pylist()
    )


def test_large_cross_validation_stores_each_row_once(spark, search_limits):
    search_limits(broadcast_bytes=0, shuffled_bytes=0, block_bytes=40_000, cell_rows=64)
    df = create_df_with_folds(
        spark, np.random.default_rng(1).normal(size=(1000, 4))
    ).drop("fold")
    files_before = list_checkpoint_files(spark)
    assert cv_scores(df).count() == 600
    assert count_stored_rows(list_checkpoint_files(spark) - files_before) == 1000


@pytest.mark.parametrize(
    ("scaling", "n_rows", "limits"),
    [
        ("per_split", 900, {"block_bytes": 20_000, "broadcast_bytes": 10_000}),
        ("train", 900, {"block_bytes": 20_000, "broadcast_bytes": 0, "fan_out": 3}),
        ("train", 900, {"broadcast_bytes": 100_000}),
        ("per_split", 6, {"block_bytes": 96, "broadcast_bytes": 1000}),
    ],
    ids=["regions", "two levels", "one block", "blocks of one fold"],
)
def test_shared_index_returns_same_neighbours_as_per_fold_indexes(
    spark, search_limits, scaling, n_rows, limits
):
    splits_df = kfold_expand(
        create_df_with_folds(spark, generate_edge_case_vectors()[:n_rows])
    )
    protocol = Protocol(scaling=scaling)
    expected = (
        SplitSearch(splits_df, 7, protocol, ["fold"]).neighbours([1, 2]).collect()
    )
    search_limits(shuffled_bytes=0, cell_rows=32, **limits)
    shared_search = SplitSearch(splits_df, 7, protocol, ["fold"], all_folds=True)
    assert isinstance(shared_search._search, FoldSearch)
    assert len(expected) == 2 * n_rows and sorted(
        shared_search.neighbours([1, 2]).collect()
    ) == sorted(expected)


def test_feature_set_comparison_with_shared_index_matches_reference_sql(
    spark, odd_dir, search_limits
):
    search_limits(broadcast_bytes=10_000, shuffled_bytes=0, cell_rows=20)
    result_df = tuning.compare_feature_sets(spark, odd_dir)
    assert_same_table(
        result_df.toArrow(), run_sql(tuning_sql.COMPARE_FEATURE_SETS, odd_dir)
    )
