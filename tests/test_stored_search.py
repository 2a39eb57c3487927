from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from nearlab.operators.neighbours import NeighbourSearch, knn_join, search
from nearlab.operators.neighbours.shuffled import ShuffledSearch
from nearlab.queries import neighbours, neighbours_sql, tuning, tuning_sql
from nearlab.sources.folders import mounted_path
from nearlab.sources.scratch import get_checkpoint_dir
from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.test_neighbours import QUERY_SCHEMA, TRAIN_SCHEMA


def random_tables(spark, n_train: int, n_queries: int):
    rng = np.random.default_rng(8)
    train_rows = [
        (i, 0, vector.tolist(), 1, 1)
        for i, vector in enumerate(rng.normal(size=(n_train, 8)))
    ]
    query_rows = [
        (i, vector.tolist(), 1)
        for i, vector in enumerate(rng.normal(size=(n_queries, 8)))
    ]
    return spark.createDataFrame(train_rows, TRAIN_SCHEMA), spark.createDataFrame(
        query_rows, QUERY_SCHEMA
    )


def list_checkpoint_files(spark) -> set[Path]:
    return set(Path(mounted_path(spark, get_checkpoint_dir(spark))).rglob("part-*"))


def test_large_index_search_does_not_replicate_queries_per_block(spark, search_limits):
    search_limits(block_bytes=50_000, cell_rows=64, shuffled_bytes=50_000)
    train_df, queries_df = random_tables(spark, 3000, 200)
    index = NeighbourSearch(train_df, 10)
    files_before = list_checkpoint_files(spark)
    result_df = index.nearest(queries_df, [1, 2])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert result_df.count() == 400
    assert list_checkpoint_files(spark) <= files_before
    assert "Generate" not in plan and "Join" not in plan


def test_stored_and_shuffled_indexes_return_same_approximate_results(
    spark, search_limits
):
    train_df, queries_df = random_tables(spark, 3000, 200)
    results = []
    for shuffled_bytes in (0, 2**30):
        search_limits(
            block_bytes=60_000, probed_cell_rows=64, shuffled_bytes=shuffled_bytes
        )
        results.append(
            collect_sorted_rows(knn_join(queries_df, train_df, 10, 2, recall=0.7))
        )
    assert len(results[0]) == 2000 and results[0] == results[1]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (neighbours.knn_join_by_lab, neighbours_sql.KNN_JOIN_BY_LAB),
        (tuning.bootstrap_grid_search, tuning_sql.BOOTSTRAP_GRID_SEARCH),
    ],
    ids=["join by lab", "bootstrap search"],
)
def test_stored_search_matches_reference_sql(
    spark, odd_dir, search_limits, query, statement
):
    search_limits(block_bytes=30_000, shuffled_bytes=0, cell_rows=20)
    assert_same_table(query(spark, odd_dir).toArrow(), run_sql(statement, odd_dir))


def test_falls_back_to_shuffled_search_when_shared_dir_is_not_mounted(
    spark, search_limits, monkeypatch
):
    search_limits(broadcast_bytes=0, shuffled_bytes=0)
    monkeypatch.setattr(search, "mounted_path", lambda *_: None)
    assert isinstance(
        NeighbourSearch(random_tables(spark, 20, 1)[0], 3)._strategy, ShuffledSearch
    )


def test_raises_when_executors_cannot_access_index(spark, search_limits, tmp_path):
    search_limits(broadcast_bytes=0, shuffled_bytes=0)
    train_df, queries_df = random_tables(spark, 20, 5)
    index = NeighbourSearch(train_df, 3)
    index._strategy._files._folder = tmp_path
    with pytest.raises(PythonException, match="cannot be reached"):
        index.nearest(queries_df, [2]).collect()
