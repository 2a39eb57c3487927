from nearlab.operators.neighbours import NeighbourSearch
from nearlab.operators.scaling import MinMaxScaler
from tests.test_stored_search import random_tables, list_checkpoint_files


def test_index_build_writes_no_extra_copy_of_vectors(spark, search_limits):
    search_limits(block_bytes=100_000, cell_rows=256, shuffled_bytes=0)
    (train_df, queries_df), files_before = random_tables(
        spark, 3000, 20
    ), list_checkpoint_files(spark)
    search = NeighbourSearch(train_df, 5, scaler=MinMaxScaler.fit(train_df))
    non_index_bytes = sum(
        file.stat().st_size
        for file in list_checkpoint_files(spark) - files_before
        if "cells" not in file.parts
    )
    vector_bytes = 3000 * 8 * 8
    assert non_index_bytes < vector_bytes / 10
    assert search.nearest(queries_df, [2]).count() == 20
