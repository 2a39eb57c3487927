from nearlab.operators.neighbours import NeighbourSearch
from tests.test_stored_search import random_tables


def test_stored_search_shuffles_queries_once(spark, search_limits):
    search_limits(broadcast_bytes=0, shuffled_bytes=0)
    train_df, queries_df = random_tables(spark, 50, 20)
    result_df = NeighbourSearch(train_df, 3).nearest(queries_df, [1, 2])
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert result_df.count() == 40
