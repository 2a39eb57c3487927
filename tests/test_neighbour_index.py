import numpy as np
from pyspark.sql import functions as F

from nearlab.operators.neighbours import NeighbourSearch, SearchLimits, index
from nearlab.operators.scaling import MinMaxScaler
from tests.test_neighbours import TRAIN_SCHEMA


def test_training_rows_are_checkpointed_once_without_excess_duplicates(
    spark, search_limits, monkeypatch
):
    search_limits(block_bytes=16_000, fan_out=4, shuffled_bytes=0)
    vectors = np.random.default_rng(9).normal(size=(1500, 4))
    checkpointed_ids = []
    vectors[1000:] = vectors[1000]

    def checkpoint_spy(df, original_checkpoint=index.checkpoint):
        checkpointed_df = original_checkpoint(df)
        if "features" in checkpointed_df.columns:
            checkpointed_ids.append(sorted(row.id for row in checkpointed_df.collect()))
        return checkpointed_df

    monkeypatch.setattr(index, "checkpoint", checkpoint_spy)
    NeighbourSearch(
        spark.createDataFrame(
            [(i, 0, v.tolist(), 1, 1) for i, v in enumerate(vectors)], TRAIN_SCHEMA
        ),
        5,
    )
    assert checkpointed_ids == [list(range(1005))]


def test_large_index_of_unsplit_groups_is_preprocessed_before_shuffle(spark):
    rows = [(i, 0, [float(min(i, 30))], 1, 1) for i in range(60)]
    train_df = spark.createDataFrame(rows, TRAIN_SCHEMA).withColumn("_group", F.lit(""))
    cells_df = index.Index(
        train_df,
        MinMaxScaler.fit(train_df).transform,
        5,
        1.0,
        SearchLimits(broadcast_bytes=0),
    ).cells
    post_shuffle_plan, _, pre_shuffle_plan = (
        cells_df._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    )
    assert (
        "zip_with" in pre_shuffle_plan
        and "zip_with" not in post_shuffle_plan
        and "Window" not in post_shuffle_plan
    )
    assert sorted(np.frombuffer(cells_df.first().ids, np.int64)) == list(range(35))
