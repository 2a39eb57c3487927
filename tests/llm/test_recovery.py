"""Test that operators spanning multiple Spark jobs return the same rows when executor state is lost between jobs."""

import os

import pytest

from nearlab.llm import queries
from tests.compare import assert_same_table


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached RDD blocks, leaving only data in shared storage."""
    context = spark.sparkContext._jsc.sc()
    spark_env = context.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_info in context.getRDDStorageInfo():
        spark_env.blockManager().master().removeRdd(rdd_info.id(), True)


def test_executor_loss_forces_shuffle_recomputation(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    shuffled = spark.range(10).mapInArrow(count_rows, "id long").repartition(2, "id")
    shuffled.toArrow()
    simulate_executor_loss(spark)
    shuffled.toArrow()
    assert rows_read.value == 20


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.near_duplicate_vectors,
        queries.benchmark_overlap,
        queries.packed_pieces,
        queries.chat_examples,
        queries.repeated_lines,
        queries.token_alignment,
        queries.hard_negatives,
    ],
)
def test_query_recovers_from_executor_loss_after_each_checkpoint_and_after_collect(
    spark, monkeypatch, query
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    baseline = query(spark, data_dir)
    expected = baseline.toArrow()
    dataframe_cls = type(baseline)

    def checkpoint_with_executor_loss(df, checkpoint=dataframe_cls.checkpoint):
        checkpointed = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    recovered = query(spark, data_dir)
    assert_same_table(recovered.toArrow(), expected)
    simulate_executor_loss(spark)
    assert_same_table(recovered.toArrow(), expected)
