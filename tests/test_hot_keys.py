"""Operators must return correct results and keep partitions balanced when keys are heavily skewed."""

import pytest
from pyspark.sql import functions as F

from nearlab.operators import joins
from nearlab.operators.joins import join_group_summary, salted_join
from nearlab.operators.ordering import dense_row_index, range_partition_and_sort
from nearlab.sources import scratch
from tests.compare import collect_sorted_rows

N = 3000


@pytest.fixture
def rows(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    row_id = F.col("id")
    return spark.range(N).withColumn(
        "key", F.when(row_id % 2 == 0, 7).when(row_id % 5 > 0, row_id % 999)
    )


def get_skewed_key(row_id: int) -> int | None:
    return 7 if row_id % 2 == 0 else row_id % 999 if row_id % 5 else None


def max_partition_fraction(df, partition_col) -> float:
    return (
        df.groupBy(partition_col.alias("part")).count().agg(F.max("count")).first()[0]
        / N
    )


def test_dense_row_index_handles_skewed_sort_key(rows):
    order = [F.asc_nulls_last("key"), F.desc("id")]
    expected = sorted(
        range(N),
        key=lambda row_id: (
            get_skewed_key(row_id) is None,
            get_skewed_key(row_id),
            -row_id,
        ),
    )
    assert collect_sorted_rows(dense_row_index(rows, order), "row_index", "id") == list(
        enumerate(expected)
    )
    assert (
        max_partition_fraction(range_partition_and_sort(rows, order), F.col("_slice"))
        < 0.2
    )


def test_dense_row_index_counts_filtered_out_rows(rows):
    def take_first_and_last_rows(batches):
        return (batch.take([0, batch.num_rows - 1]) for batch in batches)

    filtered_df = dense_row_index(
        rows,
        [F.desc("id")],
        lambda df: df.mapInArrow(take_first_and_last_rows, df.schema),
    )
    actual = collect_sorted_rows(filtered_df, "row_index", "id")
    assert 2 < len(actual) < 50 and all(
        index + row_id == N - 1 for index, row_id in actual
    )


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark, rows):
    lookup_df = spark.createDataFrame(
        [(7, "hot"), (9, "cold"), (None, "never")], "key long, name string"
    )
    joined_df = salted_join(rows, lookup_df, ["key"], spread="id")
    assert collect_sorted_rows(joined_df, "id", "name") == [
        (row_id, {7: "hot", 9: "cold"}.get(get_skewed_key(row_id)))
        for row_id in range(N)
    ]
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.2


def test_only_hot_keys_are_salted(spark, rows, capsys):
    (hot_key_hashes,) = joins._group_hot_keys_by_salt_count(
        rows.dropna(), ["key"]
    ).values()
    assert hot_key_hashes == [
        rows.filter("key = 7").select(F.xxhash64("key")).first()[0]
    ]
    salted_join(
        rows.filter("key != 7"), spark.range(999).toDF("key"), ["key"], spread="id"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "_salt" not in plan


def test_small_summary_uses_null_safe_broadcast_join(rows, capsys):
    joined_df = join_group_summary(
        rows, scratch.materialize(rows.groupBy("key").count()), ["key"]
    )
    assert set(collect_sorted_rows(joined_df.filter("key IS NULL"), "count")) == {
        (N // 10,)
    }
    joined_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_large_summary_uses_null_safe_salted_join(rows, monkeypatch, capsys):
    monkeypatch.setattr(scratch, "SUMMARY_ROWS", 10)
    joined_df = join_group_summary(
        rows, scratch.materialize(rows.groupBy("key").count()), ["key"]
    )
    assert set(collect_sorted_rows(joined_df.filter("key IS NULL"), "count")) == {
        (N // 10,)
    }
    assert (
        joined_df.dropna(subset="count").count() == N
        and max_partition_fraction(joined_df, F.spark_partition_id()) < 0.2
    )
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
