from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from nearlab.sources.digests import table_digest
from nearlab.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    get_checkpoint_dir,
)
from nearlab.sources.store import Store
from nearlab.streaming.tables import UpsertTable
from tests.compare import collect_sorted_rows


def test_failed_write_preserves_previous_version(spark, store):
    store.save("numbers", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        store.save(
            "numbers", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert collect_sorted_rows(store.load("numbers")) == [(0,), (1,)]
    store.save("numbers", store.load("numbers").filter("id > 0"))
    assert collect_sorted_rows(store.load("numbers")) == [(1,)]


def test_only_completed_stages_are_reused(spark, store):
    store.stage("numbers", lambda: spark.range(1))
    assert (
        Store(spark, store.folder).stage("numbers", lambda: spark.range(2)).count() == 1
    )
    Path(store.path("numbers/v000001/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError):
        store.load("numbers")
    assert (
        Store(spark, store.folder).stage("numbers", lambda: spark.range(3)).count() == 3
    )


def test_table_digest_depends_on_values_but_not_row_order(spark):
    def compute_digest(*rows: tuple) -> str:
        return table_digest(spark.createDataFrame(rows, "`a.b` int, c int"))

    assert compute_digest((1, None), (2, 2)) == compute_digest((2, 2), (1, None))
    assert (
        len(
            {
                compute_digest(),
                compute_digest((1, None)),
                compute_digest((None, 1)),
                compute_digest((1, None), (1, None)),
            }
        )
        == 4
    )


def test_upserts_are_correct_across_batch_replays_and_snapshots(spark, store):
    table = UpsertTable("latest", ("key",), snapshot_every=2)
    expected = {}
    for batch_id, keys in [
        (0, [1, 2, None]),
        (1, [2, 3]),
        (2, [None]),
        (2, [None]),
        (3, [1]),
    ]:
        table.write(
            store,
            spark.createDataFrame(
                [(key, batch_id) for key in keys], "key int, value int"
            ),
            batch_id,
        )
        expected.update(dict.fromkeys(keys, batch_id))
        actual = collect_sorted_rows(table.read(store))
        assert dict(actual) == expected and len(actual) == len(expected)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get(CHECKPOINT_SETTING) + "/any-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "k8s://https://head:6443"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(session)
