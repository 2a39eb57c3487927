"""Tests for batch job outputs, failure recovery and idempotent reruns."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from nearlab import cli
from nearlab.operators.tuning import cv_scores
from nearlab.plans import registry, study
from nearlab.plans.registry import create_registry, merge_intake
from nearlab.plans.resumable_search import resumable_cv_scores
from nearlab.protocol import FEATURES, Grid, Protocol
from nearlab.queries.inputs import read_labelled_specimens
from nearlab.sources.store import Store
from nearlab.sources.tables import read_table
from tests.compare import (
    assert_same_table,
    collect_sorted_rows,
    collect_distinct_values,
)


def versions(store: Store) -> set[str]:
    return {
        str(marker.parent.relative_to(store.folder))
        for marker in Path(store.folder).rglob("_SUCCESS")
    }


def stop(*_):
    raise InterruptedError


def test_resumed_search_computes_only_missing_folds(spark, odd_dir, store):
    specimens_df = read_labelled_specimens(spark, odd_dir)
    protocol = Protocol(grid=Grid(ks=(1, 4)), folds=3)
    assert collect_sorted_rows(
        resumable_cv_scores(specimens_df, store, protocol, max_folds=2)
        .select("fold")
        .distinct()
    ) == [(1,), (2,)]
    Path(store.path("scores/fold-2/v000001/_SUCCESS")).unlink()
    resumed_df = resumable_cv_scores(specimens_df, Store(spark, store.folder), protocol)
    assert versions(store) - {"scores/fold-2/v000002"} == {
        f"{table}/v000001" for table in ("folds", "scores/fold-1", "scores/fold-3")
    }
    assert store.has("scores/fold-2")
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        cv_scores(specimens_df, protocol)
    )
    with pytest.raises(ValueError, match="other settings"):
        resumable_cv_scores(specimens_df, store, Protocol())
    with pytest.raises(ValueError, match="other patients"):
        resumable_cv_scores(
            specimens_df.withColumn("label", 1 - F.col("label")), store, protocol
        )


def test_only_full_feature_set_is_evaluated_when_all_features_are_pruned(
    spark, odd_dir, store
):
    protocol = Protocol(features=FEATURES[:6], grid=Grid(ks=(1, 2)))
    comparison_df = study.Study(
        read_table(spark, odd_dir, "specimens"), store, protocol
    ).compare_feature_sets()
    assert (
        collect_sorted_rows(comparison_df, "feature_set", "n_features")
        == [("all", 6)] * 5
    )


def test_merge_intake_is_idempotent(spark, odd_dir, store):
    specimens_df, intake_df = (
        read_table(spark, odd_dir, table) for table in ("specimens", "intake_rows")
    )
    merge_results = []
    for _ in range(2):
        create_registry(specimens_df, store)
        merge_results.append(merge_intake(intake_df, store))
    assert collect_distinct_values(merge_results[0], "action") == {
        "inserted",
        "updated",
        "kept",
    }
    assert_same_table(*(merged_df.toArrow() for merged_df in merge_results))
    with pytest.raises(ValueError, match="other specimens"):
        create_registry(specimens_df.filter("id > 0 AND diagnosis = 'M'"), store)

    quarantine_df = store.load("quarantine")
    reasons = collect_distinct_values(quarantine_df, "reason")
    assert reasons == {
        "missing_id",
        "unknown_diagnosis",
        "feature_not_finite",
        "missing_measured_at",
    }
    assert quarantine_df.drop("reason").exceptAll(intake_df).isEmpty()


def test_failed_merge_write_leaves_registry_unchanged(
    spark, odd_dir, store, monkeypatch
):
    specimens_df = read_table(spark, odd_dir, "specimens")
    create_registry(specimens_df, store)
    monkeypatch.setattr(
        registry,
        "_upsert",
        lambda target_df, *_: target_df.filter(F.assert_true(F.col("id") > 0).isNull()),
    )
    with pytest.raises(SparkRuntimeException):
        merge_intake(read_table(spark, odd_dir, "intake_rows"), store)
    assert_same_table(store.load("registry").toArrow(), specimens_df.toArrow())


def test_study_cli_infers_features_and_classifies_separable_data(
    store, tmp_path, capsys
):
    rng = Random(0)
    csv_path = tmp_path / "my data.csv"
    # Synthetic patients in two well-separated classes.
    lines = [
        f"{key},{'BM'[key % 2]},{rng.gauss(key % 2, 0.05)},{rng.gauss(key % 2, 0.3)},"
        for key in range(100)
    ]
    csv_path.write_text("\n".join(['id,diagnosis,"mean size",rim.depth,', *lines]))
    cli.main(
        ["study", str(csv_path), store.folder, "--max-k", "3", "--scaling", "train"]
    )
    assert "KFolds" in capsys.readouterr().out
    report = collect_sorted_rows(store.load("report"), "method", "accuracy_pct")
    assert report == [("ABS(Difference)", 0), ("Bootstrap", 100), ("KFolds", 100)]
    assert collect_sorted_rows(store.load("keep_mask"), "feature") == [
        ("mean size",),
        ("rim.depth",),
    ]
