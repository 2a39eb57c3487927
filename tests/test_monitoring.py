"""Tests for threshold curves, drift reports and the running totals used by both."""

import math
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearlab.operators.drift import drift_report
from nearlab.operators.ordering import running_totals, range_partition_and_sort
from nearlab.queries import tuning
from nearlab.sources import scratch
from tests.compare import collect_sorted_rows

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


@pytest.fixture
def many_slices(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("summary_rows", [scratch.SUMMARY_ROWS, 2])
def test_running_totals_span_partitions_for_skewed_and_null_groups(
    spark, many_slices, monkeypatch, summary_rows
):
    monkeypatch.setattr(scratch, "SUMMARY_ROWS", summary_rows)
    rows = [(i, ["hot", "hot", None, "cold"][i % 4], i % 7 or None) for i in range(400)]
    partitioned_df = range_partition_and_sort(
        spark.createDataFrame(rows, "at int, side string, n int"), ["at"]
    )
    totals = dict(
        collect_sorted_rows(
            running_totals(partitioned_df, ["side"], {"total": F.col("n")}),
            "at",
            "total",
        )
    )
    assert partitioned_df.select("_slice").distinct().count() > 4
    for group in ("hot", "cold", None):
        group_rows = [row for row in rows if row[1] == group]
        assert [totals[i] for i, _, _ in group_rows] == list(
            accumulate(n or 0 for _, _, n in group_rows)
        )


def test_threshold_is_stored_with_best_params_and_curve_includes_majority_vote(
    spark, odd_dir, store
):
    curves_df = tuning.decision_threshold_study(spark, odd_dir, store.folder)
    metrics_df = tuning.cv_tune_and_test(spark, odd_dir, store.folder)
    assert collect_sorted_rows(
        curves_df.filter("role = 'test' AND threshold_pct = 50"), *CONFUSION_COLUMNS
    ) == collect_sorted_rows(metrics_df, *CONFUSION_COLUMNS)
    (threshold, other_threshold), (best_params,) = collect_sorted_rows(
        curves_df.filter("chosen"), "threshold_pct"
    ), collect_sorted_rows(metrics_df, "k", "weight", "p")
    assert collect_sorted_rows(
        store.load("operating_point"), "k", "weight", "p", "threshold_pct"
    ) == [best_params + threshold]
    assert threshold == other_threshold


def test_drift_report_matches_brute_force_ks_statistic(spark, many_slices):
    rng = np.random.default_rng(1)
    train = np.column_stack(
        [rng.normal(size=300), rng.integers(3, size=300), np.zeros(300)]
    )
    readings_by_lab = {
        None: train[:7],
        1: np.vstack([train, train]),
        2: train[:200] + [1, 0.5, -1],
        3: -train[:1],
    }
    valid_rows = [
        (lab, row) for lab, rows in readings_by_lab.items() for row in rows.tolist()
    ]
    invalid_rows = [
        (4, None),
        (1, [0.0]),
        (1, [0.0, math.nan, 0.0]),
        (1, [0.0, None, 0.0]),
    ]
    readings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "lab int, features array<double>"
    )
    train_df = spark.createDataFrame(
        [(row,) for row in train.tolist()], "features array<double>"
    )

    expected = []
    for lab, rows in readings_by_lab.items():
        for feature, reference, current in zip("xyz", train.T, rows.T):
            ks_stat = max(
                abs(np.mean(current <= x) - np.mean(reference <= x))
                for x in [*reference, *current]
            )
            n_outside = np.sum(
                (current < reference.min()) | (current > reference.max())
            )
            expected.append(
                (
                    lab,
                    feature,
                    len(current),
                    300,
                    n_outside,
                    ks_stat,
                    ks_stat > 1.95 * math.sqrt(1 / len(current) + 1 / 300),
                )
            )
    assert (
        collect_sorted_rows(drift_report(train_df, readings_df, "xyz", ["lab"]))
        == expected
    )
    assert [row[-2:] for row in expected[3:6]] == [(0, False)] * 3 and all(
        row[-1] for row in expected[6:9]
    )
    assert collect_sorted_rows(
        drift_report(train_df, readings_df.filter("lab = 2"), "xyz")
    ) == [row[1:] for row in expected[6:9]]
    assert drift_report(train_df.limit(0), readings_df, "xyz", ["lab"]).isEmpty()
