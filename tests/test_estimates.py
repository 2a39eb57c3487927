"""Check that approximate queries match exact results within their documented error bounds."""

import math

import numpy as np
import pytest

from nearlab.operators import quantiles
from nearlab.operators.classify import Classifier
from nearlab.protocol import FEATURES, RECALL, Config
from nearlab.queries import (
    cleaning,
    neighbours,
    neighbours_sql,
    quality,
    quality_sql,
    statistics,
    statistics_sql,
    tuning,
    tuning_sql,
)
from nearlab.queries.inputs import read_complete_requests, read_labelled_specimens
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request, search_limits) -> str:
    search_limits(probed_cell_rows=64)
    return request.getfixturevalue(request.param)


@pytest.fixture
def way(request, search_limits) -> None:
    if request.param == "shuffled":
        search_limits(broadcast_bytes=0)


# The search must prune cells on the sample tables. The edge-case tables have so few cells that a query probes them all.
SEARCH_CASES = pytest.mark.parametrize(
    ("data_dir", "way", "must_skip"),
    [
        ("sample_dir", "broadcast", True),
        ("sample_dir", "shuffled", True),
        ("odd_dir", "broadcast", False),
    ],
    indirect=["data_dir", "way"],
)


def join_with_exact(approx_df, exact_sql: str, data_dir: str, join_keys: list[str]):
    exact_pdf = run_sql(exact_sql, data_dir).to_pandas()
    joined_pdf = approx_df.toPandas().merge(
        exact_pdf,
        "outer",
        join_keys,
        suffixes=("", "_exact"),
        validate="1:1",
        indicator=True,
    )
    assert len(joined_pdf) and (joined_pdf["_merge"] == "both").all()
    return joined_pdf


def assert_fences_within_rank_error(row, values: np.ndarray) -> None:
    for estimate, quantile in ((row.q15, 0.15), (row.q85, 0.85)):
        assert (values < estimate).sum() <= (quantile + cleaning.RANK_ERROR) * len(
            values
        ) + 1
        assert (values <= estimate).sum() >= (quantile - cleaning.RANK_ERROR) * len(
            values
        ) - 1
    assert values.min() <= row.q15 <= row.q85 <= values.max()
    assert (row.lo, row.hi) == (
        row.q15 - 1.5 * (row.q85 - row.q15),
        row.q85 + 1.5 * (row.q85 - row.q15),
    )


def test_approx_quantile_fences_within_rank_error(spark, data_dir):
    numeric_pdf = run_sql(quality_sql.COERCE_NUMERIC, data_dir).to_pandas()
    fences = {
        row.feature: row
        for row in cleaning.approx_quantile_fences(spark, data_dir).collect()
    }
    for feature in FEATURES:
        values = numeric_pdf[feature][np.isfinite(numeric_pdf[feature])]
        assert fences[feature].n == len(values)
        assert_fences_within_rank_error(fences[feature], values)


def test_approx_outlier_removal_within_rank_error(spark, data_dir):
    remaining_pdf = run_sql(quality_sql.COERCE_NUMERIC, data_dir).to_pandas()[
        list(FEATURES)
    ]
    remaining_pdf = remaining_pdf[np.isfinite(remaining_pdf).all(axis=1)]
    steps = {
        row.feature: row
        for row in cleaning.approx_outlier_removal(spark, data_dir).collect()
    }
    for feature in FEATURES:
        assert steps[feature].n_before == len(remaining_pdf)
        assert_fences_within_rank_error(steps[feature], remaining_pdf[feature])
        remaining_pdf = remaining_pdf[
            remaining_pdf[feature].between(steps[feature].lo, steps[feature].hi)
        ]
        assert steps[feature].n_after == len(remaining_pdf)


def test_approx_distinct_counts_within_tolerance(spark, data_dir):
    approx_df = quality.approx_duplicate_audit(spark, data_dir)
    joined_pdf = join_with_exact(
        approx_df, quality_sql.EXACT_DISTINCT_COUNTS, data_dir, ["lab_id", "n_rows"]
    )
    for column in ("n_ids", "n_records"):
        assert (
            abs(joined_pdf[column] - joined_pdf[f"{column}_exact"])
            <= np.maximum(0.05 * joined_pdf[f"{column}_exact"], 2)
        ).all()
        assert joined_pdf[column].between(0, joined_pdf["n_rows"]).all()


def test_approx_feature_density_within_tolerance(spark, data_dir):
    approx_df = statistics.approx_feature_density(spark, data_dir)
    joined_pdf = join_with_exact(
        approx_df, statistics_sql.EXACT_INTAKE_DENSITY, data_dir, ["feature", "point"]
    )
    np.testing.assert_allclose(joined_pdf["x"], joined_pdf["x_exact"], rtol=1e-9)
    np.testing.assert_allclose(
        joined_pdf["density"], joined_pdf["density_exact"], rtol=0.002, atol=2e-12
    )
    assert (joined_pdf["density"] >= 0).all()


@SEARCH_CASES
def test_approx_knn_join_meets_recall_target(spark, data_dir, way, must_skip):
    approx_df = neighbours.approx_knn_join(spark, data_dir)
    joined_pdf = join_with_exact(
        approx_df, neighbours_sql.KNN_JOIN, data_dir, ["request_id", "rank"]
    )
    radius = joined_pdf.groupby("request_id")["distance_exact"].transform("max")
    recall = (joined_pdf["distance"] <= radius * (1 + 1e-12)).mean()
    assert recall >= 0.9 and (recall < 1 or not must_skip)
    assert not joined_pdf.duplicated(["request_id", "neighbour_id"]).any()


@SEARCH_CASES
def test_approx_predictions_within_tolerance(spark, data_dir, way, must_skip):
    approx_df = neighbours.approx_knn_predict(spark, data_dir)
    joined_pdf = join_with_exact(
        approx_df, neighbours_sql.EXACT_MANHATTAN_MAJORITY, data_dir, ["request_id"]
    )
    assert (
        joined_pdf["prediction"] != joined_pdf["prediction_exact"]
    ).sum() <= math.ceil(0.02 * len(joined_pdf))

    train_df = read_labelled_specimens(spark, data_dir)
    queries_df = read_complete_requests(spark, data_dir)
    approx_model, exact_model = (
        Classifier(train_df, Config(22, "distance", 1), recall=recall)
        for recall in (RECALL, 1)
    )
    assert (
        collect_sorted_rows(approx_model.predict(queries_df))
        != collect_sorted_rows(exact_model.predict(queries_df))
        or not must_skip
    )


@SEARCH_CASES
def test_approx_leaderboard_within_tolerance(spark, data_dir, way, must_skip):
    approx_df = tuning.approx_cv_grid_search(spark, data_dir)
    joined_pdf = join_with_exact(
        approx_df, tuning_sql.CV_GRID_SEARCH, data_dir, ["k", "weight", "p"]
    )
    tolerance = 0.01 + 5 / run_sql("FROM specimens", data_dir).num_rows
    max_error = abs(joined_pdf["mean_f1"] - joined_pdf["mean_f1_exact"]).max()
    assert max_error <= tolerance and (max_error > 1e-9 or not must_skip)
    assert (
        joined_pdf["mean_f1_exact"][joined_pdf["rank"] == 1].item()
        >= joined_pdf["mean_f1_exact"].max() - tolerance
    )


@pytest.mark.parametrize(
    "query", [neighbours.approx_knn_join, neighbours.approx_knn_predict]
)
def test_approx_results_do_not_depend_on_batch_size_partitioning_or_join_strategy(
    spark, sample_dir, search_limits, configure, query
):
    results = []
    for batch_size, n_partitions, broadcast_bytes in [
        (10_000, 2, 2**30),
        (16, 64, 2**30),
        (16, 3, 0),
    ]:
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
        configure({"spark.sql.shuffle.partitions": n_partitions})
        search_limits(probed_cell_rows=64, broadcast_bytes=broadcast_bytes, task_rows=7)
        results.append(collect_sorted_rows(query(spark, sample_dir)))
    assert results[0] == results[1] == results[2]


def test_approx_fences_do_not_depend_on_file_layout(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(quantiles, "SAMPLE_VALUES", 30_000)
    monkeypatch.setattr(cleaning, "RANK_ERROR", 0.02)
    intake_df = spark.read.parquet(f"{sample_dir}/intake_rows.parquet")
    intake_df.repartition(11).write.parquet(f"{tmp_path}/intake_rows.parquet")
    original_rows, repartitioned_rows = (
        collect_sorted_rows(cleaning.approx_outlier_removal(spark, str(input_dir)))
        for input_dir in (sample_dir, tmp_path)
    )
    assert original_rows == repartitioned_rows
