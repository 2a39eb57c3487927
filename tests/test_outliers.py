import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from nearlab.operators import quantiles
from nearlab.operators.outliers import FenceRule, Fences, fence_filter, remove_outliers
from nearlab.queries import cleaning
from nearlab.sources import scratch
from tests.compare import collect_sorted_rows

FEATURE_NAMES = ["skewed", "with space", "dotted.name", "mostly_zero"]


@pytest.fixture
def small_sample(monkeypatch):
    """Shrink the sample so the initial quantile estimates are inaccurate, as they are for a very large table."""
    monkeypatch.setattr(quantiles, "SAMPLE_VALUES", 60)


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng, n = np.random.default_rng(5), 6000
    skewed = rng.lognormal(size=n)
    columns = [
        skewed,
        -skewed + rng.standard_t(2, n),
        np.floor(skewed * 3),
        (rng.random(n) < 0.05) * 1.0,
    ]
    pdf = pd.DataFrame(dict(zip(FEATURE_NAMES, columns)))
    pdf.iloc[::3] = pdf.iloc[1].to_numpy()
    for column_index, non_finite in enumerate([math.nan, math.inf, -math.inf]):
        pdf.iloc[rng.integers(0, n, 30), column_index] = non_finite
    return pdf.assign(
        id=range(n),
        lab=rng.choice(["a", "b", "c", None], n, p=[0.6, 0.3, 0.001, 0.099]),
    )


def find_outliers_sequentially(pdf: pd.DataFrame) -> dict[int, str | None]:
    removed_by = dict.fromkeys(pdf["id"])
    for name in FEATURE_NAMES:
        q_low, q_high = pdf[name][np.isfinite(pdf[name])].quantile([0.15, 0.85])
        is_inlier = pdf[name].between(
            q_low - 1.5 * (q_high - q_low), q_high + 1.5 * (q_high - q_low)
        )
        removed_by.update(dict.fromkeys(pdf["id"][~is_inlier], name))
        pdf = pdf[is_inlier]
    return removed_by


def test_sequential_fences_are_fitted_on_remaining_rows(spark):
    df = spark.createDataFrame(
        list(zip([*range(1, 11), 1000], [*range(1, 10), 30, 40])), "a int, b int"
    )
    fences = collect_sorted_rows(
        Fences.sequential(df, ["a", "b"]).table(), "feature", "lo", "hi"
    )
    assert fences == [("a", -8, 20), ("b", pytest.approx(-7.1), pytest.approx(18.1))]
    assert remove_outliers(df, ["a", "b"]).count() == 9
    assert Fences.independent(df, ["a", "b"]).keep(df).count() == 10


@pytest.mark.usefixtures("small_sample")
def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng, n = np.random.default_rng(1), 5000
    pdf = pd.DataFrame(
        {
            "every_magnitude": rng.choice([-1, 1], n)
            * 10.0 ** rng.uniform(-300, 300, n),
            "far_from_zero": 1e12 + rng.random(n),
            "adjacent_doubles": 1 + rng.integers(0, 9, n) * 2.0**-52,
            "constant": -3.0,
        }
    )
    stats = (
        quantiles.quantile_pairs(spark.createDataFrame(pdf), list(pdf), (0.15, 0.85))
        .first()
        .stats
    )
    for entry, name in zip(stats, pdf):
        assert (entry.n, entry.min_value, entry.max_value) == (
            n,
            pdf[name].min(),
            pdf[name].max(),
        )
        assert [entry.q_low, entry.q_high] == pytest.approx(
            list(pdf[name].quantile([0.15, 0.85])), rel=1e-15, abs=0
        )


@pytest.mark.usefixtures("small_sample")
def test_fences_converge_to_sequential_reference(spark, frame):
    df = spark.createDataFrame(frame)
    assert dict(
        collect_sorted_rows(
            Fences.sequential(df, FEATURE_NAMES).flag(df), "id", "removed_by"
        )
    ) == find_outliers_sequentially(frame)


@pytest.mark.usefixtures("small_sample")
def test_groups_are_independent_even_when_too_many_to_broadcast(
    spark, frame, monkeypatch, configure
):
    monkeypatch.setattr(scratch, "SUMMARY_ROWS", 2)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.createDataFrame(frame)
    expected = {
        key: name
        for _, lab_pdf in frame.groupby("lab", dropna=False)
        for key, name in find_outliers_sequentially(lab_pdf).items()
    }
    assert (
        dict(
            collect_sorted_rows(
                Fences.sequential(df, FEATURE_NAMES, by=["lab"]).flag(df),
                "id",
                "removed_by",
            )
        )
        == expected
    )


@pytest.mark.usefixtures("small_sample")
def test_approximate_fences_respect_rank_error_and_report_exact_counts(spark, frame):
    df = spark.createDataFrame(frame)
    rank_error = 0.002
    trace_df = Fences.sequential(
        df, FEATURE_NAMES, FenceRule(tolerance=0, rank_error=rank_error)
    ).trace(df)
    steps = {step.feature: step for step in trace_df.collect()}
    for name in FEATURE_NAMES:
        step, values = steps[name], frame[name][np.isfinite(frame[name])]
        for estimate, quantile in ((step.q_low, 0.15), (step.q_high, 0.85)):
            assert (values < estimate).mean() <= quantile + rank_error and (
                values <= estimate
            ).mean() >= quantile - rank_error
        assert step.n_before == len(frame)
        frame = frame[frame[name].between(step.lo, step.hi)]
        assert step.n_after == len(frame)


def test_feature_without_finite_values_removes_all_rows(spark):
    df = spark.createDataFrame(
        [(1.0, None, 1.0), (2.0, math.nan, 2.0)], "a double, b double, c double"
    )
    trace_df = Fences.sequential(df, ["a", "b", "c"]).trace(df)
    steps = collect_sorted_rows(
        trace_df, "feature", "n_before", "lo", "n_not_finite", "n_after"
    )
    assert steps[1:] == [("b", 2, None, 2, 0), ("c", 0, None, 0, 0)]


def test_fence_filter_is_inclusive_and_pushed_down(spark, store, capsys):
    df = store.save(
        "t",
        spark.createDataFrame(
            [(x,) for x in (0.5, 1.0, 2.0, 2.5, None, math.nan)], "x double"
        ),
    )
    inliers_df = fence_filter(df, "x", 1.0, 2.0)
    assert collect_sorted_rows(inliers_df) == [(1.0,), (2.0,)]
    inliers_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(x,1.0), LessThanOrEqual(x,2.0)" in capsys.readouterr().out
    )


@pytest.mark.parametrize("dirty_lab", [7, None])
def test_group_with_non_finite_first_feature_is_removed_at_first_step(spark, dirty_lab):
    rows = [
        (1, 1, 1.0, 1.0),
        (2, 1, 2.0, 2.0),
        (3, dirty_lab, None, 1.0),
        (4, dirty_lab, math.nan, 2.0),
    ]
    df = spark.createDataFrame(rows, "id int, lab int, a double, b double")
    fences = Fences.sequential(df, ["a", "b"], by=["lab"])
    assert collect_sorted_rows(fences.flag(df), "id", "removed_by") == [
        (1, None),
        (2, None),
        (3, "a"),
        (4, "a"),
    ]
    assert collect_sorted_rows(fences.keep(df), "id") == [(1,), (2,)]
    trace_df = fences.trace(df).where(F.col("lab").eqNullSafe(dirty_lab))
    assert collect_sorted_rows(
        trace_df, "feature", "n_before", "n_not_finite", "n_after"
    ) == [("a", 2, 2, 0), ("b", 0, 0, 0)]


def test_fences_keep_all_finite_values_in_unseen_groups(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (2, 1e300), (2, math.inf)], "lab int, a double"
    )
    fences = Fences.sequential(df.where("lab = 1"), ["a"], by=["lab"])
    assert collect_sorted_rows(fences.flag(df), "a", "reason") == [
        (1.0, None),
        (1e300, None),
        (math.inf, "not_finite"),
    ]
    assert collect_sorted_rows(fences.keep(df), "a") == [(1.0,), (1e300,)]


def test_all_queries_keep_values_within_rounding_error_of_a_fence(spark, tmp_path):
    values = [0.2] * 10 + [0.3] * 10 + [0.45]
    specimens_df = spark.createDataFrame(list(enumerate(values)), "id long, f04 double")
    specimens_df.write.parquet(f"{tmp_path}/specimens.parquet")
    fence = cleaning.quantile_fences(spark, tmp_path).where("feature = 'f04'").first()
    assert fence.hi < 0.45 and fence.n_above == 0
    assert (
        cleaning.fence_filter(spark, tmp_path).count()
        == remove_outliers(specimens_df, ["f04"]).count()
        == 21
    )


def test_ungrouped_fence_predicates_are_pushed_down(spark, store, capsys):
    df = store.save("t", spark.createDataFrame([(1.0, 5.0)] * 3, "x double, y double"))
    remove_outliers(df, ["x", "y"], FenceRule(tolerance=0)).explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "GreaterThanOrEqual(x,1.0)" in pushed_filters
        and "LessThanOrEqual(y,5.0)" in pushed_filters
    )


@pytest.mark.usefixtures("small_sample")
def test_quantile_search_logs_passes_and_raises_on_non_convergence(
    spark, frame, monkeypatch, caplog
):
    monkeypatch.setattr(quantiles, "_PATIENCE", 2)
    monkeypatch.setattr(quantiles, "BUCKETS_PER_E_FOLD", 0)
    with caplog.at_level(logging.INFO, "nearlab"), pytest.raises(
        RuntimeError, match="do not converge"
    ):
        Fences.sequential(spark.createDataFrame(frame), FEATURE_NAMES)
    assert "quantile pass 3 leaves 4 features open" in caplog.text
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
