import numpy as np
import pytest
from pyspark.sql import functions as F

from nearlab.operators.classify import knn_predict
from nearlab.operators.metrics import (
    accuracy,
    confusion_counts,
    confusion_matrix,
    f1_score,
)
from nearlab.operators.neighbours import NeighbourSearch
from nearlab.operators.ranking import best_config, leaderboard, param_grid
from nearlab.operators.sampling import train_test_split
from nearlab.operators.scaling import MinMaxScaler, minmax_scale
from nearlab.operators.tuning import (
    SplitSearch,
    bootstrap_grid_search,
    grid_predictions,
    holdout_predictions,
)
from nearlab.protocol import Config, Grid, Protocol
from tests.compare import collect_sorted_rows

ROW_SCHEMA = "id long, label int, features array<double>"
ROWS_1D = [(1, 0, [0.0]), (2, 0, [1.0]), (3, 1, [4.0])]
ROWS_2D = [(1, 0, [3.0, 0.0]), (2, 1, [2.0, 2.0])]


@pytest.mark.parametrize(
    ("train", "query", "config", "prediction"),
    [
        pytest.param(ROWS_1D, [3.5], Config(3, "uniform"), 0, id="the majority wins"),
        pytest.param(
            ROWS_1D,
            [3.5],
            Config(3, "distance"),
            1,
            id="a near neighbour outweighs two far ones",
        ),
        pytest.param(
            ROWS_1D,
            [3.5],
            Config(2, "uniform"),
            0,
            id="a tie goes to the smallest label",
        ),
        pytest.param(
            ROWS_1D,
            [4.0],
            Config(9, "distance"),
            1,
            id="an exact match takes all the weight",
        ),
        pytest.param(ROWS_2D, [0.0, 0.0], Config(1, "uniform", 1), 0, id="Manhattan"),
        pytest.param(ROWS_2D, [0.0, 0.0], Config(1, "uniform", 2), 1, id="Euclidean"),
    ],
)
def test_knn_voting(spark, train, query, config, prediction):
    queries_df = spark.createDataFrame([(query,)], "features array<double>")
    train = spark.createDataFrame(train, ROW_SCHEMA)
    assert collect_sorted_rows(
        knn_predict(queries_df, train, config), "prediction"
    ) == [(prediction,)]
    neighbours_df = NeighbourSearch(train, config.k).nearest(queries_df, [config.p])
    assert collect_sorted_rows(
        grid_predictions(neighbours_df, Grid((config.k,), (config.weight,))),
        "prediction",
    ) == [(prediction,)]


def test_shared_search_matches_per_config_predictions(spark):
    rng = np.random.default_rng(8)
    rows = [
        (key, int(rng.integers(-1, 3)), rng.integers(0, 6, 3).astype(float).tolist())
        for key in range(200)
    ]
    split = train_test_split(spark.createDataFrame(rows, ROW_SCHEMA))
    grid = Grid(ks=(9, 1, 2, 4))
    columns = ("id", "k", "weight", "p", "prediction")
    predictions_df = grid_predictions(
        SplitSearch(split, 9, Protocol()).neighbours(grid.ps), grid
    )
    assert collect_sorted_rows(predictions_df, *columns) == collect_sorted_rows(
        holdout_predictions(split, grid.configs()), *columns
    )


@pytest.mark.parametrize(
    ("scaling", "scored"),
    [("per_split", [[0, 0], [1, 1]]), ("train", [[0.5, 0], [2, 3]])],
)
def test_scales_train_and_validation_splits(spark, scaling, scored):
    rows = [("train", [x, 7.0]) for x in (0.0, 5.0, 10.0)] + [
        ("validation", [5.0, 7.0]),
        ("validation", [20.0, 10.0]),
    ]
    splits_df = spark.createDataFrame(rows, "role string, features array<double>")
    scaled_rows = collect_sorted_rows(
        MinMaxScaler.for_splits(splits_df, scaling).transform(splits_df)
    )
    assert [features for _, features in scaled_rows] == [
        [0, 0],
        [0.5, 0],
        [1, 0],
        *scored,
    ]


def test_prebuilt_search_supports_configs_up_to_max_k(spark):
    vectors = np.random.default_rng(2).integers(0, 4, (60, 3)).astype(float).tolist()
    split = train_test_split(
        spark.createDataFrame(
            [(key, key % 2, vector) for key, vector in enumerate(vectors)], ROW_SCHEMA
        )
    )
    search = SplitSearch(split, 9, Protocol())
    configs = [Config(1, "uniform", 1), Config(4, "distance", 2)]
    assert collect_sorted_rows(
        holdout_predictions(split, configs, search=search)
    ) == collect_sorted_rows(holdout_predictions(split, configs))
    with pytest.raises(ValueError, match="needs 10"):
        holdout_predictions(split, [Config(10)], search=search)


def test_scales_per_group_and_preserves_nulls(spark):
    rows = [(1, [0.0, None]), (1, [4.0, 3.0]), (None, [8.0, 1.0]), (None, [9.0, 2.0])]
    df = spark.createDataFrame(rows, "lab int, features array<double>")
    assert collect_sorted_rows(minmax_scale(df, by=["lab"])) == [
        (None, [0, 0]),
        (None, [1, 1]),
        (1, [0, None]),
        (1, [1, 0]),
    ]


def test_classification_metrics(spark):
    outcomes = [
        ("mixed", *pair) for pair in zip((1, 1, 1, 0, 0, 0), (1, 1, 0, 0, 1, 1))
    ] + [("negative", 0, 0)]
    predictions_df = spark.createDataFrame(
        outcomes, "run string, label int, prediction int"
    )
    assert collect_sorted_rows(confusion_counts(predictions_df, ["run"])) == [
        ("mixed", 1, 2, 1, 2),
        ("negative", 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(accuracy(predictions_df, ["run"])) == [
        ("mixed", 0.5),
        ("negative", 1.0),
    ]
    assert collect_sorted_rows(f1_score(predictions_df, ["run"])) == [
        ("mixed", 4 / 7),
        ("negative", 0.0),
    ]
    cells = collect_sorted_rows(
        confusion_matrix(predictions_df, F.lit([0, 1]), ["run"])
    )
    assert [cell[-1] for cell in cells] == [1, 2, 1, 2, 1, 0, 0, 0]


def test_leaderboard_breaks_six_decimal_ties_by_config(spark):
    scores = [
        (2, "uniform", 1, 0.5000004),
        (1, "uniform", 2, 0.5),
        (1, "distance", 2, 0.4999996),
    ]
    scores += [(9, "uniform", 1, 0.5000005)]
    leaderboard_df = leaderboard(
        spark.createDataFrame(scores, "k int, weight string, p int, f1 double")
    )
    expected = [
        (1, 9, "uniform"),
        (2, 1, "distance"),
        (3, 1, "uniform"),
        (4, 2, "uniform"),
    ]
    assert collect_sorted_rows(leaderboard_df, "rank", "k", "weight") == expected
    assert best_config(leaderboard_df) == Config(9, "uniform", 1)


def test_bootstrap_without_out_of_bag_rows_scores_zero(spark):
    duplicates_df = spark.createDataFrame(
        [(key, 1, [1.0]) for key in range(8)], ROW_SCHEMA
    )
    assert (
        collect_sorted_rows(bootstrap_grid_search(duplicates_df), "mean_f1", "n_splits")
        == [(0.0, 5)] * 120
    )


def test_grid_default_size_and_parameter_validation(spark):
    assert param_grid(spark).distinct().count() == 120
    for kwargs in (
        {"ks": ()},
        {"ks": (0,)},
        {"ks": (1, 1)},
        {"ps": (3,)},
        {"weights": ("rank",)},
    ):
        with pytest.raises(ValueError):
            Grid(**kwargs)
