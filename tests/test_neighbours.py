from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from nearlab.operators.neighbours import (
    NeighbourSearch,
    knn_join,
    knn_self_join,
    shuffled,
)
from nearlab.operators.neighbours.blocks import Block
from nearlab.operators.neighbours.cells import Cells
from nearlab.queries import neighbours, neighbours_sql, tuning, tuning_sql
from tests.compare import assert_same_table, collect_sorted_rows, run_sql

TRAIN_SCHEMA = "id long, label int, features array<double>, lab int, draws int"
QUERY_SCHEMA = "query long, features array<double>, lab int"
SEARCH_STRATEGIES = {
    "one cell": {},
    "broadcast cells": {"cell_rows": 70, "probed_cell_rows": 128},
    "shuffled cells": {"cell_rows": 70, "probed_cell_rows": 128, "broadcast_bytes": 0},
    "nested regions": {
        "cell_rows": 30,
        "probed_cell_rows": 64,
        "block_bytes": 16_000,
        "fan_out": 6,
    },
    "salted regions": {"cell_rows": 70, "block_bytes": 30_000, "task_rows": 5},
    "one salted block": {"broadcast_bytes": 0, "task_rows": 5},
    "stored cells": {"cell_rows": 70, "broadcast_bytes": 0, "shuffled_bytes": 0},
    "stored regions": {
        "cell_rows": 30,
        "block_bytes": 16_000,
        "fan_out": 6,
        "shuffled_bytes": 0,
    },
}


def brute_force(query, vectors, ids, k: int, p: int) -> list[tuple[float, int]]:
    abs_diffs = np.abs(np.asarray(vectors) - query)
    distances = (
        abs_diffs.cumsum(axis=1)[:, -1]
        if p == 1
        else np.sqrt((abs_diffs * abs_diffs).cumsum(axis=1)[:, -1])
    )
    return sorted(zip(distances.tolist(), ids))[:k]


def block_search(
    vectors, queries, k: int, p: int, radius=np.inf
) -> list[list[tuple[float, int]]]:
    block = Block(
        vectors,
        np.arange(len(vectors)),
        np.zeros(len(vectors), np.int32),
        np.ones(len(vectors), int),
    )
    results = (
        block.nearest(queries, k, p, np.zeros(len(queries)) + radius)
        .to_arrow(len(queries))
        .to_pylist()
    )
    return [
        [(neighbour["distance"], neighbour["id"]) for neighbour in neighbours]
        for neighbours in results
    ]


def generate_clustered_vectors(rng, n: int) -> np.ndarray:
    return rng.integers(0, 3, (n, 4)) + rng.normal(0, 0.3, (n, 4))


COORDINATES = st.one_of(
    st.sampled_from([0.0, 1.0, 1 + 2.0**-52, 1e-40, 1e40]), st.floats(-1e6, 1e6)
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    arrays(float, st.tuples(st.integers(1, 40), st.just(3)), elements=COORDINATES),
    arrays(float, (4, 3), elements=COORDINATES),
    st.integers(1, 6),
    st.sampled_from([1, 2]),
)
def test_low_precision_scoring_preserves_exact_neighbours(vectors, queries, k, p):
    expected = [
        brute_force(query, vectors, range(len(vectors)), k, p) for query in queries
    ]
    assert block_search(vectors, queries, k, p) == expected
    assert (
        block_search(
            vectors, queries, k, p, radius=[nearest[-1][0] for nearest in expected]
        )
        == expected
    )


@pytest.mark.parametrize("p", [1, 2])
@pytest.mark.parametrize("outlier", [1.0, 1e9])
def test_large_block_search_matches_brute_force(p, outlier):
    rng = np.random.default_rng(p)
    vectors = generate_clustered_vectors(rng, 32_900).round(1)
    queries = generate_clustered_vectors(rng, 40).round(1)
    vectors[5] *= outlier
    expected = [
        brute_force(query, vectors, range(len(vectors)), 30, p) for query in queries
    ]
    assert block_search(vectors, queries, 30, p) == expected


@pytest.mark.parametrize("p", [1, 2])
def test_search_radius_prunes_most_cells(p):
    rng = np.random.default_rng(0)
    vectors = generate_clustered_vectors(rng, 6400)
    queries = generate_clustered_vectors(rng, 100)
    cells = Cells.fit(vectors, len(vectors))
    radius = np.array(
        [brute_force(query, vectors, range(6400), 5, p)[-1][0] for query in queries]
    )
    n_extra_probes = cells.within_reach(queries, radius, p).sum() - len(queries)
    assert n_extra_probes < 0.1 * len(queries) * len(cells)


@pytest.mark.parametrize("way", SEARCH_STRATEGIES)
def test_search_strategy_matches_brute_force(spark, search_limits, way):
    """Cover duplicates (a third of the rows), ties, repeated draws, a tiny group, and outlier or unmatched queries."""
    search_limits(**SEARCH_STRATEGIES[way])
    rng, k = np.random.default_rng(4), 7
    vectors = generate_clustered_vectors(rng, 1200).round(1)
    query_vectors = generate_clustered_vectors(rng, 240).round(1)
    vectors[::3] = query_vectors[::3] = vectors[1]
    query_vectors[1] *= 1e6
    labs = rng.choice([1, 2, 3, None], 1200, p=[0.7, 0.25, 0.002, 0.048])
    train_rows = [
        (-i * 2**33, i % 2, vector.tolist(), labs[i], 1 + i % 4 // 3)
        for i, vector in enumerate(vectors)
    ]
    query_rows = [
        (i, vector.tolist(), [1, 1, 2, 3, 4, None, 1][i % 7])
        for i, vector in enumerate(query_vectors)
    ]

    search = NeighbourSearch(
        spark.createDataFrame(train_rows, TRAIN_SCHEMA), k, by=["lab"]
    )
    results = search.nearest(
        spark.createDataFrame(query_rows, QUERY_SCHEMA), [1, 2]
    ).collect()

    expected = []
    for query_id, vector, lab in query_rows:
        rows = [
            row for row in train_rows if lab and row[3] == lab for _ in range(row[4])
        ]
        for p in (1, 2) if rows else ():
            expected.append(
                (
                    query_id,
                    p,
                    brute_force(
                        vector, [row[2] for row in rows], [row[0] for row in rows], k, p
                    ),
                )
            )
    actual = [
        (
            row.query,
            row.p,
            [(neighbour.distance, neighbour.id) for neighbour in row.neighbours],
        )
        for row in results
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("way", ["broadcast cells", "shuffled cells", "nested regions"])
def test_approximate_search_meets_target_recall(spark, search_limits, way):
    search_limits(**SEARCH_STRATEGIES[way])
    rng, k = np.random.default_rng(6), 10
    vectors = rng.normal(size=(4000, 8))
    query_vectors = rng.normal(0.3, 1, (400, 8))
    train_df = spark.createDataFrame(
        [(i, 0, v.tolist(), 1, 1) for i, v in enumerate(vectors)], TRAIN_SCHEMA
    )
    queries_df = spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(query_vectors)], QUERY_SCHEMA
    )
    actual = set(
        collect_sorted_rows(
            knn_join(queries_df, train_df, k, 2, recall=0.9),
            "query",
            "distance",
            "neighbour_id",
        )
    )
    ground_truth = {
        (i, *neighbour)
        for i, query in enumerate(query_vectors)
        for neighbour in brute_force(query, vectors, range(4000), k, 2)
    }
    assert len(actual) == len(ground_truth)
    assert 0.9 <= len(actual & ground_truth) / len(ground_truth) < 1


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (neighbours.knn_join_by_lab, neighbours_sql.KNN_JOIN_BY_LAB),
        (tuning.bootstrap_grid_search, tuning_sql.BOOTSTRAP_GRID_SEARCH),
    ],
    ids=["join by lab", "bootstrap search"],
)
def test_shuffled_search_matches_reference_sql(
    spark, odd_dir, search_limits, configure, query, statement
):
    search_limits(block_bytes=30_000, broadcast_bytes=0, cell_rows=20, task_rows=50)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_same_table(query(spark, odd_dir).toArrow(), run_sql(statement, odd_dir))


def test_queries_are_deduplicated_and_shuffled_at_most_once_per_block(
    spark, search_limits, monkeypatch
):
    search_limits(block_bytes=100_000, cell_rows=64)
    rng = np.random.default_rng(7)
    probe_counts = Counter()
    cell_keys = set()

    def meet_spy(probes_df, cells_df, on, *args, original_meet=shuffled.meet):
        probe_counts.update(collect_sorted_rows(probes_df, "_query", *on))
        cell_keys.update(collect_sorted_rows(cells_df, "cell", *on))
        return original_meet(probes_df, cells_df, on, *args)

    monkeypatch.setattr(shuffled, "meet", meet_spy)
    vectors = rng.normal(size=(3000, 8))
    query_vectors = rng.normal(size=(50, 8)).repeat(4, axis=0)
    train_df = spark.createDataFrame(
        [(i, 0, v.tolist(), 1, 1) for i, v in enumerate(vectors)], TRAIN_SCHEMA
    )
    queries_df = spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(query_vectors)], QUERY_SCHEMA
    )
    assert knn_join(queries_df, train_df, 10, 1).count() == 2000
    n_blocks = len({cell_key[1:] for cell_key in cell_keys})
    assert 1 < n_blocks < len(cell_keys) / 4
    assert (
        set(probe_counts.values()) == {1}
        and len({probe[0] for probe in probe_counts}) == 50
    )
    assert 50 < probe_counts.total() <= 50 * n_blocks


def test_knn_self_join_excludes_self_matches_but_includes_duplicates(spark):
    df = spark.createDataFrame(
        [(key, 0, [0.0], 1, 1) for key in range(5)], TRAIN_SCHEMA
    )
    pairs = collect_sorted_rows(knn_self_join(df, 2, 1), "id", "rank", "neighbour_id")
    assert [pair[2] for pair in pairs] == [1, 2, 0, 2, 0, 1, 0, 1, 0, 1]


@pytest.mark.parametrize("features", [[1.0], [1.0, None], None])
def test_rejects_incomplete_training_vectors(spark, features):
    with pytest.raises(ValueError, match="equal lengths and no missing values"):
        NeighbourSearch(
            spark.createDataFrame(
                [(1, 0, [0.0, 0.0], 1, 1), (2, 0, features, 1, 1)], TRAIN_SCHEMA
            ),
            1,
        )
