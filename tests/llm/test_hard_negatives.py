import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearlab.llm.hard_negatives import MiningConfig, mine_hard_negatives
from nearlab.llm.residues import PRIMES, exact_inner_products
from tests.compare import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def collect_hard_negatives(
    spark, rows, config=MiningConfig(), label_type="int"
) -> list[tuple]:
    vectors_df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<double>, label {label_type}"
    )
    return collect_sorted_rows(
        mine_hard_negatives(
            with_conflicting_columns(vectors_df), F.col("vec_id") % 2 == 0, config
        )
    )


def brute_force(rows, config=MiningConfig()) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in quantized if row[0] % 2 == 0
    ):
        candidates = [
            row
            for row in quantized
            if row[0] != anchor_id and len(row[1]) == len(anchor)
        ]
        scored = [
            (sum(map(int.__mul__, anchor, vector)), vec_id, label)
            for vec_id, vector, label in candidates
        ]
        ranked = sorted(
            (row for row in scored if abs(row[0]) < 2**63),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][: config.positives]:
            in_range = [
                row
                for row in ranked
                if config.low_pct * positive_score
                <= 100 * row[0]
                <= config.high_pct * positive_score
            ]
            negatives = [row for row in in_range if row[2] != anchor_label][
                : config.negatives
            ]
            triplets += [
                (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


@pytest.mark.parametrize("width", [0, 1, 64, 700])
@pytest.mark.parametrize("largest", [1, 300, 2**25, 2**31, 2**100])
def test_inner_products_are_exact_across_dimensions_magnitudes_and_signs(
    width, largest
):
    a, b = (
        np.floor(np.random.default_rng(n).uniform(-largest, largest, (n, width)))
        for n in (5, 7)
    )
    b[:2] = a[0], -a[0]
    expected = [
        [sum(int(x) * int(y) for x, y in zip(a_row, b_row)) for b_row in b]
        for a_row in a
    ]
    assert exact_inner_products(a, b).tolist() == expected


def test_largest_residues_do_not_overflow_single_precision():
    row = np.full((1, 1001), PRIMES[0] // 2, float)
    row[0, ::97] -= 1
    assert exact_inner_products(row, np.vstack([row, -row])).tolist() == [
        [int((row**2).sum()), -int((row**2).sum())]
    ]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(block_numbers=1500),
        MiningConfig(scale=3, positives=2, negatives=7, low_pct=33, high_pct=95),
    ],
)
def test_triplets_match_brute_force_with_skewed_vectors_and_labels(spark, mining):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((700, 8))
    vectors[::3] = vectors[0]
    labels = np.minimum(rng.integers(8, size=700), 5).tolist()
    rows = list(zip((rng.permutation(700) - 100).tolist(), vectors.tolist(), labels))
    expected = brute_force(rows, mining)
    assert (
        len(expected) > 2000 and collect_hard_negatives(spark, rows, mining) == expected
    )


def test_score_range_is_inclusive_and_ties_break_by_smallest_id(spark):
    scores = {3: 101, 5: 100, 7: 80, 9: 79, 11: 100}
    rows = [
        (0, [1.0], "cat"),
        (1, [100.0], "cat"),
        *((vec_id, [float(x)], "dog") for vec_id, x in scores.items()),
    ]
    expected = [(0, 1, 1, 5, 100, 100), (0, 1, 2, 11, 100, 100), (0, 1, 3, 7, 100, 80)]
    assert (
        collect_hard_negatives(spark, rows, MiningConfig(scale=1), "string") == expected
    )


def test_ignores_invalid_and_duplicate_rows_and_scores_edge_cases_exactly(spark):
    valid_rows = [
        *[
            (0, [1.0, 0.0], 1),
            (1, [0.0, 1.0], 1),
            (3, [-1.0, 0.0], 1),
            (4, [0.0, 0.0], 2),
            (5, [-0.9, -0.001], 2),
        ],
        *[(10, [], 1), (11, [], 1), (13, [], 2), (14, [1.0, 1.0, 1.0], 3)],
        *[
            (20, [1.1e7], 1),
            (21, [1.1e7], 1),
            (22, [1.1e7 - 1 / 256], 2),
            (23, [3e38], 1),
            (24, [0.01], 2),
        ],
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
        [1e300, 0.0],
    ]
    invalid_rows = [
        (None, [1.0, 0.0], 1),
        (31, [1.0, 0.0], None),
        *((40 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
    ]
    duplicate_rows = [*valid_rows, (0, [9.0, 9.0], 0), (1, None, 5)]
    expected = brute_force(valid_rows)
    assert {row[0] for row in expected} >= {0, 4, 10, 20} and collect_hard_negatives(
        spark, [*valid_rows, *invalid_rows, *duplicate_rows]
    ) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1), (3, [1.0], 1), (5, [1.0], 2)], [(0, [1.0], 1)]]
)
def test_returns_no_rows_without_input_anchors_or_candidates(spark, rows):
    assert collect_hard_negatives(spark, rows) == []
