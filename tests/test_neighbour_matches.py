import numpy as np
import pytest

from nearlab.operators.neighbours.blocks import Matches
from tests.test_sweeps import to_neighbour_lists


def random_pairs(n: int, seed: int) -> Matches:
    rng = np.random.default_rng(seed)
    return Matches(
        rng.integers(0, 9, n),
        rng.random(n).round(1),
        rng.permutation(n),
        np.zeros(n, np.int32),
    )


def test_merge_with_empty_matches_is_a_noop():
    matches = Matches.best([random_pairs(60, 0)], 3)
    assert (
        matches.merged(Matches(), 3) is matches
        and Matches().merged(matches, 3) is matches
    )


@pytest.mark.parametrize("k", [1, 4, 200])
@pytest.mark.parametrize("sizes", [(0, 0), (0, 3), (2, 0), (5, 60)])
def test_merge_keeps_k_nearest_across_both_inputs(k, sizes):
    parts = [random_pairs(n, seed) for seed, n in enumerate(sizes)]
    left, right = (Matches.best([part], k) for part in parts)
    pairs = sorted(
        pair for part in parts for pair in zip(part.query, part.distance, part.id)
    )
    expected = [
        [pair[1:] for pair in pairs if pair[0] == query][:k] for query in range(9)
    ]
    assert to_neighbour_lists(left.merged(right, k), 9) == expected
