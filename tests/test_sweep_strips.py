import numpy as np
import pytest

from nearlab.operators.neighbours import sweeps


def count_bound_evaluations(n_needed: np.ndarray) -> np.ndarray:
    """Count bound evaluations per [query, row] pair. All bounds are negative, so every evaluation is reported."""
    terms = np.ones((n_needed[-1], 2), np.float32)
    weights = -np.ones((len(n_needed), 2), np.float32)
    tiles = (
        sweeps._to_tiles(matrix, np.arange(len(matrix))) for matrix in (terms, weights)
    )
    counts = np.zeros((len(weights), len(terms)), np.int8)
    for pairs in sweeps._not_positive(*tiles, n_needed):
        np.add.at(counts, pairs, 1)
    return counts


def test_large_radius_query_does_not_widen_scan_for_whole_batch():
    counts = count_bound_evaluations(np.array([10] * 63 + [8000]))
    assert counts[-1].all() and counts[:, :10].all()
    assert counts.mean() < 0.2


@pytest.mark.parametrize(
    ("n_rows", "n_queries"), [(3, 1), (257, 513), (3001, 9), (700, 1100)]
)
def test_bound_is_evaluated_exactly_once_per_required_pair(n_rows, n_queries):
    n_needed = np.sort(np.random.default_rng(1).integers(1, n_rows + 1, n_queries))
    counts = count_bound_evaluations(n_needed)
    assert (
        counts.max() == 1 and counts[np.arange(n_needed[-1]) < n_needed[:, None]].all()
    )
