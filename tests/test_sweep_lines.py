import numpy as np
import pytest

from nearlab.operators.neighbours import sweeps
from tests.test_sweeps import assert_sweep_is_exact


def test_manhattan_sweep_prunes_most_pairs_with_correlated_features(monkeypatch):
    rng, pair_counts = np.random.default_rng(2), []
    vectors, queries = (
        rng.normal(size=(n, 1)) + rng.normal(0, 0.1, (n, 12)) for n in (2000, 300)
    )
    queries += [1.0] * 6 + [0.0] * 6

    def spy_not_positive(terms, weights, n_needed, original=sweeps._not_positive):
        pair_counts.append(n_needed.sum())
        return original(terms, weights, n_needed)

    monkeypatch.setattr(sweeps, "_not_positive", spy_not_positive)
    distances = np.abs(queries[:, None] - vectors).sum(axis=2)
    radius = np.quantile(distances, 0.001)
    candidate_mask = np.zeros(distances.shape, bool)
    for pairs in sweeps.ManhattanBoundFilter(vectors).candidates(
        queries, np.full(len(queries), radius)
    ):
        candidate_mask[pairs] = True
    assert candidate_mask[distances <= radius].all()
    assert sum(pair_counts) < 0.25 * distances.size


@pytest.mark.parametrize("offset", [0.0, 1e-30, 1.0, 1e30])
def test_manhattan_sweep_is_exact_with_zero_variance(offset):
    assert_sweep_is_exact(np.zeros((20, 3)), np.full((5, 3), offset), 4, 1)
