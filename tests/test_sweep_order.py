import numpy as np
import pytest

from nearlab.operators.neighbours import sweeps


@pytest.mark.parametrize("scale", [0.0, 1e-42, 1e-31, 1.0])
def test_rows_within_cutoff_sort_first_despite_quantisation_ties(scale):
    projections = (np.random.default_rng(3).normal(size=3000) * scale).astype(
        np.float32
    )
    cutoffs = np.append(projections[:200], np.float32(1e18))
    row_order, query_order, n_needed = sweeps._sort_by_projection(projections, cutoffs)
    assert sorted(row_order) == list(range(3000)) and sorted(query_order) == list(
        range(201)
    )
    assert (np.diff(n_needed) >= 0).all()
    assert all(
        (projections[row_order[n:]] > cutoff).all()
        for cutoff, n in zip(cutoffs[query_order], n_needed)
    )


def test_quantisation_includes_few_rows_beyond_cutoff():
    projections, cutoffs = (
        np.random.default_rng(4).normal(size=(2, 8000)).astype(np.float32)
    )
    _, query_order, n_needed = sweeps._sort_by_projection(projections, cutoffs)
    assert (
        n_needed
        - np.searchsorted(np.sort(projections), cutoffs[query_order], side="right")
    ).mean() < 1
