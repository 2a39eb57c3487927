import numpy as np
import pytest

from nearlab.operators.neighbours.index import _cluster_queries


@pytest.mark.parametrize(("n_queries", "n_teams"), [(2000, 1), (4096, 4), (20_480, 10)])
def test_clusters_scale_with_query_count_and_contain_each_query_once(
    n_queries, n_teams
):
    clusters = _cluster_queries(np.random.default_rng(2).normal(size=(n_queries, 3)))
    assert len(clusters) == n_teams
    assert sorted(np.concatenate(clusters)) == list(range(n_queries))
