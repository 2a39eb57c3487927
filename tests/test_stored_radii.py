import numpy as np

from nearlab.operators.neighbours import NeighbourSearch
from nearlab.operators.neighbours.index import LoadedBlock
from tests.test_neighbours import brute_force
from tests.test_stored_search import random_tables
from tests.test_sweeps import to_neighbour_lists


def test_search_radius_shrinks_across_regions(spark, search_limits, monkeypatch):
    search_limits(block_bytes=50_000, cell_rows=64, shuffled_bytes=0)
    train_df = random_tables(spark, 3000, 1)[0]
    query = np.zeros((1, 8))
    radii = []
    index_files = NeighbourSearch(train_df, 10)._strategy._files

    def nearest_spy(block, queries, k, p, radius, original_nearest=LoadedBlock.nearest):
        radii.extend(radius[np.isfinite(radius)])
        return original_nearest(block, queries, k, p, radius)

    monkeypatch.setattr(LoadedBlock, "nearest", nearest_spy)
    (matches,) = index_files.nearest("", query, [2])
    ids, vectors = zip(*train_df.select("id", "features").collect())
    assert to_neighbour_lists(matches, 1) == [
        brute_force(query[0], vectors, ids, 10, 2)
    ]
    assert radii == sorted(radii, reverse=True) and radii[-1] < radii[0]
