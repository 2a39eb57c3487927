"""Nearest-neighbour joins. `search` is the entry point; `broadcast`, `stored` and `shuffled` use its `index`."""

from nearlab.operators.neighbours.limits import SearchLimits
from nearlab.operators.neighbours.search import NeighbourSearch, knn_join, knn_self_join

__all__ = ["NeighbourSearch", "SearchLimits", "knn_join", "knn_self_join"]
