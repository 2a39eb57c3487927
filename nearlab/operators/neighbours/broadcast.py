"""Neighbour search for an index that is known to be small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from nearlab.operators.neighbours.batches import answer, iter_groups
from nearlab.operators.neighbours.blocks import Matches
from nearlab.operators.neighbours.index import Index, LoadedBlock


class BroadcastSearch:
    """Broadcasts each group's single block to avoid shuffling the queries by region."""

    def __init__(self, index: Index) -> None:
        self.k = index.k
        self._blocks = index.cells.sparkSession.sparkContext.broadcast(
            dict(iter_groups(index.cells.toArrow()))
        )

    def search(self, queries: DataFrame, ps: Sequence[int]) -> DataFrame:
        k, blocks = self.k, self._blocks

        def search_group(
            group: str, vectors: np.ndarray, ps: Sequence[int]
        ) -> list[Matches]:
            block = LoadedBlock(blocks.value[group])
            unbounded_radius = np.full(len(vectors), np.inf)
            return [block.nearest(vectors, k, p, unbounded_radius) for p in ps]

        return answer(queries, ps, lambda group: group in blocks.value, search_group)
