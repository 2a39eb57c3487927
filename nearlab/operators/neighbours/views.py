"""Per-fold views of a single index of unscaled rows, shared by all cross-validation folds."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from nearlab.operators.neighbours.blocks import Block
from nearlab.operators.neighbours.cells import Cells


class ScalerBounds(NamedTuple):
    """The bounds of a `MinMaxScaler`, for scaling inside a task with identical rounding."""

    origins: np.ndarray
    units: np.ndarray

    @staticmethod
    def around(bounds: Iterable[ScalerBounds]) -> ScalerBounds:
        """Return combined bounds under which scaled distances never exceed those under any of the input `bounds`."""
        origins, units = zip(*bounds)
        return ScalerBounds(np.min(origins, axis=0), np.max(units, axis=0))

    def scale(self, vectors: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            return (vectors - self.origins) / self.units


class FoldView(NamedTuple):
    """A view of the index that excludes the rows of `fold` and scales the rest with that fold's `own` bounds.

    Cell centres are scaled with the `shared` bounds.
    """

    fold: int
    own: ScalerBounds
    shared: ScalerBounds

    def rows(self, block: Block, folds: np.ndarray) -> Block:
        mask = folds != self.fold
        return Block(
            self.own.scale(block.vectors[mask]),
            block.ids[mask],
            block.labels[mask],
            block.draws[mask],
        )

    def cells(self, cells: Cells) -> Cells:
        with np.errstate(all="ignore"):
            return cells.converted(
                self.own.units / self.shared.units, self.shared.scale(self.own.origins)
            )
