"""Default parameters of a diagnosis study, and the configuration classes passed to jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

FEATURES = tuple(f"f{number:02d}" for number in range(1, 31))

# Study defaults: label encoding, seed, outlier and correlation thresholds, resampling sizes and the search space.
LABELS = {"M": 1, "B": 0}
SEED = 20220607
FENCE_QUANTILES = (0.15, 0.85)
FENCE_FACTOR = 1.5
CORRELATION_THRESHOLD = 0.8
TEST_SHARE = 0.2
FOLDS = 5
BOOTSTRAP_SHARE = 0.8
BOOTSTRAP_ITERATIONS = 5
MAX_NEIGHBOURS = 30
WEIGHTS = ("uniform", "distance")
METRICS = (1, 2)

# Target recall for approximate nearest-neighbour queries.
RECALL = 0.95

# "per_split" scales the training and evaluation rows using their own bounds. "train" applies the training
# bounds to both, so a prediction does not depend on the other rows in its batch.
Scaling = Literal["per_split", "train"]


@dataclass(frozen=True)
class Config:
    """Hyperparameters of a k-NN classifier: number of neighbours, vote weighting and Minkowski exponent."""

    k: int = 22
    weight: str = "uniform"
    p: int = 2

    def __post_init__(self) -> None:
        if self.k < 1 or self.weight not in WEIGHTS or self.p not in METRICS:
            raise ValueError(
                f"{self} needs k >= 1, a weight in {WEIGHTS} and p in {METRICS}"
            )


@dataclass(frozen=True)
class Grid:
    """Hyperparameter search grid: the Cartesian product of `ks`, `weights` and `ps`."""

    ks: tuple[int, ...] = tuple(range(1, MAX_NEIGHBOURS + 1))
    weights: tuple[str, ...] = WEIGHTS
    ps: tuple[int, ...] = METRICS

    def __post_init__(self) -> None:
        configs = self.configs()
        if not configs or len(set(configs)) < len(configs):
            raise ValueError(
                "a grid needs at least one value per parameter, and none twice"
            )

    def configs(self) -> list[Config]:
        return [
            Config(k, weight, p)
            for k in self.ks
            for weight in self.weights
            for p in self.ps
        ]


@dataclass(frozen=True)
class Protocol:
    """Configurable job settings. A `recall` below 1 uses a cheaper, approximate search with that target recall.

    `record_lines` is the maximum number of lines a CSV record may span when quoted fields contain line breaks.
    """

    features: tuple[str, ...] = FEATURES
    grid: Grid = Grid()
    scaling: Scaling = "per_split"
    seed: int = SEED
    folds: int = FOLDS
    iterations: int = BOOTSTRAP_ITERATIONS
    recall: float = 1.0
    record_lines: int = 1

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError("a study needs at least one feature")
