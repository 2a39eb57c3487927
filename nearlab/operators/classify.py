"""The k-nearest-neighbour classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.functions.votes import ballots, majority_label
from nearlab.operators.neighbours import NeighbourSearch
from nearlab.operators.scaling import MinMaxScaler
from nearlab.protocol import Config


class Classifier:
    """A fitted k-NN classifier: training rows (`id`, `label`, `features`), their scaling bounds and a configuration.

    Queries are scaled with the training bounds, so a prediction never depends on other queries. If `by` is set, an
    independent classifier is fitted for each group.
    """

    def __init__(
        self,
        train_df: DataFrame,
        config: Config = Config(),
        by: Sequence[str] = (),
        recall: float = 1.0,
        scaler: MinMaxScaler | None = None,
    ) -> None:
        self.config = config
        self._search = NeighbourSearch(
            train_df, config.k, by, recall, scaler or MinMaxScaler.fit(train_df, by)
        )

    def predict(self, query_df: DataFrame) -> DataFrame:
        """Classify each query, adding the neighbours' votes (`ballots`) and `prediction`, and dropping `features`."""
        return _with_prediction(
            self._search.nearest(query_df, [self.config.p]), self.config.weight
        )


def knn_predict(
    query_df: DataFrame,
    train_df: DataFrame,
    config: Config = Config(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Classify queries as `Classifier.predict` does, using features that are already scaled."""
    return _with_prediction(
        NeighbourSearch(train_df, config.k, by).nearest(query_df, [config.p]),
        config.weight,
    )


def _with_prediction(neighbours_df: DataFrame, weight: str) -> DataFrame:
    return (
        neighbours_df.withColumn("ballots", ballots(F.col("neighbours"), weight))
        .withColumn("prediction", majority_label(F.col("ballots")))
        .drop("p", "neighbours")
    )
