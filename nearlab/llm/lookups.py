"""Join narrow numeric lookup tables to large or wide DataFrames, such as document text, with minimal shuffling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.operators.joins import never_broadcast, salted_join
from nearlab.sources.scratch import checkpoint

BROADCAST_NUMBERS = 2_000_000


def materialize_lookup(
    lookup: DataFrame, values_per_row: Column | int = 1
) -> DataFrame:
    """Checkpoint `lookup` for reuse as the right side of multiple joins.

    A table within the broadcast threshold is broadcast, which avoids shuffling the wide side. A larger one gets a
    shuffle hash join hint, which avoids sorting. The join result is the same either way.
    """
    checkpointed = checkpoint(lookup)
    n_values = checkpointed.agg(F.sum(F.lit(values_per_row))).first()[0] or 0
    return (
        F.broadcast(checkpointed)
        if n_values <= BROADCAST_NUMBERS
        else checkpointed.hint("shuffle_hash")
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread: str, how: str
) -> DataFrame:
    """Join `rows` to a numeric lookup on possibly skewed keys, by broadcast if it is small and by salting otherwise."""
    checkpointed = checkpoint(lookup)
    if checkpointed.count() * len(checkpointed.columns) <= BROADCAST_NUMBERS:
        return rows.join(F.broadcast(checkpointed), list(on), how)
    return salted_join(rows, checkpointed, on, spread, how)


def skew_join_by_frequency(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], frequency_col: str
) -> DataFrame:
    """Inner join `rows` to a numeric lookup whose `frequency_col` holds the number of rows with each join key.

    The most frequent keys are broadcast, up to the broadcast threshold. If any keys remain, `rows` is scanned again
    for a shuffle join against those keys, none of which is hot.
    """
    checkpointed = checkpoint(lookup)
    log_frequency = F.floor(F.log2(frequency_col))
    histogram = sorted(
        checkpointed.groupBy(log_frequency).count().collect(), reverse=True
    )
    cumulative_sizes = accumulate(
        n_keys * len(checkpointed.columns) for _, n_keys in histogram
    )
    overflow = [
        bucket
        for (bucket, _), size in zip(histogram, cumulative_sizes)
        if size > BROADCAST_NUMBERS
    ]
    if not overflow:
        return rows.join(F.broadcast(checkpointed), list(on))
    frequent = checkpointed.filter(log_frequency > overflow[0])
    rare = checkpointed.filter(log_frequency <= overflow[0])
    return rows.join(F.broadcast(frequent), list(on)).union(
        rows.join(never_broadcast(rare), list(on))
    )
