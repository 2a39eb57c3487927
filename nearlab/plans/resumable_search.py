"""Resumable cross-validated grid search that saves each fold's scores as soon as the fold completes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.operators.sampling import kfold_expand
from nearlab.operators.tuning import assign_folds, split_scores
from nearlab.plans.stages import run_concurrently
from nearlab.protocol import Protocol
from nearlab.sources.digests import table_digest
from nearlab.sources.store import Store


def resumable_cv_scores(
    df: DataFrame,
    store: Store,
    protocol: Protocol = Protocol(),
    max_folds: int | None = None,
) -> DataFrame:
    """Compute `cv_scores` for the folds missing from `store`, and return all scores saved so far.

    A fold is the unit of work because all configurations share its neighbour search. `max_folds` limits the folds
    per run, so a search can span several batch windows. A store created with different data or settings is rejected.
    """

    def score_fold(fold: int) -> None:
        splits_df = kfold_expand(
            store.stage("folds", lambda: assign_folds(df, protocol)), protocol.folds
        )
        store.save(
            _part(fold),
            split_scores(splits_df.filter(F.col("fold") == fold), "fold", protocol),
        )

    store.reserve(settings=protocol, patients=table_digest(df))
    pending_folds = [
        fold for fold in range(1, protocol.folds + 1) if not store.has(_part(fold))
    ]
    run_concurrently(
        store.spark, *(partial(score_fold, fold) for fold in pending_folds[:max_folds])
    )
    return store.load_parts("scores")


def _part(fold: int) -> str:
    return f"scores/fold-{fold}"
