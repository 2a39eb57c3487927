"""Compute scores from a raw tuning log with one row per study, phase, configuration, split and case.

The log may contain duplicate rows, null labels, or error codes in place of predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.operators.ranking import CONFIG_KEYS, score_log

SEARCH_KEYS = ["study_id", "phase"]
SEARCH_PHASES = ("kfold", "bootstrap")


def is_scored() -> Column:
    """Return true where both the label and the prediction are 0 or 1. The result is never null."""
    return (F.col("label").isin(0, 1) & F.col("prediction").isin(0, 1)).eqNullSafe(True)


def deduplicate_predictions(log_df: DataFrame) -> DataFrame:
    """Drop duplicate predictions. The shuffle key includes `case_id`, so large studies do not cause skew."""
    return log_df.select(
        *SEARCH_KEYS, *CONFIG_KEYS, "split_no", "case_id", "label", "prediction"
    ).distinct()


def search_scores(log_df: DataFrame) -> DataFrame:
    """Compute `score_log` for each study's cross-validation and bootstrap phases. Supports streaming input."""
    search_df = log_df.filter(F.col("phase").isin(*SEARCH_PHASES) & is_scored())
    return score_log(
        deduplicate_predictions(search_df), split="split_no", by=SEARCH_KEYS
    )


def holdout_rows(log_df: DataFrame) -> DataFrame:
    """Return the deduplicated holdout rows that have a valid label and prediction."""
    return deduplicate_predictions(
        log_df.filter((F.col("phase") == "holdout") & is_scored())
    )
