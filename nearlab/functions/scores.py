"""Percentages and classification metrics computed from the confusion matrix counts `tn`, `fp`, `fn` and `tp`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 4


def percent(count: Column, total: Column, decimals: int = 2) -> Column:
    """Return `100 * count / total`, rounded half up, or null if `total` is 0.

    Rounding uses integer arithmetic, because a double cannot distinguish an exact tie from a value close to one.
    """
    numerator = count.cast("decimal(20, 0)") * (2 * 100 * 10**decimals) + total
    return F.call_function("div", numerator, F.nullifzero(total * 2)) / 10**decimals


def format_percent(pct: Column) -> Column:
    """Format a percentage with exactly two decimal places, e.g. `37.50%`."""
    return F.concat(pct.cast("decimal(12, 2)").cast("string"), F.lit("%"))


def format_inline_percent(pct: Column) -> Column:
    """Format a percentage for inline text, dropping a zero in the second decimal place, e.g. `(12.5%)`."""
    return F.concat(
        F.lit("("), F.replace(format_percent(pct), F.lit("0%"), F.lit("%")), F.lit(")")
    )


def n_scored() -> Column:
    return F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no predictions."""
    return F.try_divide(F.col("tp") + F.col("tn"), n_scored())


def f1() -> Column:
    """Return the F1 score of the positive class, or 0 if it is undefined."""
    return F.coalesce(F.try_divide(*_f1_ratio()), F.lit(0.0))


def accuracy_pct() -> Column:
    return percent(F.col("tp") + F.col("tn"), n_scored(), SCORE_DECIMALS)


def f1_pct() -> Column:
    return F.coalesce(percent(*_f1_ratio(), SCORE_DECIMALS), F.lit(0.0))


def _f1_ratio() -> tuple[Column, Column]:
    numerator = F.col("tp") * 2
    return numerator, numerator + F.col("fp") + F.col("fn")
