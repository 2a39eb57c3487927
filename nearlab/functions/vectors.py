"""Conversions between feature columns and array columns, and vector arithmetic on those arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def columns_to_array(columns: Sequence[str], element_type: str = "double") -> Column:
    """Combine the named columns into a single array column."""
    elements = ", ".join(f"CAST({quoted(name)} AS {element_type})" for name in columns)
    return F.expr(f"CAST(array({elements}) AS array<{element_type}>)")


def unpack(array_col: str, columns: Sequence[str]) -> list[Column]:
    """Split an array column into one column per element, using the given names."""
    return [
        F.expr(f"{quoted(array_col)}[{index}] AS {quoted(name)}")
        for index, name in enumerate(columns)
    ]


def name_at(index: Column | str, names: Sequence[str]) -> Column:
    """Look up the name at a zero-based array index."""
    return F.get(F.lit(list(names)).cast("array<string>"), index)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinity. Spark orders NaN above infinity, so one comparison covers both."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def all_finite(vector: Column, expected_size: int) -> Column:
    """Return true if the array has exactly `expected_size` elements, all finite. Never returns null."""
    # array_contains returns null instead of false when the array contains a null.
    finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    return ((F.size(vector) == expected_size) & finite).eqNullSafe(True)


def nan_to_null(vector: Column) -> Column:
    return F.transform(vector, lambda value: F.when(~F.isnan(value), value))


def value_hash(*columns: str) -> list[Column]:
    """Return two 64-bit hashes that together fingerprint `columns`, which must be non-null. 0.0 equals -0.0."""
    return [F.xxhash64(F.lit(salt), *columns) for salt in range(2)]


def rescale(vector: Column, offsets: Column, scales: Column) -> Column:
    """Compute `(x - offset) / scale` element-wise."""
    return F.zip_with(
        F.zip_with(vector, offsets, lambda x, offset: x - offset),
        scales,
        lambda x, scale: x / scale,
    )


def minkowski(left: Column, right: Column, p: float) -> Column:
    """Return the Minkowski distance between two arrays: Manhattan for `p=1`, Euclidean for `p=2`."""
    abs_diffs = F.zip_with(left, right, lambda a, b: F.abs(a - b))
    if p == 1:
        return F.aggregate(abs_diffs, F.lit(0.0), lambda acc, diff: acc + diff)
    if p == 2:
        return F.sqrt(
            F.aggregate(abs_diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
        )
    return F.aggregate(abs_diffs, F.lit(0.0), lambda acc, diff: acc + diff**p) ** (
        1 / p
    )
