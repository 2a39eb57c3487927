"""Column expressions for parsing raw string cells: missing values, numbers, ids and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearlab.protocol import LABELS

# The default NA values that pandas recognises in CSV files. Matching is exact: case-sensitive, with no trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's cast alone is too lenient: it also accepts "1d", "NaN", hexadecimal floats and tabs as padding.
_NUMBER_PATTERN = r"\A *+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:inf(?:inity)?+)) *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"


def is_missing(cell: Column) -> Column:
    """Return true if the cell is null or one of `MISSING_TOKENS`."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def missing_to_null(cell: Column) -> Column:
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def is_number(cell: Column) -> Column:
    """Return true for a decimal number or infinity, with optional sign and surrounding spaces. Never returns null."""
    return cell.rlike(_NUMBER_PATTERN).eqNullSafe(True)


def to_numeric(cell: Column) -> Column:
    """Parse the cell as the nearest double, or return null if it is not numeric. Never returns NaN or raises."""
    return F.when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))


def to_integer(cell: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer. Return null for any other input or on overflow."""
    return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))


def label_code(text: Column, labels: Mapping[str, int] = LABELS) -> Column:
    """Encode a label as its class code, or return null if there is no exact match."""
    return F.coalesce(*(F.when(text == name, code) for name, code in labels.items()))


def normalize_missing_cells(cells: Column) -> Column:
    """Replace missing values in a string array with the empty string, so that they compare equal."""
    return F.transform(cells, lambda cell: F.coalesce(missing_to_null(cell), F.lit("")))


def fingerprint(cells: Column) -> Column:
    """Return the SHA-256 digest of a string array, to avoid shuffling a wide record only to compare it."""
    return F.unhex(F.sha2(F.to_json(normalize_missing_cells(cells)), 256))
