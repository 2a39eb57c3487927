import math

import pytest
from pyspark.sql import functions as F

from nearlab.functions.cells import (
    MISSING_TOKENS,
    fingerprint,
    is_missing,
    label_code,
    to_integer,
    to_numeric,
)
from nearlab.functions.scores import percent, format_inline_percent, format_percent
from nearlab.functions.vectors import all_finite, minkowski


def apply(spark, column_func, cells) -> dict:
    df = spark.createDataFrame([(cell,) for cell in cells], "x string")
    return dict(df.select("x", column_func(F.col("x"))).collect())


def test_to_numeric_parses_supported_formats(spark):
    cases = {
        "1.5": 1.5,
        " 1.5  ": 1.5,
        "+007": 7.0,
        ".5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "5.e-1": 0.5,
        "1e-999": 0.0,
        "1e999": math.inf,
        "INF": math.inf,
        " +Infinity ": math.inf,
        "-iNf": -math.inf,
        "0." + "3" * 5000: 1 / 3,
    }
    assert apply(spark, to_numeric, cases) == cases


def test_to_numeric_returns_null_for_invalid_input(spark):
    # Synthetic, deliberately malformed values.
    cells = [
        None,
        "",
        " ",
        ".",
        "-",
        "NaN",
        "1d",
        "1f",
        "1e",
        "1_000",
        "0x1F",
        "0x1p3",
        "1,5",
        "1 2",
    ]
    cells += [
        "\t1",
        "1\n",
        "\N{FULLWIDTH DIGIT ONE}",
        "\N{LATIN SMALL LETTER DOTLESS I}nf",
    ]
    assert set(apply(spark, to_numeric, cells).values()) == {None}


def test_to_integer_accepts_only_64_bit_integers(spark):
    cases = {
        " +7 ": 7,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([str(2**63), "7.0", "1e3", "\t7"]),
    }
    assert apply(spark, to_integer, cases) == cases


def test_missing_tokens_match_exactly(spark):
    cases = {
        **dict.fromkeys([None, *MISSING_TOKENS], True),
        **dict.fromkeys([" ", " NA", "NAN", "Null", "0"], False),
    }
    assert apply(spark, is_missing, cases) == cases


def test_only_exact_labels_are_encoded(spark):
    cases = {
        "M": 1,
        "B": 0,
        "m": None,
        " M": None,
        "\N{CYRILLIC CAPITAL LETTER EM}": None,
        None: None,
    }
    assert apply(spark, label_code, cases) == cases


def test_fingerprint_normalises_missing_values_and_distinguishes_other_records(spark):
    records = [["NA", "1"], [None, "1"], ["", "1"], ["1", ""]]
    records += [["a,b", "c"], ["a", "b,c"], ['a","b', "c"], ["a", 'b","c']]
    fingerprints = (
        spark.createDataFrame([(r,) for r in records], "x array<string>")
        .select(fingerprint(F.col("x")))
        .collect()
    )
    assert fingerprints[0] == fingerprints[1] == fingerprints[2]
    assert len({bytes(row[0]) for row in fingerprints}) == len(records) - 2


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (1, 8, (12.5, "12.50%", "(12.5%)")),
        (201, 20_000, (1.01, "1.01%", "(1.01%)")),
        (1, 10**6, (0.0, "0.00%", "(0.0%)")),
        (10**15, 10**15, (100.0, "100.00%", "(100.0%)")),
        (0, 0, (None, None, None)),
    ],
)
def test_percentages_round_half_up(spark, part, whole, expected):
    pct = percent(F.lit(part).cast("bigint"), F.lit(whole).cast("bigint"))
    assert (
        tuple(
            spark.range(1)
            .select(pct, format_percent(pct), format_inline_percent(pct))
            .first()
        )
        == expected
    )


def test_all_finite_requires_expected_length_and_finite_values(spark):
    vectors = [
        [1.0, -1e308],
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<double>")
    actual = df.select(all_finite(F.col("v"), 2)).collect()
    assert [row[0] for row in actual] == [True] + [False] * 7


def test_minkowski_distances(spark):
    distances = (
        spark.range(1)
        .select(
            *(minkowski(F.lit([0.0, 5.0]), F.lit([3.0, 1.0]), p) for p in (1, 2, 3))
        )
        .first()
    )
    assert tuple(distances) == pytest.approx((7, 5, 91 ** (1 / 3)))
