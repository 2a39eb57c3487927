"""Convert raw input columns to labelled feature vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.functions.cells import label_code, to_numeric
from nearlab.functions.vectors import (
    all_finite,
    nan_to_null,
    columns_to_array,
    quoted,
    unpack,
)
from nearlab.protocol import LABELS


def select_features(df: DataFrame, *exclude_cols: str) -> list[str]:
    """Return the feature column names: all columns except `exclude_cols`, such as the key and label."""
    return [name for name in df.columns if name not in exclude_cols]


def coerce_numeric(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Parse the feature columns as doubles, replacing non-numeric values with null."""
    numeric_cols = dict(zip(feature_cols, unpack("_numbers", feature_cols)))
    parsed_df = df.withColumn(
        "_numbers", F.transform(columns_to_array(feature_cols, "string"), to_numeric)
    )
    return parsed_df.select(
        *(numeric_cols.get(name, quoted(name)) for name in df.columns)
    )


def encode_label(
    df: DataFrame, label_col: str, labels: Mapping[str, int] = LABELS
) -> DataFrame:
    """Add a `label` column with the class index of `label_col`, or null for values not in `labels`."""
    return df.withColumn("label", label_code(F.col(label_col), labels))


def is_usable(
    label_col: str, feature_cols: Sequence[str], labels: Mapping[str, int] = LABELS
) -> Column:
    """Return a predicate for valid training rows: the label is known and all features are finite."""
    return (
        F.col(label_col).isin(*labels)
        & F.col(label_col).isNotNull()
        & all_finite(columns_to_array(feature_cols), len(feature_cols))
    )


def assemble_features(
    df: DataFrame,
    key_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    labels: Mapping[str, int] = LABELS,
) -> DataFrame:
    """Return every row as `id`, `label`, a `features` array with NaN replaced by null, and a `usable` flag."""
    return encode_label(
        df.withColumn("usable", is_usable(label_col, feature_cols, labels)),
        label_col,
        labels,
    ).select(
        F.col(key_col).alias("id"),
        "label",
        nan_to_null(columns_to_array(feature_cols)).alias("features"),
        "usable",
    )


def labelled_vectors(
    df: DataFrame,
    key_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    labels: Mapping[str, int] = LABELS,
) -> DataFrame:
    """Return the usable rows as `id`, `label` and `features`, the input schema for sampling and neighbour operators."""
    usable_df = encode_label(
        df.filter(is_usable(label_col, feature_cols, labels)), label_col, labels
    )
    return usable_df.select(
        F.col(key_col).alias("id"),
        "label",
        columns_to_array(feature_cols).alias("features"),
        *passthrough_cols,
    )


def get_invalid_record_reason(
    key_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    labels: Mapping[str, int] = LABELS,
) -> Column:
    """Return the reason a typed record is rejected from the training data, or null if it is valid."""
    return (
        F.when(F.col(key_col).isNull(), "missing_id")
        .when(label_code(F.col(label_col), labels).isNull(), "unknown_diagnosis")
        .when(
            ~all_finite(columns_to_array(feature_cols), len(feature_cols)),
            "feature_not_finite",
        )
    )


def get_invalid_vector_reason(vector: Column, n_features: int) -> Column:
    """Return the reason a feature vector cannot be classified, or null if it is valid."""
    return (
        F.when(vector.isNull(), "no_features")
        .when(F.size(vector) != n_features, "wrong_length")
        .when(~all_finite(vector, n_features), "feature_not_finite")
    )


def stage_counts(stages: Mapping[str, DataFrame], is_positive: Column) -> DataFrame:
    """Return one row per stage with its row count (`n_rows`) and the count matching `is_positive` (`n_positive`)."""
    count_dfs = [
        df.select(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.count_if(is_positive).alias("n_positive"),
        )
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)
