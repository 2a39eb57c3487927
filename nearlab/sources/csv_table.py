"""Read a folder of CSV files with different headers into one DataFrame without dropping columns or lines."""

from __future__ import annotations

import logging
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from nearlab.functions.cells import (
    is_missing,
    is_number,
    missing_to_null,
    to_integer,
    to_numeric,
)
from nearlab.functions.csv_lines import split_cells
from nearlab.sources.csv_files import CsvFiles, read_lines
from nearlab.sources.scratch import checkpoint

_log = logging.getLogger(__name__)

MAX_COLUMNS = 2000

_METADATA_COLUMNS = ("upload_id", "line_no", "fault", "faulty_text")
_PARSERS = {
    LongType(): to_integer,
    DoubleType(): to_numeric,
    StringType(): missing_to_null,
}


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    record_lines: int = 1,
) -> DataFrame:
    """Return one row per CSV record, with `upload_id`, `line_no` and the union of all files' columns.

    Column types come from `schema`; other columns are inferred as long, double or string from all their values.
    Missing-value tokens become null. Unnamed columns become `unnamed_<position>`, and duplicate names (ignoring case)
    are suffixed with `_2`, `_3` and so on. Raises ValueError if the headers contain more than `MAX_COLUMNS` columns.

    Lines that fail to parse keep their raw text in `faulty_text` and the reason in `fault`. All cells of a malformed
    line are null; for "mistyped_cell", only the cells that do not match `schema` are null.

    If quoted cells contain line breaks, set `record_lines` to the maximum number of lines per record.
    """
    declared_types = {field.name: field.dataType for field in _as_struct(schema)}
    files = CsvFiles.read(spark, folder, record_lines)
    header_names = _deduplicate_names(F.col("header"))
    columns = list(
        dict.fromkeys(
            [
                *declared_types,
                *_count_files_per_column(
                    files.headers().select(header_names.alias("header"))
                ),
            ]
        )
    )
    cells = F.when(
        F.col("reason").isNull(),
        F.transform("positions", lambda position: F.get("cells", position)),
    )
    lines = files.lines(columns, header_names).withColumn("cells", cells)

    inferred_types = _infer_types(
        lines, [i for i, name in enumerate(columns) if name not in declared_types]
    )
    raw_values = [F.col("cells")[i] for i in range(len(columns))]
    values = [
        _parse_cell(
            raw_values[i], declared_types.get(name, inferred_types.get(i, StringType()))
        )
        for i, name in enumerate(columns)
    ]
    cast_failures = [
        value.isNull() & ~is_missing(raw)
        for value, raw in zip(values[: len(declared_types)], raw_values)
    ]
    error_reason = F.coalesce(
        "reason",
        F.when(
            F.array_contains(F.array(F.lit(False), *cast_failures), True),
            "mistyped_cell",
        ),
    )
    flagged_lines = lines.withColumn("fault", error_reason).withColumn(
        "faulty_text", F.when(F.isnotnull("fault"), F.col("text"))
    )
    data_columns = (
        value.alias(name)
        for value, name in zip(values, _resolve_name_collisions(columns))
    )
    return flagged_lines.select(
        "upload_id", "line_no", *data_columns, "fault", "faulty_text"
    )


def get_majority_columns(
    spark: SparkSession, folder: str, record_lines: int = 1
) -> list[str]:
    """Return the named columns present in more than half of the file headers, and log a warning listing the rest."""
    raw_headers = (
        CsvFiles.read(spark, folder, record_lines).headers()
        if record_lines > 1
        else _read_headers(spark, folder)
    )
    headers = checkpoint(raw_headers.dropna())
    n_files = headers.count()
    files_per_column = _count_files_per_column(headers)
    majority_columns = [
        name for name, n in files_per_column.items() if name and 2 * n > n_files
    ]
    if not majority_columns:
        raise ValueError(f"the files in {folder} have no usual header")
    if excluded_columns := [
        name for name in files_per_column if name not in majority_columns
    ]:
        _log.warning(
            "Leaving out the columns that are unnamed or that most files lack: %s",
            excluded_columns,
        )
    return majority_columns


def _read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each file's first non-empty line into a `header` array."""
    first_block_lines = read_lines(spark.read, folder).where(
        (F.col("block") == 0) & (F.col("text") != "")
    )
    per_file = first_block_lines.withColumn(
        "seq", F.monotonically_increasing_id()
    ).groupBy("path")
    return per_file.agg(split_cells(F.min_by("text", "seq")).alias("header"))


def _as_struct(schema: StructType | str | None) -> StructType:
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or StructType()
    )


def _deduplicate_names(header: Column) -> Column:
    def resolve_name(cell: Column, position: Column) -> Column:
        prior_occurrences = position - F.size(
            F.array_remove(F.slice(header, 1, position), cell)
        )
        suffixed_name = F.format_string("%s_%d", cell, prior_occurrences + 1)
        return (
            F.when(cell == "", F.format_string("unnamed_%d", position))
            .when(prior_occurrences > 0, suffixed_name)
            .otherwise(cell)
        )

    return F.transform(header, resolve_name)


def _count_files_per_column(headers: DataFrame) -> dict[str, int]:
    """Count the headers containing each column name, ordered by the column's most frequent position."""
    column_positions = headers.select(
        F.posexplode(F.array_distinct("header")).alias("position", "name")
    )
    modal_position = F.mode("position", deterministic=True).alias("position")
    column_stats = (
        column_positions.groupBy("name")
        .agg(modal_position, F.count("*").alias("n"))
        .take(MAX_COLUMNS + 1)
    )
    if len(column_stats) > MAX_COLUMNS:
        raise ValueError(
            f"the headers name more than {MAX_COLUMNS} columns; do some files lack a header?"
        )
    return {
        column.name: column.n
        for column in sorted(
            column_stats, key=lambda row: (row.position, -row.n, row.name)
        )
    }


def _resolve_name_collisions(columns: list[str]) -> list[str]:
    """Suffix names that collide with each other or with the metadata columns, ignoring case as Spark does."""
    used_names, names = set(_METADATA_COLUMNS), []
    for column in columns:
        candidates = chain([column], (f"{column}_{suffix}" for suffix in count(2)))
        names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(names[-1].lower())
    return names


def _infer_types(lines: DataFrame, column_indices: list[int]) -> dict[int, DataType]:
    """Infer the types of the given columns. As in pandas, integer columns with missing values become doubles."""
    if not column_indices:
        return {}
    cell = F.col("cell")
    type_checks = (
        lines.select(F.posexplode("cells").alias("number", "cell"))
        .where(F.col("number").isin(column_indices))
        .groupBy("number")
        .agg(
            F.every(to_integer(cell).isNotNull()),
            F.every(is_missing(cell) | is_number(cell)),
        )
    )
    return {
        index: (
            LongType()
            if all_integers
            else DoubleType() if all_numeric else StringType()
        )
        for index, all_integers, all_numeric in type_checks.collect()
    }


def _parse_cell(cell: Column, kind: DataType) -> Column:
    return (
        _PARSERS[kind](cell)
        if kind in _PARSERS
        else missing_to_null(cell).try_cast(kind)
    )
