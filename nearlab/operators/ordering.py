"""Row numbering and running totals over an explicit sort order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearlab.operators.joins import join_group_summary
from nearlab.sources.scratch import checkpoint, materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33

RowFilter = Callable[[DataFrame], DataFrame]


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows in ascending order of `order_by`, with a zero-based `position` column.

    Only the leading sort column is scanned in full. Filtering on its n-th value then skips nearly all other data.
    """
    leading_col = F.col(order_by[0])
    cutoff = (
        df.select(leading_col)
        .orderBy(leading_col)
        .limit(n)
        .agg(F.max(leading_col))
        .first()[0]
    )
    head_df = (
        df.filter(leading_col.isNull() | (leading_col <= cutoff))
        .orderBy(*order_by)
        .limit(n)
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(F.struct(*order_by), F.struct("*").alias("row")))
    )
    return (
        head_df.agg(sorted_rows["row"].alias("rows"))
        .select(F.posexplode("rows").alias("position", "row"))
        .select("position", "row.*")
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], row_filter: RowFilter | None = None
) -> DataFrame:
    """Sort `df` into balanced range partitions, adding each row's partition ID `_slice` and its `_offset` within it.

    `order_by` must define a total order, which also lets Spark split a hot key across partitions. Range boundaries are
    sampled, so the result is checkpointed to keep them stable for downstream readers and task retries. `row_filter` may
    drop rows from the sorted partitions before the checkpoint; it must preserve any columns it does not recognise.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_serial", F.monotonically_increasing_id()
    )
    row_id = F.col("_serial")
    return (
        checkpoint(row_filter(sorted_df) if row_filter else sorted_df)
        .withColumns(
            {
                "_slice": F.shiftright(row_id, _ROW_BITS),
                "_offset": row_id.bitwiseAND(2**_ROW_BITS - 1),
            }
        )
        .drop("_serial")
    )


def running_totals(
    sorted_df: DataFrame, by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive per-group cumulative sum for each entry in `values` to the output of `range_partition_and_sort`.

    To avoid shuffling a whole group to one task, sums are computed within each partition, and only one total per
    partition and group is carried forward.
    """
    local_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sorted_df.groupBy("_slice", *by).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    prefix_sums = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in values)
    ).alias("_carried")
    cumulative_sums = {
        name: F.zeroifnull(F.col("_carried")[name])
        + F.zeroifnull(F.sum(value).over(local_window))
        for name, value in values.items()
    }
    joined_df = join_group_summary(
        sorted_df,
        materialize(totals.select("_slice", *by, prefix_sums)),
        ["_slice", *by],
    )
    return joined_df.withColumns(cumulative_sums).drop("_carried")


def dense_row_index(
    df: DataFrame, order_by: Sequence[Column | str], row_filter: RowFilter | None = None
) -> DataFrame:
    """Add a consecutive, zero-based `row_index` following `order_by`, which must define a total order.

    Rows dropped by `row_filter` are counted but not stored or returned. The filter must keep each partition's last row.
    """
    return dense_row_index_with_count(df, order_by, row_filter)[0]


def dense_row_index_with_count(
    df: DataFrame, order_by: Sequence[Column | str], row_filter: RowFilter | None = None
) -> tuple[DataFrame, int]:
    """Return the result of `dense_row_index` and the row count of `df`, which requires no extra scan."""
    sorted_df = range_partition_and_sort(df, order_by, row_filter)
    # Only one count per partition is collected and broadcast.
    sizes = (
        sorted_df.groupBy("_slice")
        .agg((F.max("_offset") + 1).alias("count"))
        .toArrow()
        .sort_by("_slice")
    )
    start_offsets = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_slice": sizes["_slice"], "_start": start_offsets})
    )
    indexed_df = sorted_df.join(F.broadcast(offsets_df), "_slice").withColumn(
        "row_index", F.col("_start") + F.col("_offset")
    )
    return indexed_df.drop("_slice", "_offset", "_start"), sum(
        sizes["count"].to_pylist()
    )
