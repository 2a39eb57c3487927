"""Helpers for the code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2 * 2**20


class WorkerCache[T]:
    """Lazily builds an expensive object from a broadcast `source`, once per Python worker instead of once per task."""

    def __init__(
        self, spark: SparkSession, source: object, factory: Callable[..., T]
    ) -> None:
        self._shared = spark.sparkContext.broadcast({"source": source})
        self._build = factory

    def get(self) -> T:
        # Cache the object inside the broadcast value, which the worker retains for as long as its tasks use it.
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["source"])
        return state["built"]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of whole texts or lists, sized to leave memory for much larger intermediate arrays."""
    sizes = (
        (pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length)(
            values
        )
        .fill_null(0)
        .to_numpy()
    )
    return [
        slice(*bounds)
        for bounds in pairwise(run_bounds((np.cumsum(sizes) - sizes) // size).tolist())
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into non-empty chunks by applying `chunk_slices` to `column`."""
    for batch in batches:
        for chunk_slice in chunk_slices(batch[column], size):
            yield batch[chunk_slice]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0 and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return (starts - bounds[:-1]).repeat(lengths) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `values` at the offsets in `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the offsets of its values."""
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_values.offset : large_values.offset + len(large_values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values`, split at the element offsets in `bounds`."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])
