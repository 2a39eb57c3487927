"""Process a task's queries in chunks small enough to bound memory and large enough to amortize search overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.operators.neighbours.blocks import (
    NEIGHBOURS_TYPE,
    Matches,
    group_indices_by_code,
    to_feature_matrix,
)

_CHUNK_ROWS = 30_000
_CHUNK_BYTES = 32 * 2**20
_OUTPUT_BATCH_ROWS = 4096

SearchFn = Callable[[str, np.ndarray, Sequence[int]], Sequence[Matches]]


def answer(
    queries: DataFrame,
    ps: Sequence[int],
    has_rows: Callable[[str], bool],
    search_fn: SearchFn,
) -> DataFrame:
    """Return one row per query and `p`, with the `neighbours` found by `search_fn(group, vectors, ps)`.

    Queries are dropped if `has_rows` is false for their group.
    """
    passthrough_cols = [
        name for name in queries.columns if name not in ("_group", "features")
    ]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, rows in iter_group_chunks(batches):
            if not has_rows(group):
                continue
            unique_vectors, inverse_indices = _deduplicate_vectors(
                to_feature_matrix(rows)
            )
            for p, matches in zip(ps, search_fn(group, unique_vectors, ps)):
                neighbours = matches.to_arrow(len(unique_vectors)).take(inverse_indices)
                columns = [
                    *rows.select(passthrough_cols).columns,
                    np.full(len(rows), p, np.int32),
                    neighbours,
                ]
                yield from pa.table(
                    columns, [*passthrough_cols, "p", "neighbours"]
                ).to_batches(_OUTPUT_BATCH_ROWS)

    template_df = queries.select(
        *passthrough_cols,
        F.lit(0).alias("p"),
        F.lit(None).cast(NEIGHBOURS_TYPE).alias("neighbours"),
    )
    return queries.mapInArrow(search_batches, template_df.schema)


def iter_group_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Table]]:
    """Buffer batches until a row or byte threshold is reached, then split each chunk with `iter_groups`."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_rows = n_rows + len(batch)
        n_bytes = n_bytes + batch.nbytes
        if n_rows >= _CHUNK_ROWS or n_bytes >= _CHUNK_BYTES:
            yield from iter_groups(pa.Table.from_batches(buffer).combine_chunks())
            buffer, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield from iter_groups(pa.Table.from_batches(buffer).combine_chunks())


def iter_groups(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[str, pa.RecordBatch | pa.Table]]:
    """Iterate over (group, rows) pairs, one per distinct value of `_group`."""
    groups = pc.unique(rows["_group"])
    indices_by_group = group_indices_by_code(
        pc.index_in(rows["_group"], groups).to_numpy(), len(groups)
    )
    return zip(groups.to_pylist(), map(rows.take, indices_by_group))


def _deduplicate_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique vectors and the inverse indices that reconstruct the input."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    _, first_indices, inverse_indices = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    return vectors[first_indices], inverse_indices
