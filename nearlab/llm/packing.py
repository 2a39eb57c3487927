"""Pack documents into training sequences, using the minimum bin slack heuristic to reduce padding.

`tokenize_into_pieces` tokenizes and splits the documents, `pack_pieces` assigns each piece a sequence and offset, and
`assemble_sequences` concatenates the token ids of each sequence.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.llm.tasks import (
    to_binary_array,
    lengths_to_bounds,
    select_id_and_text,
    iter_chunks,
)
from nearlab.llm.tokenizer import broadcast_encoder
from nearlab.operators.joins import never_broadcast
from nearlab.sources.scratch import checkpoint

SEQUENCE_TOKENS = 2048
POOL_PIECES = 16_384

_SEQUENCE_BITS = 32
_PLACEMENT_SCHEMA = (
    "serial bigint, length bigint, sequence_id bigint, offset bigint, is_full boolean"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `end_id`, and split those longer than `capacity` tokens.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Every piece but a document's last has `capacity` tokens. Null or empty text yields one
    piece containing only `end_id`. Null and duplicate ids are processed normally. Empty input gives an empty result.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            ids, doc_bounds = encoder.get().encode(batch["text"]).closed_with(end_id)
            n_pieces = -(-np.diff(doc_bounds) // capacity)
            row_idx = np.arange(batch.num_rows).repeat(n_pieces)
            piece_idx = np.arange(len(row_idx)) - lengths_to_bounds(n_pieces)[row_idx]
            piece_bounds = np.append(
                doc_bounds[row_idx] + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_bounds),
                    "ids": to_binary_array(ids, piece_bounds),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece (a row with a `length`) a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Pieces are hash-partitioned into pools of about `pool_pieces`, so each pool reflects the corpus length distribution
    and is packed by one task. The partition key is the input position, so duplicate rows do not cause skew. Partially
    filled sequences are then repartitioned and packed in a second pass. Only lengths are shuffled into the pools.

    All input columns are preserved, except that existing `sequence_id` and `offset` columns are overwritten. A length
    that is null or outside 1 to `capacity` raises an error. Within a pool, equal-length pieces are placed in reverse
    input order. Empty input gives an empty result.
    """

    def apply_per_pool(
        df: DataFrame, key: str, pack_fn: Callable[[pa.Table, int], pa.Table]
    ) -> DataFrame:
        n_pools = max(1, math.ceil(df.count() / pool_pieces))
        partitioned = df.withColumn(
            "pool", F.pmod(F.hash(key), F.lit(n_pools))
        ).repartitionById(n_pools, "pool")
        return partitioned.groupBy("pool").applyInArrow(
            lambda pool: pack_fn(pool.sort_by("serial"), capacity), _PLACEMENT_SCHEMA
        )

    indexed = checkpoint(
        pieces.select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    lengths = checkpoint(
        indexed.select("serial", F.col("piece.length").cast("long").alias("length"))
    )
    packed = checkpoint(apply_per_pool(lengths, "serial", _pack_pool))
    placements = packed.filter("is_full").union(
        apply_per_pool(packed.filter("NOT is_full"), "sequence_id", _repack_pool)
    )
    placed_piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        never_broadcast(indexed)
        .join(placements, "serial")
        .select(placed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return `n_tokens` and `ids` per `sequence_id`, with the pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = F.col("pieces")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .withColumns(
            {"ids": ids, "doc_ids": pieces["doc_id"], "offsets": pieces["offset"]}
        )
        .drop("pieces")
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    bins, offsets = pack_minimum_slack(pool["length"].to_pylist(), capacity)
    is_full = np.bincount(bins, pool["length"])[bins] == capacity
    first_id = pool["pool"][0].as_py() << _SEQUENCE_BITS
    return _build_placement_table(
        pool, sequence_id=first_id + bins, offset=offsets, is_full=is_full
    )


def _repack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Repack whole sequences, reusing their ids. Keep the existing placements if repacking needs more sequences."""
    ids, (bins, offsets) = np.unique(pool["sequence_id"]), pack_minimum_slack(
        pool["length"].to_pylist(), capacity
    )
    if bins.max() >= len(ids):
        return pool.drop_columns("pool")
    return _build_placement_table(
        pool, sequence_id=ids[bins], offset=offsets, is_full=pool["is_full"]
    )


def _build_placement_table(
    pool: pa.Table, **columns: np.ndarray | pa.ChunkedArray
) -> pa.Table:
    return pa.table({"serial": pool["serial"], "length": pool["length"], **columns})


def pack_minimum_slack(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and offset. Each bin takes the longest remaining piece plus the best-fitting subset.

    Exact fits tend to skip a very common length, leaving those pieces to be packed together at the end. If the result
    is not provably optimal, packing is retried with that length prioritized, and the result with fewer bins is used.
    """
    if not all(length is not None and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    packings = [_fill_bins(lengths, capacity, None)]
    if packings[0][0].max(initial=0) * capacity >= sum(lengths):
        most_common = Counter(
            length for length in lengths if 2 * length <= capacity
        ).most_common(1)
        packings += [_fill_bins(lengths, capacity, length) for length, _ in most_common]
    return min(packings, key=lambda packing: packing[0].max(initial=0))


def _fill_bins(
    lengths: list[int], capacity: int, priority_length: int | None
) -> tuple[np.ndarray, np.ndarray]:
    pending_by_length = defaultdict(list)
    for idx, length in enumerate(lengths):
        pending_by_length[length].append(idx)
    sorted_lengths = sorted(pending_by_length)
    bins, offsets, n_bins = (
        np.zeros(len(lengths), np.int64),
        np.zeros(len(lengths), np.int64),
        0,
    )

    def place_piece(length: int, offset: int) -> int:
        idx = pending_by_length[length].pop()
        if not pending_by_length[length]:
            del sorted_lengths[bisect_left(sorted_lengths, length)]
        bins[idx], offsets[idx] = n_bins, offset
        return offset + length

    while sorted_lengths:
        filled = place_piece(sorted_lengths[-1], 0)
        while (
            pending_by_length[priority_length] and filled + priority_length <= capacity
        ):
            filled = place_piece(priority_length, filled)
        for length in find_best_subset_sum(
            sorted_lengths, pending_by_length, capacity - filled
        ):
            filled = place_piece(length, filled)
        n_bins += 1
    return bins, offsets


def find_best_subset_sum(
    sorted_lengths: list[int], pending_by_length: dict[int, list[int]], max_sum: int
) -> list[int]:
    """Return the pending piece lengths with the largest total up to `max_sum`. `sorted_lengths` must be ascending.

    `sums` is a bitset in which bit s is set if a subset of the pieces seen so far sums to s. The search tries long
    pieces first and stops at the first exact fit, which saves short pieces for the bins that need them.
    """
    sums, mask, history = 1, (2 << max_sum) - 1, []
    for idx in reversed(range(bisect_right(sorted_lengths, max_sum))):
        length = sorted_lengths[idx]
        for _ in range(min(len(pending_by_length[length]), max_sum // length)):
            history.append((length, sums))
            sums |= sums << length & mask
        if sums >> max_sum:
            break
    target, selected = sums.bit_length() - 1, []
    for length, previous_sums in reversed(history):
        if not previous_sums >> target & 1:
            selected.append(length)
            target -= length
    return selected
