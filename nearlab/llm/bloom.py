"""A pair of Bloom filters for detecting candidate duplicates in a very large collection of hashes.

Both filters are arrays of 64-bit words, and each hash sets four bits in one word. Setting a bit that is already set in
the seen-once filter sets it in the seen-twice filter. Per-task filter pairs are merged by the same rule, in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearlab.llm.tasks import to_binary_array, flat_bytes, iter_chunks, run_bounds
from nearlab.sources.scratch import checkpoint

FILTER_BYTES = 64 * 2**20

_HASH_DTYPE = np.dtype("<u8")
_HASHES_PER_WORD = 2
_WORDS_PER_SHARD = 2**18
# Duplicate hashes are rare, so the seen-twice filter stays sparse when folded down by this factor.
_FOLDS = 8
_LANES, _LANE_BITS = 4, 16
# Sparse representation: tasks shuffle only the words in which they have set bits.
_ENTRY_DTYPE = np.dtype([("word", "<u8"), ("once", "<u8"), ("twice", "<u8")])


def build_duplicate_filter(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    max_bytes: int = FILTER_BYTES,
) -> np.ndarray:
    """Build the seen-twice filter in a single scan of `df`, from the 64-bit hashes that `hash_fn` returns per batch.

    The seen-once filter scales with the data, is merged per shard and stays on the executors. Only the seen-twice
    filter is collected to the driver, folded to at most `max_bytes`. Further folding raises the false positive rate of
    `may_be_duplicate`, but never causes false negatives.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in filter(len, map(hash_fn, batches)):
            yield pa.record_batch({"hashes": [hashes.astype(_HASH_DTYPE).tobytes()]})

    # Filter size depends on the hash count. Checkpointing the hashes is much cheaper than an extra scan to count them.
    hashes_df = checkpoint(df.mapInArrow(hash_batches, "hashes binary"))
    n_hashes = (
        hashes_df.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    ) // _HASH_DTYPE.itemsize
    n_words = _floor_power_of_two(2 * n_hashes // _HASHES_PER_WORD)
    n_folded = _floor_power_of_two(min(n_words // _FOLDS, max_bytes // 8))
    n_shards = max(
        n_words // _WORDS_PER_SHARD, df.sparkSession.sparkContext.defaultParallelism
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "hashes"):
            hashes = flat_bytes(batch["hashes"])[0].view(_HASH_DTYPE)
            entries = np.zeros(len(hashes), _ENTRY_DTYPE)
            entries["word"], entries["once"] = hashes % n_words, _bit_masks(hashes)
            entries = _merge(entries)
            shard_ids = (entries["word"] * n_shards // n_words).astype(np.int32)
            bounds = run_bounds(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[bounds[:-1]],
                    "entries": to_binary_array(entries, bounds),
                }
            )

    def merge_and_fold_shard(shard: pa.Table) -> pa.Table:
        entries = _merge(
            np.frombuffer(b"".join(shard["entries"].to_pylist()), _ENTRY_DTYPE)
        )
        candidates = entries[np.bitwise_count(entries["twice"]) >= _LANES]
        word_idx = candidates["word"] % n_folded
        bits = candidates["twice"]
        return pa.table(
            {"word": word_idx.astype(np.int64), "bits": bits.astype(np.int64)}
        )

    folded = (
        hashes_df.mapInArrow(build_partial_filters, "shard int, entries binary")
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_and_fold_shard, "word bigint, bits bigint")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_folded, np.int64)
    words[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    return words.view(np.uint64)


def may_be_duplicate(duplicate_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every duplicate hash, with occasional false positives."""
    masks = _bit_masks(hashes)
    return duplicate_filter[hashes % len(duplicate_filter)] & masks == masks


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return masks with one bit set per lane, selected by the hash's high bits. The low bits select the word."""
    bit_positions = (
        lane * _LANE_BITS + (hashes >> (60 - 4 * lane)) % _LANE_BITS
        for lane in range(_LANES)
    )
    return sum(np.uint64(1) << position for position in bit_positions)


def _merge(entries: np.ndarray) -> np.ndarray:
    """Reduce entries pairwise until there is one per word, sorted by word index."""
    entries = entries[np.argsort(entries["word"])]
    while len(bounds := run_bounds(entries["word"])) <= len(entries):
        is_right = (
            np.arange(len(entries)) - bounds[:-1].repeat(np.diff(bounds))
        ) % 2 == 1
        left_idx = np.flatnonzero(is_right) - 1
        right_entries = entries[is_right]
        entries["twice"][left_idx] |= right_entries["twice"] | (
            entries["once"][left_idx] & right_entries["once"]
        )
        entries["once"][left_idx] |= right_entries["once"]
        entries = entries[~is_right]
    return entries


def _floor_power_of_two(number: int) -> int:
    return 1 << max(number, 1).bit_length() - 1
