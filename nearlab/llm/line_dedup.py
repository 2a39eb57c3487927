"""Deduplicate lines across documents, such as navigation, licenses and signatures.

The first scan adds every line to a pair of Bloom filters. The second selects the lines the filters have seen twice.
Only those candidates are shuffled, as SHA-256 digests, to confirm duplicates and choose the document that keeps each.
The line numbers to drop are then joined to the texts, which are shuffled only if that lookup is too large to broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.llm.bloom import FILTER_BYTES, may_be_duplicate, build_duplicate_filter
from nearlab.llm.lookups import materialize_lookup
from nearlab.llm.tasks import select_id_and_text, iter_chunks
from nearlab.operators.joins import salted_join
from nearlab.sources.scratch import checkpoint

MIN_KEY_CHARS = 10


def drop_repeated_lines(
    docs: DataFrame,
    with_counts: bool = False,
    min_chars: int = MIN_KEY_CHARS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Remove lines from documents (`doc_id`, `text`) that also occur in a document with a smaller id.

    Lines are split on \\n and compared by key: the line trimmed of ASCII whitespace, with A-Z lowercased. Lines whose
    key has fewer than `min_chars` code points are kept, as are duplicates within the document that keeps a line.
    Returns all rows and columns, with the remaining lines in `text`. `with_counts` adds or overwrites `n_lines` (the
    original count) and `n_dropped`. `filter_bytes` caps the broadcast filter size and does not affect the result.

    A null or empty text counts as one empty line and becomes an empty string, as does a text with all lines dropped.
    Rows with a null id are excluded from deduplication. Rows that share an id are treated as one document. Texts and
    lines are never truncated. Empty input gives empty output.
    """
    candidates = checkpoint(find_candidate_lines(docs, min_chars, filter_bytes))
    doc_id_ranges = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    duplicates = doc_id_ranges.filter("last > keeper").drop("last")
    lines_to_drop = (
        salted_join(candidates, duplicates, ["digest"], spread="doc_id", how="inner")
        .filter("doc_id != keeper")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("lost"))
    )

    # Pack the input columns into a struct so that their names cannot collide with the intermediate columns.
    text = F.coalesce("doc.text", F.lit(""))
    drop_indices = F.col("lost")
    packed_df = docs.select(F.struct("*").alias("doc"))
    keyed_df = packed_df.withColumns(
        {"doc_id": F.col("doc.doc_id").cast("long"), "version": F.xxhash64(text)}
    )
    cleaned_doc = F.col("doc").withField(
        "text",
        F.when(drop_indices.isNull(), text).otherwise(
            _remove_lines(text, drop_indices)
        ),
    )
    if with_counts:
        cleaned_doc = cleaned_doc.withField(
            "n_lines", F.size(F.split(text, "\n")).cast("long")
        )
        cleaned_doc = cleaned_doc.withField(
            "n_dropped", F.coalesce(F.array_size(drop_indices), F.lit(0)).cast("long")
        )
    joined_df = keyed_df.join(
        materialize_lookup(
            lines_to_drop, F.size(drop_indices) + len(lines_to_drop.columns)
        ),
        ["doc_id", "version"],
        "left",
    )
    return joined_df.select(cleaned_doc.alias("doc")).select("doc.*")


def find_candidate_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Find every line whose key occurs in multiple rows, plus a few Bloom filter false positives.

    Returns `doc_id`, `version` (a hash of the text), the 0-based `line` number and the `digest` of the key.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    duplicate_filter = build_duplicate_filter(
        texts, partial(_distinct_hashes_per_row, min_chars), filter_bytes
    )
    select_candidates = partial(
        _filter_candidates,
        min_chars,
        docs.sparkSession.sparkContext.broadcast(duplicate_filter),
    )
    versioned_df = texts.withColumn("version", F.xxhash64("text"))
    return versioned_df.mapInArrow(
        select_candidates, "doc_id bigint, version bigint, line int, digest binary"
    )


def _remove_lines(text: Column, drop_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    # Bind the split text to a lambda argument so that it is evaluated once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _iter_line_keys(
    batch: pa.RecordBatch, min_chars: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (row index, line index, key) for each line whose key has at least `min_chars` code points."""
    for row_idx, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
        for line_idx, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            # A code point has at most four bytes, so only short keys need decoding.
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                yield row_idx, line_idx, key


def _distinct_hashes_per_row(min_chars: int, batch: pa.RecordBatch) -> np.ndarray:
    hashes_by_chunk = (
        {
            (row_idx, xxhash.xxh3_64_intdigest(key))
            for row_idx, _, key in _iter_line_keys(chunk, min_chars)
        }
        for chunk in iter_chunks([batch])
    )
    return np.fromiter(
        (key_hash for chunk_hashes in hashes_by_chunk for _, key_hash in chunk_hashes),
        np.uint64,
    )


def _filter_candidates(
    min_chars: int, twice_seen: Broadcast[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        line_keys = list(_iter_line_keys(batch, min_chars))
        hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(key) for _, _, key in line_keys), np.uint64
        )
        if candidates := [
            line_keys[i]
            for i in np.flatnonzero(may_be_duplicate(twice_seen.value, hashes))
        ]:
            row_indices, line_indices, candidate_keys = zip(*candidates)
            yield (
                batch.select(["doc_id", "version"])
                .take(list(row_indices))
                .append_column("line", pa.array(line_indices, pa.int32()))
                .append_column(
                    "digest",
                    pa.array([hashlib.sha256(key).digest() for key in candidate_keys]),
                )
            )
