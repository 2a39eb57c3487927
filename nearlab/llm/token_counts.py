"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree. A leaf is a short run of pre-tokens, and each node stores its subtree's character and
token counts. An edit locates its leaves by character count, re-encodes only those leaves and updates their ancestors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearlab.llm.tasks import WorkerCache, lengths_to_bounds, iter_chunks
from nearlab.llm.tokenizer import Encoder, broadcast_encoder

EDITS_TYPE = "array<struct<start: bigint, n_deleted: bigint, inserted: string>>"
LEAF_SEGMENTS = 16

_COUNTS_SCHEMA = "doc_id bigint, text string, tree binary, n_tokens_before bigint, n_tokens bigint, n_chars_reencoded bigint"
_SUM_DTYPE = np.dtype("<u4")
_CHECKSUM_BYTES = 8
# An edited leaf is split once it exceeds this multiple of the target leaf size.
_LEAF_SLACK = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    edits: str | None = None,
    trees: str | None = None,
    leaf_segments: int = LEAF_SEGMENTS,
) -> DataFrame:
    """Count the tokens in documents (`doc_id`, `text`) before and after applying the column named by `edits`.

    Edits (`start`, `n_deleted`, `inserted`) are applied in array order, using zero-based code point offsets into the
    result of the previous edit. Returns one row per input row with `doc_id`, the edited `text`, its `tree`,
    `n_tokens_before`, `n_tokens` and `n_chars_reencoded` for the edits. Persist the result and pass the tree column's
    name as `trees` on the next call. A tree is rebuilt if it is null or belongs to a different text or tokenizer.

    Null text is treated as empty. Null edits and edits with a null start are skipped; other null fields delete or
    insert nothing. Offsets are clamped to the text. Each row is processed independently and in full, with no shuffle,
    even if its id is null or duplicated. Empty input produces empty output.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    tokenizer_hash = xxhash.xxh3_64_intdigest(Path(tokenizer_file).read_bytes())
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.transform(edits, _reorder_edit_fields) if edits else F.lit(None))
        .cast(EDITS_TYPE)
        .alias("edits"),
        (F.col(trees) if trees else F.lit(None)).cast("binary").alias("tree"),
    )
    return input_df.mapInArrow(
        partial(_count_batch_tokens, encoder, tokenizer_hash, leaf_segments),
        _COUNTS_SCHEMA,
    )


class CountedText:
    """A text and its array-backed segment tree. Node n has children 2n and 2n + 1; leaves occupy the second half."""

    def __init__(self, text: str, sums: np.ndarray) -> None:
        self.text = text
        self._chars, self._tokens = sums.tolist()
        self._touched: set[int] = set()

    @property
    def n_tokens(self) -> int:
        """The total token count. Invalid after an edit until `recount` is called."""
        return self._tokens[1]

    @property
    def sums(self) -> np.ndarray:
        return np.array([self._chars, self._tokens], _SUM_DTYPE)

    def edit(self, start: int, n_deleted: int, inserted: str) -> None:
        """Apply an edit and merge the affected leaves into a single dirty leaf.

        The affected range includes one character on each side. A leaf boundary depends only on its two adjacent
        characters, so the boundaries of the merged leaf remain valid.
        """
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(n_deleted, 0), len(self.text))
        first_leaf = self._leaf_at(max(start - 1, 0))
        last_leaf = self._leaf_at(max(min(stop, len(self.text) - 1), 0))
        n_chars = (
            sum(self._chars[first_leaf : last_leaf + 1])
            + len(inserted)
            - (stop - start)
        )
        for leaf in range(first_leaf + 1, last_leaf + 1):
            self._set(leaf, 0, 0)
            self._touched.discard(leaf)
        self._set(first_leaf, n_chars, 0)
        self._touched.add(first_leaf)
        self.text = self.text[:start] + inserted + self.text[stop:]

    def touched_regions(self) -> list[str]:
        """Return the text of each dirty leaf, in document order."""
        starts = {leaf: self._chars_before(leaf) for leaf in sorted(self._touched)}
        return [
            self.text[start : start + self._chars[leaf]]
            for leaf, start in starts.items()
        ]

    def recount(self, encoded_regions: list[np.ndarray]) -> None:
        """Update the tree with the per-leaf character and token counts of the re-encoded `touched_regions`."""
        oversized = {}
        for leaf, leaf_counts in zip(
            sorted(self._touched), encoded_regions, strict=True
        ):
            self._set(leaf, *leaf_counts.sum(axis=1).tolist())
            if leaf_counts.shape[1] > _LEAF_SLACK:
                oversized[leaf] = leaf_counts
        self._touched.clear()
        if oversized:
            sums, n_nodes = self.sums, len(self._chars)
            nonempty_leaves = (
                leaf for leaf in range(n_nodes // 2, n_nodes) if self._chars[leaf]
            )
            leaf_counts = np.hstack(
                [oversized.get(leaf, sums[:, [leaf]]) for leaf in nonempty_leaves]
            )
            self._chars, self._tokens = build_segment_tree(leaf_counts).tolist()

    def _leaf_at(self, offset: int) -> int:
        node = 1
        while 2 * node < len(self._chars):
            node *= 2
            if offset >= self._chars[node]:
                offset -= self._chars[node]
                node += 1
        return node

    def _chars_before(self, node: int) -> int:
        offset = 0
        while node > 1:
            offset += self._chars[node - 1] if node % 2 else 0
            node //= 2
        return offset

    def _set(self, node: int, n_chars: int, n_tokens: int) -> None:
        char_delta = n_chars - self._chars[node]
        token_delta = n_tokens - self._tokens[node]
        while node:
            self._chars[node] += char_delta
            self._tokens[node] += token_delta
            node //= 2


def encode_leaves(
    encoder: Encoder, texts: list[str], leaf_segments: int
) -> Iterator[np.ndarray]:
    """Yield a (2, n_leaves) array for each text, with character counts in row 0 and token counts in row 1."""
    encoded = encoder.encode(pa.array(texts, pa.large_string()))
    prefix_sums = np.stack(
        [
            lengths_to_bounds(pc.utf8_length(encoded.segments).to_numpy()),
            encoded.segment_bounds,
        ]
    )
    for start, end in pairwise(encoded.text_bounds.tolist()):
        yield np.diff(prefix_sums[:, [*range(start, end, leaf_segments), end]])


def build_segment_tree(leaf_counts: np.ndarray) -> np.ndarray:
    """Build a segment tree from leaf counts and return the character and token counts of every node."""
    width = 1 << max(leaf_counts.shape[1] - 1, 0).bit_length()
    sums = np.zeros((2, 2 * width), _SUM_DTYPE)
    sums[:, width : width + leaf_counts.shape[1]] = leaf_counts
    while width := width // 2:
        children = sums[:, 2 * width : 4 * width]
        sums[:, width : 2 * width] = children[:, ::2] + children[:, 1::2]
    return sums


def _reorder_edit_fields(edit: Column) -> Column:
    return F.struct(edit["start"], edit["n_deleted"], edit["inserted"])


def _count_batch_tokens(
    encoder: WorkerCache[Encoder],
    tokenizer_hash: int,
    leaf_segments: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_checksum(text: str) -> bytes:
        return xxhash.xxh3_64_digest(text.encode(), tokenizer_hash)

    def load_tree(text: str, tree: bytes | None) -> np.ndarray | None:
        is_valid = tree is not None and tree[:_CHECKSUM_BYTES] == compute_checksum(text)
        return (
            np.frombuffer(tree, _SUM_DTYPE, offset=_CHECKSUM_BYTES).reshape(2, -1)
            if is_valid
            else None
        )

    for batch in iter_chunks(batches):
        texts = batch["text"].to_pylist()
        stored = list(zip(texts, map(load_tree, texts, batch["tree"].to_pylist())))
        new_leaves = encode_leaves(
            encoder.get(),
            [text for text, sums in stored if sums is None],
            leaf_segments,
        )
        documents = [
            CountedText(
                text, build_segment_tree(next(new_leaves)) if sums is None else sums
            )
            for text, sums in stored
        ]
        counts_before = [document.n_tokens for document in documents]

        for document, edits in zip(documents, batch["edits"].to_pylist()):
            for edit in edits or ():
                if edit["start"] is not None:
                    document.edit(
                        edit["start"], edit["n_deleted"] or 0, edit["inserted"] or ""
                    )
        regions_by_doc = [document.touched_regions() for document in documents]
        encoded = encode_leaves(
            encoder.get(),
            [region for regions in regions_by_doc for region in regions],
            leaf_segments,
        )
        for document, regions in zip(documents, regions_by_doc):
            document.recount([next(encoded) for _ in regions])

        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": [document.text for document in documents],
                "tree": [
                    compute_checksum(document.text) + document.sums.tobytes()
                    for document in documents
                ],
                "n_tokens_before": counts_before,
                "n_tokens": [document.n_tokens for document in documents],
                "n_chars_reencoded": [
                    sum(map(len, regions)) for regions in regions_by_doc
                ],
            }
        )
