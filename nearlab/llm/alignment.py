"""Token alignment between two vocabularies, for distilling or porting a model to another tokenizer.

`align_tokens` links the tokens whose byte spans overlap within each document. `count_id_pairs` aggregates the links
into corpus-wide document frequencies per id pair, and `score_links` scores each document by how common its links are.
Texts and tokens are never shuffled: tasks pre-aggregate their pairs into counts, and the counts are broadcast back.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearlab.llm.lookups import skew_join_by_frequency
from nearlab.llm.tasks import (
    WorkerCache,
    to_binary_array,
    flat_bytes,
    select_id_and_text,
    iter_chunks,
    to_list_array,
    expand_ranges,
    run_bounds,
)
from nearlab.llm.token_spans import TokenizerPair, Tokens
from nearlab.operators.joins import never_broadcast
from nearlab.sources.store import Store

_ALIGNMENT_SCHEMA = """
    doc_id bigint, a_ids array<int>, a_ends array<int>, b_ids array<int>, b_ends array<int>,
    link_a array<int>, link_b array<int>, n_groups bigint, groups string,
    pairs array<struct<a_id: int, b_id: int, n_links: int>>"""
_ID_BITS = 21
_CHUNK_BYTES = 2**20
_A_ENDS, _B_ENDS = 1, 2
# Delimiters after an id in `groups`: within a side, between sides, between groups, and at the end of the text.
_DELIMITERS = (",", "|", ";", "")


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align documents (`doc_id`, `text`) between a byte-level `tokenizers` vocabulary A and a SentencePiece model B.

    Both encode the text with one leading space and treat special token strings as plain text. Returns per row:

    - `doc_id`, and `a_ids`, `a_ends`, `b_ids`, `b_ends`: the token ids and their end byte offsets in the prefixed text;
    - `link_a`, `link_b`: the indices of each pair of A and B tokens whose byte spans overlap;
    - `n_groups`, `groups`: the ids grouped by shared token boundaries, formatted as `a1,a2|b1;a3|b2,b3`;
    - `pairs`: the distinct linked (`a_id`, `b_id`) pairs, each with its `n_links`.

    A text yields no tokens if it is null or empty, or if either tokenizer alters it, as B does with U+2581. Rows are
    processed independently, regardless of id, with no truncation or deduplication. Empty input yields empty output.
    """
    sources = (
        Path(tokenizer_file).read_text(encoding="utf-8"),
        Path(model_file).read_bytes(),
    )
    TokenizerPair(*sources).require_exact()
    tokenizers = WorkerCache(
        docs.sparkSession, sources, lambda sources: TokenizerPair(*sources)
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, size=_CHUNK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_build_alignment_columns(*tokenizers.get().encode(batch["text"])),
                }
            )

    return select_id_and_text(docs).mapInArrow(align_batches, _ALIGNMENT_SCHEMA)


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Count documents (`n_docs`) per (`a_id`, `b_id`) in `pairs`, and flag each A id's most frequent pair (`is_best`).

    Every row counts as a document, including duplicates. All pairs tied for an A id's highest count are flagged.
    """
    counts = (
        aligned.select(F.inline("pairs"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("n_docs"))
    )
    return counts.withColumn(
        "is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's `pairs` with `n_links`, `n_best` and `count_sum`, which are 0 for a row with no pairs.

    `n_best` counts the links whose pair is flagged best by `count_id_pairs`, and `count_sum` sums `n_docs` over all
    links. Other columns are preserved unless they collide with the new names. The input is materialized once as Parquet
    in the shared folder, so drop unneeded columns first.
    """
    rows = aligned.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
    )
    payload = (
        F.col("row").withField("n_links", F.lit(0)).dropFields("pairs").alias("row")
    )
    stored = Store.at(aligned.sparkSession, None).save(
        "aligned", rows.select(payload, "serial", "row.pairs")
    )

    links = stored.select("serial", F.inline("pairs"))
    n_links = F.col("n_links")
    metrics = {
        "n_links": n_links,
        "n_best": F.when(F.col("is_best"), n_links),
        "count_sum": n_links * F.col("n_docs"),
    }
    totals = (
        skew_join_by_frequency(
            links, count_id_pairs(stored), ["a_id", "b_id"], "n_docs"
        )
        .groupBy("serial")
        .agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
    )
    scored_row = F.col("row")
    for name in metrics:
        scored_row = scored_row.withField(name, F.coalesce(name, F.lit(0)))
    joined = stored.drop("pairs").join(never_broadcast(totals), "serial", "left")
    return joined.select(scored_row.alias("row")).select("row.*")


def _build_alignment_columns(a: Tokens, b: Tokens) -> dict[str, pa.Array]:
    # One A token and one B token overlap between adjacent boundaries, so there is one link per distinct end offset.
    flags = np.zeros(a.ends.max(initial=0) + 1, np.int8)
    flags[a.ends] = _A_ENDS
    flags[b.ends] += _B_ENDS
    link_ends = np.flatnonzero(flags > 0)
    flags, text_starts = flags[link_ends], np.append(0, a.ends)[a.bounds]
    link_a, link_b = (
        np.cumsum(is_end) - is_end for is_end in (flags != _B_ENDS, flags != _A_ENDS)
    )
    link_bounds = link_ends.searchsorted(text_starts, "right")
    group_ends = np.flatnonzero(flags == _A_ENDS + _B_ENDS)
    return {
        "a_ids": to_list_array(a.ids, a.bounds),
        "a_ends": _to_relative_offsets(a.ends, a.bounds, text_starts),
        "b_ids": to_list_array(b.ids, b.bounds),
        "b_ends": _to_relative_offsets(b.ends, b.bounds, text_starts),
        "link_a": _to_relative_offsets(link_a, link_bounds, a.bounds),
        "link_b": _to_relative_offsets(link_b, link_bounds, b.bounds),
        "n_groups": pa.array(np.diff(group_ends.searchsorted(link_bounds))),
        "groups": _format_token_groups(
            a,
            b,
            np.append(0, link_a[group_ends] + 1),
            np.append(0, link_b[group_ends] + 1),
        ),
        "pairs": _distinct_pairs(a.ids[link_a], b.ids[link_b], link_bounds),
    }


def _to_relative_offsets(
    offsets: np.ndarray, bounds: np.ndarray, base_offsets: np.ndarray
) -> pa.Array:
    return to_list_array(
        (offsets - base_offsets[:-1].repeat(np.diff(bounds))).astype(np.int32), bounds
    )


def _format_token_groups(
    a: Tokens, b: Tokens, a_offsets: np.ndarray, b_offsets: np.ndarray
) -> pa.Array:
    """Format each text's ids as `a1,a2|b1;a3|b2,b3`, given the group boundaries as offsets into each side's tokens."""
    ids, delimiter_codes = np.zeros((2, len(a.ids) + len(b.ids)), np.int32)
    group_starts = a_offsets + b_offsets
    b_starts = a_offsets[1:] + b_offsets[:-1]
    text_bounds = a.bounds + b.bounds
    ids[expand_ranges(group_starts[:-1], np.diff(a_offsets))] = a.ids
    ids[expand_ranges(b_starts, np.diff(b_offsets))] = b.ids
    for code, ends in enumerate(
        [b_starts, group_starts[1:], text_bounds[text_bounds > 0]], 1
    ):
        delimiter_codes[ends - 1] = code
    id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
    fragments = pa.concat_arrays(
        [
            pc.binary_join_element_wise(id_strings, delimiter, "")
            for delimiter in _DELIMITERS
        ]
    )
    data, fragment_bounds = flat_bytes(
        fragments.take(ids + delimiter_codes * len(id_strings))
    )
    return to_binary_array(data, fragment_bounds[text_bounds]).view(pa.string())


def _distinct_pairs(
    a_ids: np.ndarray, b_ids: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    row_ids = np.arange(len(bounds))
    keys = np.sort(
        (row_ids[:-1].repeat(np.diff(bounds)) << _ID_BITS | a_ids) << _ID_BITS | b_ids
    )
    runs = run_bounds(keys)
    keys, mask = keys[runs[:-1]], 2**_ID_BITS - 1
    fields = [
        field.astype(np.int32)
        for field in (keys >> _ID_BITS & mask, keys & mask, np.diff(runs))
    ]
    pairs = pa.StructArray.from_arrays(fields, ["a_id", "b_id", "n_links"])
    return to_list_array(pairs, keys.searchsorted(row_ids << 2 * _ID_BITS))
