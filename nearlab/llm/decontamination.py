"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

The automaton indexes every word n-gram of every benchmark item, encoded as word ids. Each document is normalized the
same way and scanned once, and matches are mapped back to its original offsets. No text is shuffled or replicated.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nearlab.llm.automaton import SEPARATOR_ID, Automaton
from nearlab.llm.lookups import materialize_lookup
from nearlab.llm.tasks import (
    WorkerCache,
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    select_id_and_text,
    chunk_slices,
    run_bounds,
)
from nearlab.llm.words import WordIndex
from nearlab.sources.scratch import checkpoint

WINDOW_WORDS = 10
# Maximum size of the benchmark text collected into one automaton. The automaton is about five times as large.
BENCHMARK_BYTES = 64 * 2**20

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.int64()),
    }
)
_NUMBERS_PER_DIGEST = 8
_SPACE = ord(" ")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Find `window_words`-word n-grams of benchmark items (`item_id`, `text`) in documents (`doc_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item with at least one
    but fewer than `window_words` words is a single n-gram. Pass a question and its answer as two rows with the same
    id. Returns one row per input row with `doc_id`, `n_words`, `n_hit` (words covered by any match), the sorted
    `item_ids` that matched, and `spans`: the maximal runs of matched words, as word indices (`first_word`,
    `end_word`) and code point offsets in the original text (`start`, `end`), both zero-based and end-exclusive.

    Null texts have no words. Items with a null id produce matches but are not listed, and duplicate items count once.
    Documents with null or duplicate ids are scanned normally, and no document is truncated. An empty benchmark matches
    nothing, and empty `docs` produces no rows. The benchmark's size is checked before it is collected: above
    `benchmark_bytes` it is split into shards of about that size, which costs one scan each and gives the same result.
    """
    texts = select_id_and_text(docs)
    row_key = F.struct("doc_id", F.xxhash64("text")).alias("row")
    matches, *extra_matches = (
        texts.select(row_key, _match_benchmark(shard).alias("found")).select(
            "row", "found.*"
        )
        for shard in _shares(benchmark, window_words, benchmark_bytes)
    )
    if extra_matches:
        matches = _merge_matches(matches, reduce(DataFrame.union, extra_matches))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return matches.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match, preserving all columns."""
    has_match, *extra_conditions = (
        F.size(_match_benchmark(shard).spans) > 0
        for shard in _shares(benchmark, window_words, benchmark_bytes)
    )
    clean_docs = docs
    digest = F.sha2(F.col("text").cast("string"), 256)
    # Additional shards only record the digests of matching documents, so that no task holds two automata.
    for condition in extra_conditions:
        contaminated = materialize_lookup(
            docs.where(condition).select(digest.alias("digest")).distinct(),
            _NUMBERS_PER_DIGEST,
        )
        clean_docs = clean_docs.join(
            contaminated, digest == contaminated.digest, "left_anti"
        )
    return clean_docs.where(~has_match)


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's vocabulary in word id order, the item id of each text, and the n-gram automaton."""

    vocabulary: pa.Array
    item_ids: pa.Array
    automaton: Automaton

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> BenchmarkIndex:
        words = WordIndex.of(_normalize_texts(items["text"].combine_chunks()))
        automaton = Automaton.build(words.codes, words.counts, window_words)
        return cls(words.vocabulary, items["item_id"].combine_chunks(), automaton)

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return `n_words`, the matched `spans` and the matching benchmark `item_ids` for each text."""
        normalized = _normalize_texts(texts)
        words = WordIndex.of(normalized)
        vocab_indices = pc.index_in(self.vocabulary, words.vocabulary)
        ids = np.full(len(words.vocabulary), SEPARATOR_ID, np.int32)
        ids[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        starts, ends, patterns = self.automaton.matches(
            np.insert(ids[words.codes], np.cumsum(words.counts), SEPARATOR_ID)
        )

        text_starts = lengths_to_bounds(words.counts + 1)
        order = np.argsort(starts)
        rows = text_starts.searchsorted(starts[order], "right") - 1
        results = [(n, [], []) for n in words.counts.tolist()]
        for start, stop in pairwise(run_bounds(rows)):
            row, indices = rows[start], order[start:stop]
            spans = _merge_match_spans(
                normalized[row].as_buffer(),
                starts[indices] - text_starts[row],
                ends[indices] - text_starts[row],
            )
            matched_ids = self.item_ids.take(
                self.automaton.texts_with(patterns[indices])
            ).drop_null()
            results[row] = words.counts[row], spans, np.unique(matched_ids).tolist()
        return pa.array(results, _MATCHES_TYPE)


def _shares(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> Iterator[WorkerCache[BenchmarkIndex]]:
    """Split the benchmark into one or more shards of up to about `shard_bytes` of text and yield an index for each."""
    input_df = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    )
    items = checkpoint(input_df.where("text IS NOT NULL").distinct())
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    for shard_id in range(n_shards):
        index = BenchmarkIndex.of(
            items.where(F.pmod(F.xxhash64("*"), F.lit(n_shards)) == shard_id).toArrow(),
            window_words,
        )
        arrays = index.vocabulary, index.item_ids, vars(index.automaton)
        yield WorkerCache(
            benchmark.sparkSession,
            arrays,
            lambda payload: BenchmarkIndex(*payload[:2], Automaton(**payload[2])),
        )


def _match_benchmark(index: WorkerCache[BenchmarkIndex]) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def benchmark_hits(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.get().findings(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    # Mark the UDF as nondeterministic so that Spark does not duplicate it in a filter on its result.
    return benchmark_hits.asNondeterministic()(F.col("text").cast("string"))


def _merge_matches(matches: DataFrame, extra_matches: DataFrame) -> DataFrame:
    """Merge the other shards' matches into the first shard's results, which cover every row."""
    aggregations = (
        F.flatten(F.collect_set(name)).alias(f"more_{name}")
        for name in ("spans", "item_ids")
    )
    joined = matches.join(
        extra_matches.where(F.size("spans") > 0).groupBy("row").agg(*aggregations),
        "row",
        "left",
    )

    def union_arrays(name: str) -> Column:
        return F.array_sort(F.coalesce(F.array_union(name, f"more_{name}"), name))

    def add_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        merged = merged.withField("end", F.greatest(last.end, span.end))
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        return F.when(span.first_word <= last.end_word, extended).otherwise(
            F.array_append(acc, span)
        )

    spans = F.aggregate(union_arrays("spans"), F.slice("spans", 1, 0), add_span)
    return joined.withColumns({"spans": spans, "item_ids": union_arrays("item_ids")})


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace non-word characters with spaces, preserving byte offsets."""
    data, bounds = flat_bytes(texts.fill_null(""))
    return to_binary_array(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), bounds
    ).view(pa.string())


def _merge_match_spans(
    normalized: pa.Buffer, starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, ...]]:
    """Merge overlapping or adjacent matches into spans of word indices and code point offsets."""
    coverage = np.cumsum(
        np.bincount(starts, minlength=ends.max() + 1) - np.bincount(ends)
    )
    first_word, end_word = _true_runs(coverage > 0)
    # Drop UTF-8 continuation bytes so that indices are code point offsets.
    text_bytes = np.frombuffer(normalized, np.uint8)
    word_start, word_end = _true_runs(text_bytes[text_bytes & 0xC0 != 0x80] != _SPACE)
    return list(
        zip(
            *(
                column.tolist()
                for column in (
                    first_word,
                    end_word,
                    word_start[first_word],
                    word_end[end_word - 1],
                )
            )
        )
    )


def _true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
