"""Test the predefined queries on the sample tables against DuckDB or direct library calls."""

import html
import re
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from nearlab.llm import queries, queries_sql
from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.corpus import checksum, reference_token_ids
from tests.llm.test_chat import EXAMPLE_COLUMNS, reference_examples
from tests.llm.test_packing import best_fit_decreasing, count_sequences
from tests.llm.test_token_counts import apply_edits, with_edits


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def encoded(sample_dir) -> list[tuple[int, list[int]]]:
    return sorted(
        (row["doc_id"], reference_token_ids(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_vectors, queries_sql.NEAR_DUPLICATE_VECTORS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
        (queries.hard_negatives, queries_sql.HARD_NEGATIVES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_same_table(
        query(spark, sample_dir).toArrow(), run_sql(statement, sample_dir)
    )


def test_page_articles_match_article_element_text(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]+>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = sorted(
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_table_rows(sample_dir, "pages")
    )
    assert (
        collect_sorted_rows(
            queries.page_articles(spark, sample_dir), "page_id", "url", "text"
        )
        == expected
    )


def test_packed_pieces_preserve_tokens_and_use_no_more_sequences_than_best_fit(
    spark, sample_dir, encoded
):
    pieces = [
        (
            doc_id,
            start // 2048,
            start,
            len(piece := [*ids, 0][start : start + 2048]),
            checksum(piece),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids) + 1, 2048)
    ]
    result = queries.packed_pieces(spark, sample_dir)
    assert (
        collect_sorted_rows(result, "doc_id", "piece", "start", "length", "ids_crc32")
        == pieces
    )
    n_sequences = count_sequences(
        collect_sorted_rows(result, "sequence_id", "offset", "length"), 2048
    )
    assert n_sequences <= best_fit_decreasing([piece[3] for piece in pieces], 2048)


def test_stored_tokens_match_reference_tokenizer(spark, sample_dir, encoded):
    starts = accumulate((len(ids) + 1 for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids) + 1, checksum([*ids, 1]))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, sample_dir)) == expected


def test_token_counts_from_persisted_trees_match_full_retokenization(
    spark, sample_dir, encoded, tmp_path
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    edits = {
        doc_id: [(doc_id % 90, doc_id % 7, " it's new, "), (3, 1, "é")][: doc_id % 3]
        for doc_id in texts
    }

    def add_edits_column(docs):
        return with_edits(spark, docs, edits).withColumnRenamed("changes", "edits")

    result = queries.token_counts(
        spark, sample_dir, add_edits_column, f"{tmp_path}/trees"
    )
    expected = [
        (
            doc_id,
            len(ids),
            len(reference_token_ids(apply_edits(texts[doc_id], edits[doc_id]))),
        )
        for doc_id, ids in encoded
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "n_tokens", "n_tokens_edited") == expected
    )
    assert spark.read.parquet(f"{tmp_path}/trees").filter(
        "tree IS NOT NULL"
    ).count() == len(texts)


def test_chat_example_texts_ids_and_masks_match_reference_renderer(spark, sample_dir):
    turns = [
        (row["conv_id"], row["turn"], row["role"], row["text"])
        for row in read_table_rows(sample_dir, "conversations")
    ]
    assert collect_sorted_rows(
        queries.chat_examples(spark, sample_dir), *EXAMPLE_COLUMNS
    ) == reference_examples(turns)


def test_document_quality_matches_labels(spark, sample_dir):
    predictions = dict(
        collect_sorted_rows(
            queries.document_quality(spark, sample_dir), "doc_id", "kept"
        )
    )
    labels = read_table_rows(sample_dir, "labels")
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)
