import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearlab.llm.token_counts import (
    EDITS_TYPE,
    CountedText,
    count_tokens,
    encode_leaves,
    build_segment_tree,
)
from nearlab.llm.tokenizer import vocabulary_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    WORD_VOCABULARY,
    documents,
    reference_token_ids,
    generate_prose,
)
from tests.llm.test_tokenizer import TEXTS, encoder_of

EDIT = st.tuples(st.integers(-3, 70), st.integers(-1, 20), TEXTS)


def apply_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    for start, n_deleted, inserted in edits:
        text = (
            text[: max(start, 0)] + inserted + text[max(start, 0) + max(n_deleted, 0) :]
        )
    return text


def with_edits(spark, docs_df, edits: dict):
    return docs_df.join(
        spark.createDataFrame(
            list(edits.items()), f"doc_id long, changes {EDITS_TYPE}"
        ),
        "doc_id",
        "left",
    )


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
@settings(deadline=None, max_examples=300)
@given(
    text=TEXTS,
    sessions=st.lists(st.lists(EDIT, max_size=4), max_size=4),
    leaf_segments=st.integers(1, 3),
)
def test_incremental_counts_match_full_recount_after_edits(
    name, text, sessions, leaf_segments
):
    text = f"it's a  b, {text} c\n\n d"
    (leaves,) = encode_leaves(encoder_of(name), [text], leaf_segments)
    counted_text = CountedText(text, build_segment_tree(leaves))
    for edits in sessions:
        for edit in edits:
            counted_text.edit(*edit)
        counted_text.recount(
            list(
                encode_leaves(
                    encoder_of(name), counted_text.touched_regions(), leaf_segments
                )
            )
        )
        text = apply_edits(text, edits)
        assert (counted_text.text, counted_text.n_tokens) == (
            text,
            len(reference_token_ids(text, name)),
        )


def test_persisted_trees_support_incremental_reencoding(spark, tmp_path):
    text = generate_prose(1, 100_000)
    vocab_path = vocabulary_path(WORD_VOCABULARY)
    state_df = count_tokens(documents(spark, [(1, text)]), vocab_path)
    for i, edits in enumerate(
        [[(5, 2, "x y"), (300_000, 90_000, "")], [(10**9, 0, generate_prose(2, 200))]]
    ):
        state_df.write.parquet(state_path := str(tmp_path / str(i)))
        state_df = count_tokens(
            with_edits(spark, spark.read.parquet(state_path), {1: edits}),
            vocab_path,
            "changes",
            "tree",
        )
        old_text = text
        text = apply_edits(text, edits)
        row = state_df.first()
        assert (row.text, row.n_tokens_before, row.n_tokens) == (
            text,
            len(reference_token_ids(old_text)),
            len(reference_token_ids(text)),
        )
        assert 0 < row.n_chars_reencoded < 2000


def test_reuses_tree_only_when_text_and_tokenizer_match(spark):
    text = generate_prose(1, 3)
    vocab_path = vocabulary_path(WORD_VOCABULARY)
    tree = count_tokens(documents(spark, [(1, text)]), vocab_path).first().tree
    # Overwrite the count in this single-leaf tree with a sentinel (255) to detect when the tree is reused.
    stored_df = documents(spark, [(1, text), (2, text.upper())]).withColumn(
        "tree", F.lit(tree[:-4] + b"\xff\0\0\0")
    )
    assert collect_sorted_rows(
        count_tokens(stored_df, vocab_path, trees="tree"), "n_tokens"
    ) == [(len(reference_token_ids(text)),), (255,)]
    assert (
        count_tokens(stored_df, vocabulary_path(BYTE_VOCABULARY), trees="tree")
        .filter("n_tokens = 255")
        .isEmpty()
    )


def test_handles_edge_case_texts_ids_and_edits(spark):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "one two"),
        (50, "one two"),
    ]
    edits = {
        0: [(0, 5, "new words")],
        1: [],
        3: [(0, 99, None)],
        50: [None, (None, 1, "x"), (3, None, "s")],
    }
    edited_texts = {0: "new words", 3: "", 50: "ones two"}
    docs_df = with_edits(spark, documents(spark, rows), edits)
    vocab_path = vocabulary_path(WORD_VOCABULARY)
    assert collect_sorted_rows(
        count_tokens(docs_df, vocab_path, "changes"),
        "doc_id",
        "text",
        "n_tokens_before",
        "n_tokens",
    ) == [
        (
            doc_id,
            new_text := edited_texts.get(doc_id, text or ""),
            len(reference_token_ids(text)),
            len(reference_token_ids(new_text)),
        )
        for doc_id, text in rows
    ]
    assert count_tokens(documents(spark, []), vocab_path).isEmpty()
