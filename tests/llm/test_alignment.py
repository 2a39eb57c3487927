import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from nearlab.llm import lookups, queries, span_windows
from nearlab.llm.alignment import align_tokens, count_id_pairs, score_links
from nearlab.llm.token_spans import TokenizerPair
from nearlab.llm.tokenizer import vocabulary_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    PIECE_MODEL,
    WORD_VOCABULARY,
    documents,
    library_pieces,
    generate_prose,
    with_conflicting_columns,
)

CHARACTERS = "aZ1'.;,!<|> \n\t\r\x00\x85\xa0é▁\u0301\u2003語𠜎😀\ufffd"
PIECES = [*CHARACTERS, "'s", "  ", "the", "<|endoftext|>", "<s>", "<0x41>"]
TEXTS = st.one_of(
    st.lists(st.sampled_from(PIECES), max_size=20).map("".join), st.text(max_size=20)
)


@cache
def byte_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def byte_of() -> dict[str, int]:
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable_bytes = [ord(char) for char in alphabet if ord(char) < 256]
    return dict(
        zip(alphabet, printable_bytes + sorted(set(range(256)) - set(printable_bytes)))
    )


@cache
def tokenizer_pair() -> TokenizerPair:
    return TokenizerPair(
        byte_tokenizer().to_str(), library_pieces().serialized_model_proto()
    )


def reference_tokens(text: str | None) -> list[list[tuple[int, bytes]]]:
    """Return (token id, bytes) pairs for both tokenizers by encoding the full text, without using spans."""
    prefixed_text = f" {text}"
    model = library_pieces()
    encoding = byte_tokenizer().encode(prefixed_text, add_special_tokens=False)
    a = [
        (token_id, bytes(map(byte_of().get, token)))
        for token_id, token in zip(encoding.ids, encoding.tokens)
    ]
    pieces = [
        (token_id, model.id_to_piece(token_id)) for token_id in model.encode(text or "")
    ]
    b = [
        (
            token_id,
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            ),
        )
        for token_id, piece in pieces
    ]
    is_lossless = text and all(
        b"".join(raw for _, raw in tokens) == prefixed_text.encode()
        for tokens in (a, b)
    )
    return [a, b] if is_lossless else [[], []]


def brute_force_alignment(text: str | None) -> dict:
    tokenizations = reference_tokens(text)
    a_ids, b_ids = ([token_id for token_id, _ in tokens] for tokens in tokenizations)
    ends = [[*accumulate(len(raw) for _, raw in tokens)] for tokens in tokenizations]
    links = sorted(
        set(
            zip(
                *(
                    [i for i, (_, raw) in enumerate(tokens) for _ in raw]
                    for tokens in tokenizations
                )
            )
        )
    )
    group_ids = accumulate(
        a != prev_a and b != prev_b
        for (prev_a, prev_b), (a, b) in pairwise([(-1, -1), *links])
    )
    groups = [
        [link for _, link in run]
        for _, run in groupby(zip(group_ids, links), lambda pair: pair[0])
    ]
    serialized_groups = (
        "|".join(
            ",".join(str(ids[i]) for i in sorted(set(positions)))
            for ids, positions in zip((a_ids, b_ids), zip(*group))
        )
        for group in groups
    )
    return {
        "a_ids": a_ids,
        "a_ends": ends[0],
        "b_ids": b_ids,
        "b_ends": ends[1],
        "link_a": [a for a, _ in links],
        "link_b": [b for _, b in links],
        "n_groups": len(groups),
        "groups": ";".join(serialized_groups),
        "pairs": sorted(
            (*pair, n)
            for pair, n in Counter((a_ids[a], b_ids[b]) for a, b in links).items()
        ),
    }


def brute_force_report(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    alignments = [(doc_id, brute_force_alignment(text)) for doc_id, text in rows]
    counts = Counter((a, b) for _, doc in alignments for a, b, _ in doc["pairs"])
    max_counts = {a: n for (a, _), n in reversed(counts.most_common())}
    return [
        (
            doc_id,
            len(doc["a_ids"]),
            len(doc["b_ids"]),
            doc["n_groups"],
            len(doc["link_a"]),
            sum(n for a, b, n in doc["pairs"] if counts[a, b] == max_counts[a]),
            sum(n * counts[a, b] for a, b, n in doc["pairs"]),
            doc["groups"] and hashlib.sha256(doc["groups"].encode()).hexdigest(),
        )
        for doc_id, doc in alignments
    ]


def aligned(spark, rows):
    return align_tokens(
        documents(spark, rows),
        vocabulary_path(BYTE_VOCABULARY),
        vocabulary_path(PIECE_MODEL),
    )


def assert_spans_match_reference(texts: list[str]) -> None:
    for i, tokens in enumerate(
        tokenizer_pair().encode(pa.array(["skipped", *texts], pa.string())[1:])
    ):
        expected = [reference_tokens(text)[i] for text in texts]
        assert tokens.ids.tolist() == [
            token_id for doc_tokens in expected for token_id, _ in doc_tokens
        ]
        assert tokens.ends.tolist() == [
            *accumulate(len(raw) for doc_tokens in expected for _, raw in doc_tokens)
        ]
        assert tokens.bounds.tolist() == [0, *accumulate(map(len, expected))]


@settings(deadline=None, max_examples=600)
@given(texts=st.lists(TEXTS, max_size=4))
def test_segment_spans_match_full_text_tokenization(texts):
    assert_spans_match_reference(texts)


@pytest.mark.parametrize(
    "pieces",
    [
        " ",
        "a",
        "-",
        "0",
        "ha",
        " \n\t",
        "acgt",
        "aZ19+/",
        "語言𠜎😀é",
        ["'", "s", "ll", "'re", "x"],
        ["the", "ing", "=("],
    ],
)
def test_windowed_tokenization_of_long_runs_matches_reference(monkeypatch, pieces):
    monkeypatch.setattr(span_windows, "WINDOW_BYTES", 512)
    random_texts = [
        "".join(random.Random(seed).choices(pieces, k=4000 + seed)) for seed in range(5)
    ]
    assert_spans_match_reference(
        [
            "short",
            *random_texts,
            f"x{''.join(pieces) * 1501} and on",
            f"{random_texts[0]}▁",
        ]
    )


def test_tokenizer_input_for_blob_never_exceeds_window_size(monkeypatch):
    pair, input_sizes = tokenizer_pair(), []
    original_spans_a = pair._spans_a

    def spy_spans_a(runs: pa.Array) -> np.ndarray:
        input_sizes.append(len("".join(runs.to_pylist()).encode()))
        return original_spans_a(runs)

    monkeypatch.setattr(pair, "_spans_a", spy_spans_a)
    assert_spans_match_reference([random.Random(0).randbytes(100_000).hex()])
    assert len(input_sizes) == 4 and max(input_sizes) <= span_windows.WINDOW_BYTES


def test_windows_without_shared_token_expand_to_cover_run(monkeypatch):
    def encode_as_single_token(runs: pa.Array) -> np.ndarray:
        return np.array([[7], [0], [len(runs[0].as_py())]])

    monkeypatch.setattr(span_windows, "WINDOW_BYTES", 512)
    assert span_windows.spans_in_windows(
        encode_as_single_token, pa.array(["a" * 3000])
    ).tolist() == [[7], [0], [3000]]


def test_lossy_tokenization_does_not_affect_adjacent_texts():
    texts = ["ends with▁", "  indented", "again▁", "x\r"]
    for i, tokens in enumerate(tokenizer_pair().encode(pa.array(texts))):
        assert tokens.ids.tolist() == [
            token_id
            for text in texts[1::2]
            for token_id, _ in reference_tokens(text)[i]
        ]


def test_alignment_matches_brute_force_for_edge_case_duplicate_and_long_documents(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, "a ▁ is lost", "𠜎語é;\r\n", generate_prose(1, 30_000)]
    rows = [(None, "no id"), *enumerate(texts), *[(50, "again")] * 2]
    assert collect_sorted_rows(aligned(spark, rows)) == [
        (doc_id, *brute_force_alignment(text).values()) for doc_id, text in rows
    ]


def test_id_pairs_use_document_frequency_and_mark_all_ties_as_best(spark):
    (a_id,), b_ids = (
        [token_id for token_id, _ in tokens] for tokens in reference_tokens("42")
    )
    actual = collect_sorted_rows(
        count_id_pairs(aligned(spark, [(1, "42 42"), (2, "42"), (2, "42")]))
    )
    assert len(b_ids) == 3 and actual == [
        (a_id, b_id, 3, True) for b_id in sorted(b_ids)
    ]


@pytest.mark.parametrize("broadcast_numbers", [lookups.BROADCAST_NUMBERS, 400, 0])
def test_report_is_independent_of_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast_numbers
):
    monkeypatch.setattr(lookups, "BROADCAST_NUMBERS", broadcast_numbers)
    texts = [
        *EDGE_CASE_TEXTS,
        "▁",
        *(generate_prose(seed, 3 * seed) for seed in range(40)),
    ]
    rows = [(None, "no id"), *enumerate(texts), *[(90, generate_prose(7, 21))] * 30]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        queries.token_alignment(spark, str(tmp_path))
    ) == brute_force_report(rows)


def test_report_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    report_df = queries.token_alignment(spark, sample_dir)
    bigint_columns = [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
    ]
    assert report_df.dtypes == [
        *((name, "bigint") for name in bigint_columns),
        ("groups_sha256", "string"),
    ]
    assert collect_sorted_rows(report_df) == brute_force_report(
        [(doc["doc_id"], doc["text"]) for doc in docs]
    )


def test_scoring_preserves_extra_columns_and_handles_empty_input(spark):
    extended_df = with_conflicting_columns(
        aligned(spark, [(1, "the")]).withColumnRenamed("pairs", "own")
    )
    scored_df = score_links(extended_df.withColumn("pairs", extended_df.own))
    assert collect_sorted_rows(
        scored_df, "n_links", "n_best", "count_sum", "row", "`dotted.name`"
    ) == [(1, 1, 1, "extra", "extra")]
    assert score_links(aligned(spark, [])).isEmpty()


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="keep texts as they are"):
        align_tokens(
            documents(spark, []),
            vocabulary_path(WORD_VOCABULARY),
            vocabulary_path(PIECE_MODEL),
        )
