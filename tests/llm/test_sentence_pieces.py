import hashlib
import random
import time
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearlab.llm import merges, queries
from nearlab.llm.merges import MergeTable
from nearlab.llm.sentence_pieces import (
    PieceCodec,
    PieceVocabulary,
    decode_ids,
    encode_texts,
)
from nearlab.llm.tasks import lengths_to_bounds
from nearlab.llm.tokenizer import vocabulary_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PIECE_MODEL,
    documents,
    library_pieces,
    generate_prose,
)

CHARACTERS = "aeZ1.;-=*<> \n\t\r\x00\xa0é▁\u0301語𠜎😀\ufffd"
PIECES = [*CHARACTERS, "  ", "the", "ing", "<s>", "<unk>", "<0x41>", "-" * 40, " " * 45]
TEXTS = st.one_of(
    st.lists(st.sampled_from(PIECES), max_size=40).map("".join), st.text(max_size=30)
)
# Covers unknown and control IDs, UTF-8 lead, continuation and invalid bytes, and pieces with and without a space.
TRICKY_BYTES = b" A\x80\x81\x96\xa0\xa9\xc0\xc3\xe2\xed\xf0\xfe\xff"
TRICKY_IDS = [0, 1, 2, *(3 + byte for byte in TRICKY_BYTES), 259, 272, 262, 28705]


@cache
def codec() -> PieceCodec:
    return PieceCodec(PieceVocabulary.read(vocabulary_path(PIECE_MODEL)))


def reference_bpe_merge(word: str, scores: dict[str, int]) -> list[str]:
    parts = list(word)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(parts))
        if a + b in scores
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("block_symbols", [1, 5, merges.BLOCK_SYMBOLS])
def test_batched_merges_match_sequential_bpe_with_tied_and_non_monotonic_scores(
    monkeypatch, block_symbols
):
    monkeypatch.setattr(merges, "BLOCK_SYMBOLS", block_symbols)
    rng = random.Random(0)
    candidates = [
        "".join(piece) for n in range(2, 6) for piece in product("ab", repeat=n)
    ]
    for _ in range(150):
        scores = {
            piece: rng.randrange(8)
            for piece in ["a", "b", *rng.sample(candidates, rng.randint(5, 55))]
        }
        ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        words = [
            "".join(rng.choices("ab", k=rng.randint(1, 30))) * rng.choice([1, 1, 5])
            for _ in range(6)
        ]
        words.append("a" * 70)
        symbols = np.array([ids[char] for char in "".join(words)], np.int32)
        actual, bounds = MergeTable(ids, np.array([*scores.values()])).apply(
            symbols, lengths_to_bounds(list(map(len, words)))
        )
        expected = [
            [ids[piece] for piece in reference_bpe_merge(word, scores)]
            for word in words
        ]
        assert [
            actual[start:end].tolist() for start, end in pairwise(bounds)
        ] == expected


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, max_size=5))
def test_encode_matches_sentencepiece(texts):
    actual = codec().encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert actual.to_pylist() == [library_pieces().encode(text) for text in texts]


@settings(deadline=None, max_examples=600)
@given(
    lists=st.lists(
        st.lists(
            st.one_of(st.sampled_from(TRICKY_IDS), st.integers(0, 31_999)), max_size=8
        ),
        max_size=4,
    )
)
def test_decode_matches_sentencepiece(lists):
    actual = codec().decode(pa.array([[5], *lists], pa.list_(pa.int32()))[1:])
    assert actual.to_pylist() == [
        library_pieces().decode(ids) if ids else "" for ids in lists
    ]


@pytest.mark.parametrize(
    "letters", [" ", "a", "-", "=", ".", "*", "ha", "acgt", "etaoinshr"]
)
@pytest.mark.parametrize("shuffled", [False, True])
def test_encodes_long_words_within_time_limit(letters, shuffled):
    word = "x" + (
        "".join(random.Random(0).choices(letters, k=100_000))
        if shuffled
        else letters * 20_001
    )
    encode = codec().encode
    start_time = time.process_time()
    actual = encode(pa.array([word]))
    assert time.process_time() - start_time < 10
    assert actual.to_pylist() == [library_pieces().encode(word)]


def test_rejects_model_with_text_normalisation(tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(library_pieces().serialized_model_proto())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="leaves texts as they are"):
        PieceVocabulary.read(str(tmp_path / "other.model"))


def test_edge_case_duplicate_and_long_documents_round_trip_without_shuffle(
    spark, capsys
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "again")] * 2,
        (51, generate_prose(1, 100_000)),
    ]
    model_path = vocabulary_path(PIECE_MODEL)
    decoded_df = decode_ids(
        encode_texts(documents(spark, rows), model_path), model_path
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, library_pieces().encode(text or ""), text or "")
        for doc_id, text in rows
    ]
    decoded_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert decode_ids(
        encode_texts(documents(spark, []), model_path), model_path
    ).isEmpty()


def test_decode_handles_null_arrays_and_invalid_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [272, None]),
        (4, [32_000]),
        (5, [-1]),
        (6, [1, 272, 2]),
    ]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        vocabulary_path(PIECE_MODEL),
    )
    assert [text for _, text in collect_sorted_rows(decoded_df, "doc_id", "text")] == [
        "",
        "",
        None,
        None,
        None,
        "the",
    ]


def test_sample_document_round_trips_match_sentencepiece(spark, sample_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    encoded = sorted(
        (doc["doc_id"], library_pieces().encode(doc["text"])) for doc in docs
    )
    assert collect_sorted_rows(queries.piece_round_trips(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library_pieces().decode(ids)),
        )
        for doc_id, ids in encoded
    ]
