import random
import re

import numpy as np
import pyarrow as pa
import pytest

from nearlab.llm.automaton import SEPARATOR_ID, Automaton
from nearlab.llm.decontamination import (
    BENCHMARK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic benchmark items.
QUESTION = generate_prose(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (10, "Answer: forty-two"),
    (9, " ".join(QUESTION.split()[15:]) + " and so on"),
    (2, "Où est l'été?"),
    (None, "nameless item"),
    (3, "la la"),
    (4, "?!"),
    (5, None),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"😀 é {QUESTION.upper().replace(' ', ' -\n')} tail",
    " ".join(QUESTION.split()[:9]),
    "x " + " ".join(QUESTION.split()[3:13]),
    "ANSWER forty_two; où est l été, nameless item la la la",
    "reanswer forty two, answer forty twos, OÙ est l'été",
    f"{generate_prose(2, 100_000)} {QUESTION}",
]


def extract_word_spans(text: str | None) -> list[tuple[str, int, int]]:
    lowercased = (text or "").encode().lower().decode()
    return [
        (word[0], *word.span())
        for word in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    ]


def brute_force(text: str | None) -> tuple:
    word_spans = extract_word_spans(text)
    words = [word for word, _, _ in word_spans]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = [word for word, _, _ in extract_word_spans(item_text)]
        ngrams = {
            tuple(item_words[i : i + 10]) for i in range(max(len(item_words) - 9, 1))
        }
        ngram_size = min(len(item_words), 10)
        for i in range(len(words) if item_words else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    runs = zip(
        sorted(i for i in hit_positions if i - 1 not in hit_positions),
        sorted(i for i in hit_positions if i + 1 not in hit_positions),
    )
    spans = [
        (first, last + 1, word_spans[first][1], word_spans[last][2])
        for first, last in runs
    ]
    return len(words), len(hit_positions), sorted(item_ids - {None}), spans


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.mark.parametrize("benchmark_bytes", [BENCHMARK_BYTES, 150])
def test_hits_items_and_spans_match_brute_force(spark, benchmark, benchmark_bytes):
    rows = [
        (None, QUESTION),
        *enumerate(TEXTS),
        (99, ""),
        (99, QUESTION),
        (99, QUESTION),
    ]
    docs_df = documents(spark, rows)
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    assert (
        collect_sorted_rows(
            find_contamination(docs_df, benchmark, benchmark_bytes=benchmark_bytes)
        )
        == expected
    )

    clean_df = drop_contaminated(docs_df, benchmark, benchmark_bytes=benchmark_bytes)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id, _, n_hit, _, _ in expected if not n_hit
    ]


@pytest.mark.parametrize("window", [1, 2, 4, 10])
def test_automaton_finds_all_overlapping_patterns(window):
    rng = random.Random(window)
    for n_ids in [1, 2, 3, 6] * 8:
        texts = [
            list(range(n_ids)),
            *(
                rng.choices(range(n_ids), k=rng.choice([0, 3, 7, 12, 40]))
                for _ in range(6)
            ),
        ]
        stream = [
            word
            for _ in range(25)
            for word in [
                *rng.choice(texts)[rng.randrange(3) :],
                rng.randrange(SEPARATOR_ID, 1),
            ]
        ]
        automaton = Automaton.build(
            np.array(sum(texts, []), np.int32), np.array(list(map(len, texts))), window
        )
        matches = zip(*automaton.matches(np.array(stream)))
        actual = [
            (start, end, automaton.texts_with(pattern).tolist())
            for start, end, pattern in matches
        ]
        patterns = [
            [text[i : i + window] for i in range(max(len(text) - window + 1, 1))]
            for text in texts
        ]
        spans = [
            (start, end)
            for end in range(len(stream) + 1)
            for start in range(max(end - window, 0), end)
        ]
        candidates = [
            (
                *span,
                [
                    i
                    for i, text_patterns in enumerate(patterns)
                    if stream[slice(*span)] in text_patterns
                ],
            )
            for span in spans
        ]
        assert sorted(actual) == sorted(match for match in candidates if match[2])


def test_20mb_benchmark_scans_corpus_once_without_shuffle(spark, tmp_path, capsys):
    words = np.array(generate_prose(0, 50_000).split(), object)
    items = [
        " ".join(item_words)
        for item_words in words[
            np.random.default_rng(0).integers(len(words), size=(60_000, 55))
        ]
    ]
    assert sum(map(len, items)) > 20 * 10**6
    benchmark_df = spark.createDataFrame(
        pa.table({"item_id": range(len(items)), "text": items})
    )
    excerpts = [
        (i, f"x y {' '.join(items[i].split()[i % 30 :][: 9 + i % 3])} z")
        for i in range(0, 60_000, 601)
    ]
    documents(spark, excerpts).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")

    contamination_df = find_contamination(docs_df, benchmark_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    expected = [(i, 9 + i % 3, [i]) if i % 3 else (i, 0, []) for i, _ in excerpts]
    assert (
        collect_sorted_rows(contamination_df, "doc_id", "n_hit", "item_ids") == expected
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (i,) for i, n_hit, _ in expected if not n_hit
    ]
    for result_df in (contamination_df, clean_df):
        result_df.explain()
        plan = capsys.readouterr().out
        assert (
            plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
            and "Exchange" not in plan
        )


def test_span_offsets_index_original_text(spark, benchmark):
    text = "😀 Très bien... ANSWER:\n  Forty–two? No: answer (FORTY-TWO)!"
    (span,) = find_contamination(documents(spark, [(1, text)]), benchmark).first().spans
    assert text[span.start : span.end] == "answer (FORTY-TWO"


def test_documents_are_scanned_once_and_not_shuffled(spark, benchmark, capsys):
    find_contamination(documents(spark, [(1, "x")]), benchmark).filter(
        "n_hit > 0"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_benchmark_and_empty_corpus(spark, benchmark):
    assert collect_sorted_rows(
        find_contamination(documents(spark, [(1, QUESTION)]), benchmark.limit(0))
    ) == [(1, 30, 0, [], [])]
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
