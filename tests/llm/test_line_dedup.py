import numpy as np
import pytest

from nearlab.llm import lookups
from nearlab.llm.bloom import FILTER_BYTES, may_be_duplicate, build_duplicate_filter
from nearlab.llm.line_dedup import drop_repeated_lines, find_candidate_lines
from tests.compare import collect_sorted_rows, collect_distinct_values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def brute_force(rows: list[tuple[int, str | None]]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_lines = sorted((doc_id, (text or "").split("\n")) for doc_id, text in rows)
    owners = {}
    result = []
    for doc_id, lines in doc_lines:
        retained = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or owners.setdefault(normalize(line), doc_id) == doc_id
        ]
        result.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return sorted(result)


def test_bloom_filter_detects_duplicates_within_and_across_tasks_with_few_false_positives(
    spark,
):
    hashes = np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)
    input_hashes = np.concatenate(
        [
            hashes[:500].repeat(3),
            hashes[500:],
            hashes[500:1000],
            hashes[:1].repeat(5000),
        ]
    )
    df = spark.createDataFrame(
        [(value,) for value in input_hashes.view(np.int64).tolist()], "hash long"
    )
    duplicate_filter = build_duplicate_filter(
        df, lambda batch: batch["hash"].to_numpy().view(np.uint64)
    )
    assert may_be_duplicate(duplicate_filter, hashes[:1000]).all()
    assert may_be_duplicate(duplicate_filter, hashes[1000:]).mean() < 0.01


def test_only_candidate_duplicates_are_shuffled(spark):
    unique_texts = [
        "\n".join(f"line {line} of document {i}" for line in range(40))
        for i in range(200)
    ]
    docs = documents(
        spark,
        [(i, f"shared by everyone\n{text}") for i, text in enumerate(unique_texts)],
    )
    candidates = find_candidate_lines(docs)
    assert candidates.filter("line = 0").count() == 200 and candidates.count() < 280


def test_scans_input_once_each_for_filters_candidates_and_output(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents(
        spark, [(i, f"shared by everyone\nonly in document {i}") for i in range(20)]
    )
    texts = docs.select("doc_id", "text")
    assert (
        len(drop_repeated_lines(texts.mapInArrow(count_rows, texts.schema)).collect())
        == 20
    )
    assert rows_read.value == 3 * 20


@pytest.mark.parametrize("filter_bytes", [FILTER_BYTES, 8])
def test_matches_brute_force_even_with_saturated_filter(spark, filter_bytes):
    many_lines = "\n".join(f"this is line {number}" for number in range(60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A shared line\nA shared line\nonly here, twice\nonly here, twice\n123456789\n1234567890\n\n",
        " \ta SHARED line\r\nkept\n123456789\n1234567890\na shared  line\n\u00a0a shared line",
        "ééééééééé\n😀😀😀😀😀😀😀😀😀\n😀😀😀😀😀😀😀😀😀😀\nÉCOLE NORMALE",
        "ééééééééé\n😀😀😀😀😀😀😀😀😀\n😀😀😀😀😀😀😀😀😀😀\nécole normale",
        many_lines[: len(many_lines) // 2],
        many_lines,
        *[generate_prose(1, 100_000)] * 2,
        *(f"the line of the hot source\nand that of page {i}" for i in range(600)),
    ]
    rows = [
        *enumerate(texts),
        (-1, "versions of one id"),
        (-1, "x\nversions of one id"),
        *[(900, texts[-1])] * 2,
    ]
    cleaned = drop_repeated_lines(
        documents(spark, rows[::-1]), with_counts=True, filter_bytes=filter_bytes
    )
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force(rows)


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (100, "ShuffledHashJoin")]
)
def test_shuffles_texts_only_when_dropped_lines_exceed_broadcast_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(lookups, "BROADCAST_NUMBERS", limit)
    rows = [
        (0, "a shared line"),
        (1, "a shared line\n" * 200),
        *[(2, "own\na shared line")] * 2,
        (3, None),
    ]
    cleaned = drop_repeated_lines(documents(spark, rows), with_counts=True)
    cleaned.explain()
    plan = capsys.readouterr().out
    assert join in plan and ("hashpartitioning" in plan) == (join == "ShuffledHashJoin")
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force(rows)


def test_excludes_null_ids_from_dedup_and_preserves_other_columns(spark):
    docs = documents(
        spark, [(None, "a shared line"), (1, "a shared line"), (2, "a shared line")]
    )
    cleaned = drop_repeated_lines(docs)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (None, "a shared line"),
        (1, "a shared line"),
        (2, ""),
    ]
    assert cleaned.columns == docs.columns and collect_distinct_values(
        cleaned, "n_lines"
    ) == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
