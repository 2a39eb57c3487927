from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nearlab.sources.store import Store
from tests.compare import collect_sorted_rows, collect_distinct_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    pack_token_ids,
    generate_prose,
)
from tests.llm.test_quality import junk

# Synthetic benchmark question and footer.
QUESTION = generate_prose(1000, 25)
FOOTER = generate_prose(1001, 12)
EDGE_CASE_ROWS = [
    (None, generate_prose(1, 50)),
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, generate_prose(2, 50))] * 2,
    (51, generate_prose(3, 50_000)),
    *((doc_id, generate_prose(4, 50)) for doc_id in (60, 61)),
    (70, QUESTION),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_filters_at_each_stage_packs_output_and_resumes_interrupted_run(
    spark, data_dir
):
    clean_texts = {
        doc_id: generate_prose(doc_id, 40 + 20 * doc_id) for doc_id in range(60)
    }
    texts = {
        **{doc_id: f"{text}\n{FOOTER}" for doc_id, text in clean_texts.items()},
        **{doc_id: junk(doc_id) for doc_id in range(100, 116)},
        200: clean_texts[5],
        300: f"{clean_texts[6]} and more",
        400: f"{generate_prose(400, 50)} {QUESTION}",
    }
    docs = documents(spark, list(texts.items())).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    remaining_ids = set(texts)
    store = Store(spark, f"{data_dir}/out")
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [range(100, 116), [200], [300], [400]]
    ):
        remaining_ids -= set(removed_ids)
        assert (
            collect_distinct_values(store.load(name), "doc_id") == remaining_ids
            and store.load(name).dtypes == docs.dtypes
        )
    final_texts = clean_texts | {0: texts[0]}
    expected = [(doc_id, text, len(text)) for doc_id, text in final_texts.items()]
    assert (
        collect_sorted_rows(store.load("decontamination"), "doc_id", "text", "n_chars")
        == expected
    )
    first_pieces = [
        (doc_id, pack_token_ids([*reference_token_ids(text), 0][:2048]))
        for doc_id, text in final_texts.items()
    ]
    assert (
        collect_sorted_rows(pieces.filter("piece = 0"), "doc_id", "ids") == first_pieces
    )

    Path(store.path("packing/v000001/_SUCCESS")).unlink()
    assert corpus_pipeline.run(spark, data_dir, store.folder).count() == pieces.count()
    assert [
        version.parent.name for version in Path(store.folder).glob("*/v000002")
    ] == ["packing"]
    docs.write.mode("append").parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run(spark, data_dir, store.folder)


def test_removes_near_duplicate_after_line_dedup_strips_shared_lines(spark, data_dir):
    lines = [generate_prose(seed, 30) for seed in range(12)]
    near_duplicate = [*lines[:5], f"{lines[5]} and more", *lines[6:]]
    partial_overlap = [*lines[:2], generate_prose(20, 200)]
    docs = documents(
        spark,
        [
            (i, "\n".join(doc_lines))
            for i, doc_lines in enumerate([lines, near_duplicate, partial_overlap])
        ],
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    cleaned = corpus_pipeline.deduplicate_lines(spark, docs, data_dir)
    expected = [(0, "\n".join(lines)), (1, near_duplicate[5]), (2, partial_overlap[2])]
    assert collect_sorted_rows(cleaned, "doc_id", "text") == expected
    assert (
        collect_sorted_rows(
            corpus_pipeline.deduplicate_documents(spark, cleaned, data_dir),
            "doc_id",
            "text",
        )
        == expected[::2]
    )

    unrelated_docs = documents(
        spark, [(0, "Not what the folder has."), (1, "Nor is this.")]
    )
    assert (
        corpus_pipeline.deduplicate_documents(spark, unrelated_docs, data_dir).count()
        == 2
    )


def test_rejects_modified_input_table_with_same_file_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    path = Path(data_dir, "documents.parquet")
    pq.write_table(pa.table({"doc_id": [1], "text": ["one"]}), path)
    size = path.stat().st_size
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    pq.write_table(pa.table({"doc_id": [1], "text": ["two"]}), path)
    assert path.stat().st_size == size
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_filter", {0, 1, 2}),
        ("line_dedup", {0, 1, 2, 61}),
        ("minhash_dedup", {61}),
        ("decontamination", {70}),
    ],
)
def test_filter_stage_preserves_columns_and_handles_nulls_duplicates_ties_and_empty_input(
    spark, data_dir, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, EDGE_CASE_ROWS)
    assert collect_sorted_rows(stage(spark, docs, data_dir)) == [
        row for row in collect_sorted_rows(docs) if row[0] not in dropped
    ]
    assert stage(spark, documents(spark, []), data_dir).isEmpty()


def test_packing_preserves_tokens_and_handles_nulls_duplicates_ties_and_empty_input(
    spark, data_dir
):
    encoded = [
        (doc_id, [*reference_token_ids(text), 0]) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start, pack_token_ids(ids[start : start + 2048]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    pieces = corpus_pipeline.pack(spark, documents(spark, EDGE_CASE_ROWS), data_dir)
    assert collect_sorted_rows(pieces, "doc_id", "start", "ids") == expected
    assert corpus_pipeline.pack(spark, documents(spark, []), data_dir).isEmpty()
