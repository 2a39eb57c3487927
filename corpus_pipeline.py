"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the last
preserve their input columns, including extra ones. Empty input yields empty output at every stage, and texts are never
truncated. Documents are identified by id: rows that share an id are not deduplicated against each other.

Usage: `spark-submit corpus_pipeline.py <input tables folder> <output folder>`.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.llm.decontamination import drop_contaminated
from nearlab.llm.line_dedup import drop_repeated_lines
from nearlab.llm.lookups import materialize_lookup
from nearlab.llm.packing import pack_pieces
from nearlab.llm.quality import drop_low_quality
from nearlab.llm.queries import read_corpus_table, training_pieces
from nearlab.llm.tasks import select_id_and_text
from nearlab.llm.text_dedup import drop_near_duplicates
from nearlab.operators.joins import never_broadcast
from nearlab.session import build_session
from nearlab.sources.digests import folder_digest
from nearlab.sources.folders import glob_paths
from nearlab.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier fitted on this corpus, including null and blank ones."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines already seen in an earlier document, update `n_chars`, and drop documents left blank."""
    cleaned = drop_repeated_lines(docs).filter(F.col("text").rlike(r"\S"))
    return (
        cleaned.withColumn("n_chars", F.char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, including all rows with that id.

    Line deduplication has already removed the lines that a near duplicate shares with its original, so documents are
    also compared by their text in the source `documents` table. Null or blank texts and rows without an id are kept.
    """
    return drop_near_duplicates(
        docs, versions=_find_original_texts_of_trimmed_docs(spark, docs, sf_dir)
    )


def _find_original_texts_of_trimmed_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame | None:
    """Return the source text of each non-blank document that has had lines removed and none added."""
    if not glob_paths(spark, f"{sf_dir}/documents.parquet"):
        return None
    source_docs = select_id_and_text(read_corpus_table(spark, sf_dir, "documents"))
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.hash(line))
    current_docs = (
        select_id_and_text(docs)
        .filter(F.col("text").rlike(r"\S"))
        .select("doc_id", line_hashes.alias("now"))
    )
    trimmed_ids = (
        current_docs.join(
            never_broadcast(source_docs.select("doc_id", line_hashes.alias("before"))),
            "doc_id",
        )
        .filter(
            (F.size("now") < F.size("before"))
            & (F.size(F.array_except("now", "before")) == 0)
        )
        .select("doc_id")
    )
    return source_docs.join(materialize_lookup(trimmed_ids), "doc_id", "left_semi")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the `benchmark` table in `sf_dir`. Null and blank texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, split into pieces that are assigned positions in training sequences.

    Use `nearlab.llm.packing.assemble_sequences` to build full sequences from these rows. A null text yields only the
    end token id, and duplicate rows are packed once per occurrence.
    """
    return pack_pieces(training_pieces(docs))


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the output of the final stage.

    Each stage writes a Parquet table named after it, in `output` or a new shared folder, and the next stage reads that
    table. Rerunning with the same `output` and input tables resumes an interrupted run, skipping completed stages.
    The output folder is rejected if the content of an input table has changed since that run.
    """
    store = Store.at(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    if output:
        store.reserve(
            tables=[
                folder_digest(spark, f"{sf_dir}/{name}.parquet")
                for name in ("documents", "benchmark")
            ]
        )
    for name, stage in STAGES:
        docs = store.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's table")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
