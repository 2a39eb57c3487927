"""Predefined queries taking `(spark, data_dir)`. Each runs one operator over a full table and reports the results."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearlab.llm.alignment import align_tokens, score_links
from nearlab.llm.chat import rotate_perspectives, tokenize_dialogues
from nearlab.llm.decontamination import find_contamination
from nearlab.llm.embedding_dedup import find_similar_vectors
from nearlab.llm.hard_negatives import mine_hard_negatives
from nearlab.llm.html_text import extract_main_text
from nearlab.llm.line_dedup import drop_repeated_lines
from nearlab.llm.packing import tokenize_into_pieces, pack_pieces
from nearlab.llm.quality import score_quality
from nearlab.llm.sentence_pieces import decode_ids, encode_texts
from nearlab.llm.tasks import lengths_to_bounds
from nearlab.llm.text_dedup import find_near_duplicates
from nearlab.llm.token_counts import count_tokens
from nearlab.llm.token_files import read_token_files, write_token_files
from nearlab.llm.tokenizer import TOKEN_ID_DTYPE, vocabulary_path
from nearlab.sources.scratch import new_scratch_path

DOCUMENT_VOCABULARY = "word_bpe_49k.json"
# Dialogues and alignments need vocabularies that preserve case and line breaks.
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKED_END_ID, STORED_END_ID = 0, 1
ANCHOR_STEP = 100


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and `kept` flag, at 75% Jaccard similarity of 5-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count, cluster and `kept` flag, at a cosine similarity threshold of 0.95."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a hash of the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `kept` flag, from a classifier trained on the unlabelled corpus."""
    return score_quality(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 2048-token sequences, with a checksum instead of its token ids."""
    return pack_pieces(
        training_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` into pieces with the default vocabulary and add an `ids_crc32` checksum of the token ids."""
    return tokenize_into_pieces(
        docs, vocabulary_path(DOCUMENT_VOCABULARY), PACKED_END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize conversations into 4096-token windows from each speaker's perspective, with ids and a loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    vocabulary = vocabulary_path(BYTE_VOCABULARY)
    return tokenize_dialogues(rotate_perspectives(turns, vocabulary), vocabulary)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's line counts and a hash of the remaining text."""
    cleaned = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), with_counts=True
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as ORC token files, by default to a new shared scratch path, and summarize them per document."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, vocabulary_path(DOCUMENT_VOCABULARY), STORED_END_ID
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_token_files(spark, output_dir).mapInArrow(_checksum_ids, schema)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    with_edits: Callable[[DataFrame], DataFrame] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write documents with their token count trees, by default to a new shared scratch path, and count from the trees.

    `with_edits` adds an `edits` column to the stored documents. Returns each document's token count before and after
    the edits, and the number of characters that had to be re-encoded.
    """
    output_dir = output_dir or new_scratch_path(spark, "trees")
    vocabulary = vocabulary_path(DOCUMENT_VOCABULARY)
    counted = count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    counted.select("doc_id", "text", "tree").write.parquet(
        output_dir, compression="zstd"
    )
    stored_docs = spark.read.parquet(output_dir)
    docs, edits_col = (
        (with_edits(stored_docs), "edits") if with_edits else (stored_docs, None)
    )
    return count_tokens(docs, vocabulary, edits_col, trees="tree").select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_edited"),
        F.char_length("text").cast("long").alias("n_chars_edited"),
        "n_chars_reencoded",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and score the links by frequency."""
    docs = read_corpus_table(spark, data_dir, "documents")
    aligned = align_tokens(
        docs, vocabulary_path(BYTE_VOCABULARY), vocabulary_path(PIECE_MODEL)
    )
    sizes = (F.size(f"{side}_ids").cast("long").alias(f"n_{side}") for side in "ab")
    summary = aligned.select(
        "doc_id", *sizes, "n_groups", F.sha2("groups", 256).alias("digest"), "pairs"
    )
    digest = F.when(F.col("n_groups") > 0, F.col("digest")).otherwise("")
    return score_links(summary).withColumn("groups_sha256", digest).drop("digest")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (anchor, positive, hard negative) training triples from the labelled embeddings."""
    return training_triples(read_corpus_table(spark, data_dir, "embeddings"))


def training_triples(vectors: DataFrame) -> DataFrame:
    """Mine hard negatives from all `vectors`, using ids divisible by `ANCHOR_STEP` as anchors."""
    return mine_hard_negatives(vectors, F.col("vec_id") % ANCHOR_STEP == 0)


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token ids and decoded text."""
    model = vocabulary_path(PIECE_MODEL)
    return decode_ids(
        encode_texts(read_corpus_table(spark, data_dir, "documents"), model), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _checksum_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().view(TOKEN_ID_DTYPE)
        bounds = lengths_to_bounds(pc.list_value_length(batch["ids"]).to_numpy())
        checksums = pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)], pa.int64()
        )
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)
