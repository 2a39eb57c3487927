"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import struct
import zlib
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nearlab.llm.tokenizer import vocabulary_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 42,  isn't IT?\n\n  Yes... <|endoftext|> no!",
    "ÉCOLE école e\u0301cole \u0301 İstanbul ΟΔΟΣ, straße",
    "no\u00a0 break\u2003 \u3000 and \x85 \x00 \x1c \x7f \x01 controls",
    "日本語のテキスト。😀😀 emoji",
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    a b ballot block centre component component_id copies count doc edits found id ids kept key length line lost
    n_chars_reencoded n_dropped n_hit n_lines n_links n_shingles n_tokens n_words offset part perspective piece pool
    quality_score row row_index sequence_id serial shard signature slab spans speaker start tree version _salt
    a_ids anchor_id count_sum groups is_anchor n_best pairs rank row_block score section window windows
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas vu pel dor shi ban que zo fi nu gar".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that with".split())
        return "".join(rng.choices(syllables, k=rng.randint(2, 3))) + rng.choice(
            ["", "", "", "", "", "", ",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to test for name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def library_pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))


def reference_token_ids(text: str | None, name: str = WORD_VOCABULARY) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(token_ids))


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
