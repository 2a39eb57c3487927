"""ORC storage for a tokenized corpus, supporting stripe-level reads and point lookups by document id.

`<path>/tokens` has one row per document, sorted by ascending id within and across files. ORC stores the ids with
integer run-length encoding and keeps a row index and a Bloom filter on `doc_id`. `<path>/shards` has one row per file
with its global token offset. It is written last, so its absence indicates an incomplete write.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearlab.llm.tasks import select_id_and_text, iter_chunks
from nearlab.llm.tokenizer import broadcast_encoder

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Stripes are read in parallel; lookups scan only candidate row groups of `index_rows` rows."""

    stripe_bytes: int = 16 * 2**20
    index_rows: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # This format version uses the more compact RLEv2 integer encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode documents (`doc_id`, `text`), append `eos_id` to each, and write them to `path`. Fails if output exists.

    Writes at most one file per shuffle partition. Null or empty text produces only the EOS token, and texts are never
    truncated. Null ids sort first. Rows with duplicate ids are all kept, ordered by a hash of their text. Empty input
    produces a dataset that reads back as empty.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in iter_chunks(batches):
            ids, bounds = encoder.get().encode(batch["text"]).closed_with(eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": token_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.ListArray.from_arrays(
                        bounds.astype(np.int32), ids.view(np.int32)
                    ),
                }
            )
            token_offset += len(ids)

    # Sort before encoding because the texts are smaller than their token ids.
    sorted_df = (
        select_id_and_text(docs)
        .orderBy("doc_id", F.xxhash64("text"))
        .withColumn("shard", F.spark_partition_id())
    )
    sorted_df.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")
    _build_shard_index(_read_stored_tokens(spark, path)).write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for each stored document.

    Large files are split across tasks at stripe boundaries. Filters on `doc_id` are pushed down to the ORC reader,
    which uses statistics and Bloom filters to skip files, stripes and row groups.
    """
    shards_df = (
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards").select("shard", "start")
    )
    # The shard index is safe to broadcast: it has one row per write task, regardless of corpus size.
    joined_df = _read_stored_tokens(spark, path).join(F.broadcast(shards_df), "shard")
    return joined_df.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _build_shard_index(tokens_df: DataFrame) -> DataFrame:
    shard_stats_df = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shard_stats_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )
