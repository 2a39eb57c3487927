"""Streaming ingestion of CSV files."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearlab.operators.features import get_invalid_record_reason
from nearlab.plans.ingest import text_records, typed_records
from nearlab.protocol import FEATURES
from nearlab.session import unless_set
from nearlab.sources.csv_files import CsvFiles, read_lines
from nearlab.sources.scratch import cached, get_target_parallelism
from nearlab.sources.store import Store
from nearlab.sources.tables import create_file_stream_reader
from nearlab.streaming.runner import start
from nearlab.streaming.tables import AppendTable

TYPED = AppendTable("typed")
MALFORMED = AppendTable("malformed")
INGESTION_LOG = AppendTable(
    "ledger",
    "upload_id bigint, n_records bigint, n_quarantined bigint, n_usable bigint",
)


def ingest_arriving_files(
    csv_folder: str,
    store: Store,
    features: Sequence[str] = FEATURES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each new file's records to `TYPED` or `MALFORMED`, and then its counts to `INGESTION_LOG`.

    Each file is read only once, so it must appear atomically: write it under a dot-prefixed name, then rename it.
    """
    is_valid = get_invalid_record_reason("id", "diagnosis", features).isNull()
    outcome = F.col("outcome")

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        with ExitStack() as cache_stack:
            write_tables(
                CsvFiles(lines, keep=lambda df: cache_stack.enter_context(cached(df))),
                batch_id,
            )

    def write_tables(files: CsvFiles, batch_id: int) -> None:
        typed = TYPED.write(
            store, typed_records(text_records(files, features), features), batch_id
        )
        malformed = MALFORMED.write(store, files.malformed(), batch_id)
        upload_counts = (
            typed.select(
                "upload_id",
                F.when(is_valid, "usable").otherwise("unusable").alias("outcome"),
            )
            .union(malformed.select("upload_id", F.lit("malformed")))
            .union(files.headers().select("upload_id", F.lit("seen")))
            .groupBy("upload_id")
            .agg(
                F.count_if(outcome.isin("usable", "unusable")).alias("n_records"),
                F.count_if(outcome == "malformed").alias("n_quarantined"),
                F.count_if(outcome == "usable").alias("n_usable"),
            )
        )
        INGESTION_LOG.write(store, upload_counts, batch_id)

    return start(
        read_lines(create_file_stream_reader(store.spark), csv_folder),
        store,
        write_batch,
        "append",
        trigger_interval,
    )


def ingest_backlog(
    csv_folder: str, store: Store, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Run `ingest_arriving_files` until all available files are processed, and return the ingestion log."""
    # By default Spark runs one listing task per new file, which takes longer than loading a small file.
    with unless_set(
        store.spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_target_parallelism(
                store.spark
            )
        },
    ):
        ingest_arriving_files(csv_folder, store, features).awaitTermination()
    return INGESTION_LOG.read(store)
