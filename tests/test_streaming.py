"""Each streaming job receives its input in batches, out of event-time order, and is restarted between batches.

The first restart simulates a crash: the batch is written but not committed to the checkpoint, so it must be replayed.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nearlab import cli
from nearlab.operators.classify import Classifier
from nearlab.operators.outliers import Fences
from nearlab.protocol import FEATURES
from nearlab.queries import streams, streams_sql
from nearlab.queries.inputs import read_labelled_specimens
from nearlab.sources.scratch import get_checkpoint_dir
from nearlab.sources.tables import read_table, stream_table
from nearlab.streaming import files, labels, monitors, scoring, searches
from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.odd_tables import CONTROL_ID

N_INPUT_BATCHES = 3


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def deliver(spark, odd_dir, landing):
    """Provide a function that writes one batch of a table to the landing directory and returns the table's stream."""

    def write_batch(table: str, batch_index: int):
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        table_dir = landing / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(rows[batch_index::N_INPUT_BATCHES], table_dir / ".arriving")
        (table_dir / ".arriving").rename(table_dir / f"{batch_index}.parquet")
        return stream_table(spark, str(landing), table)

    return write_batch


def run_with_restarts(store, start_job) -> None:
    initial_checkpoints = set(Path(get_checkpoint_dir(store.spark)).glob("*/rdd-*"))
    for batch_index in range(N_INPUT_BATCHES):
        start_job(batch_index).awaitTermination()
        assert (
            set(Path(get_checkpoint_dir(store.spark)).glob("*/rdd-*"))
            <= initial_checkpoints
        ), "a batch left a checkpoint behind"
        if batch_index == 0:
            for commit_file in Path(store.path("progress/commits")).iterdir():
                commit_file.unlink()
    assert list(
        Path(store.folder).glob("*/part-*1/v000002/_SUCCESS")
    ), "the first batch was not replayed"


@pytest.mark.parametrize(
    ("job", "source", "table", "statement"),
    [
        (
            monitors.audit_daily,
            "intake_rows",
            monitors.DAILY_AUDIT,
            streams_sql.STREAM_DAILY_AUDIT,
        ),
        (
            monitors.watch_repeated_ids,
            "intake_rows",
            monitors.REPEATED_IDS,
            streams_sql.STREAM_DUPLICATE_KEYS,
        ),
        (
            monitors.track_bounds,
            "intake_rows",
            monitors.BOUNDS,
            streams_sql.STREAM_SCALER_BOUNDS,
        ),
        (
            searches.follow_searches,
            "tuning_log",
            searches.LEADERS,
            streams_sql.STREAM_LEADERBOARD,
        ),
    ],
    ids=["daily audit", "repeated ids", "bounds", "leaders"],
)
def test_streaming_aggregates_match_reference_sql(
    odd_dir, store, deliver, job, source, table, statement
):
    run_with_restarts(
        store, lambda batch_index: job(deliver(source, batch_index), store)
    )
    assert_same_table(table.read(store).toArrow(), run_sql(statement, odd_dir))


def test_running_job_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, store, deliver
):
    original_conf = spark.conf.getAll
    query = monitors.watch_repeated_ids(
        deliver("intake_rows", 0), store, every="1 second"
    )
    try:
        query.processAllAvailable()
        deliver("intake_rows", 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(store.parts(monitors.REPEATED_IDS.name)) == 2
    assert any(
        "rocksdb" in name
        for name in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_streaming_query_resumes_from_store(odd_dir, store, deliver, landing):
    for batch_index in range(N_INPUT_BATCHES):
        deliver("intake_rows", batch_index)
        cli.main(
            [
                "query",
                "streams.stream_scaler_bounds",
                str(landing),
                "--store",
                store.folder,
            ]
        )
    assert len(store.parts(monitors.BOUNDS.name)) == N_INPUT_BATCHES
    assert_same_table(
        monitors.BOUNDS.read(store).toArrow(),
        run_sql(streams_sql.STREAM_SCALER_BOUNDS, odd_dir),
    )


def test_each_file_is_ingested_exactly_once(odd_dir, store, landing):
    uploads = pq.read_table(f"{odd_dir}/csv_uploads.parquet").to_pylist()

    def start_job(batch_index: int):
        for upload in uploads[batch_index::N_INPUT_BATCHES]:
            (landing / f"upload_id={upload['upload_id']}.csv").write_bytes(
                (upload["csv_text"] or "\n").encode()
            )
        return files.ingest_arriving_files(str(landing), store)

    run_with_restarts(store, start_job)
    ingestion_log_df = files.INGESTION_LOG.read(store)
    assert_same_table(
        ingestion_log_df.toArrow(), run_sql(streams_sql.STREAM_CSV_INGEST, odd_dir)
    )
    stored_counts = (
        files.TYPED.read(store).count(),
        files.MALFORMED.read(store).count(),
    )
    assert collect_sorted_rows(
        ingestion_log_df.agg(F.sum("n_records"), F.sum("n_quarantined"))
    ) == [stored_counts]


def test_each_request_passes_or_is_quarantined_exactly_once(
    spark, odd_dir, store, deliver
):
    fences = Fences.independent(read_table(spark, odd_dir, "specimens"), FEATURES)
    run_with_restarts(
        store,
        lambda batch_index: scoring.validate_requests(
            deliver("scan_requests", batch_index), fences, store
        ),
    )
    passed_df = scoring.PASSED.read(store)
    quarantined_df = scoring.QUARANTINE.read(store)
    failures_df = quarantined_df.select("request_id", F.inline("failures"))
    assert_same_table(
        failures_df.toArrow(), run_sql(streams_sql.STREAM_FENCE_SCREEN, odd_dir)
    )
    request_ids_df = (
        read_table(spark, odd_dir, "scan_requests").select("request_id").distinct()
    )
    assert sorted(
        collect_sorted_rows(passed_df, "request_id")
        + collect_sorted_rows(quarantined_df, "request_id")
    ) == collect_sorted_rows(request_ids_df)


def test_each_request_is_scored_exactly_once(spark, odd_dir, store, deliver):
    classifier = Classifier(read_labelled_specimens(spark, odd_dir))

    def start_job(batch_index: int):
        return scoring.classify_requests(
            deliver("scan_requests", batch_index), classifier, len(FEATURES), store
        )

    run_with_restarts(store, start_job)
    assert_same_table(
        scoring.ANSWERS.read(store).toArrow(),
        run_sql(streams_sql.STREAM_KNN_SCORING, odd_dir),
    )


def test_stream_stream_join_matches_regardless_of_arrival_order(
    spark, odd_dir, store, deliver, landing
):
    def start_job(batch_index: int):
        requests_df = deliver("scan_requests", batch_index)
        reports_df = deliver("pathology_reports", batch_index)
        snapshot_dfs = (
            read_table(spark, str(landing), table)
            for table in ("scan_requests", "pathology_reports")
        )
        return labels.join_requests_with_reports(
            requests_df, reports_df, labels.busy_patients(*snapshot_dfs), store
        )

    run_with_restarts(store, start_job)
    assert (CONTROL_ID,) in collect_sorted_rows(
        store.load("busy_patients").dropna(), "id"
    )
    assert_same_table(
        labels.PAIRS.read(store).toArrow(),
        run_sql(streams_sql.STREAM_ATTACH_LABELS, odd_dir),
    )


def test_explicit_hot_key_is_salted_when_stream_starts_empty(spark, store, landing):
    for table in ("scan_requests", "pathology_reports"):
        (landing / f"{table}.parquet").mkdir()
    assert streams.stream_attach_labels(
        spark, str(landing), store.folder, busy_ids=[7]
    ).isEmpty()

    for table, key_prefix, time_prefix in [
        ("scan_requests", "request", "requested"),
        ("pathology_reports", "report", "reported"),
    ]:
        columns = [
            f"id AS {key_prefix}_id",
            "7L AS id",
            "'M' AS diagnosis",
            f"timestamp_ntz '2025-03-01' AS {time_prefix}_at",
        ]
        spark.range(40).selectExpr(*columns).write.mode("append").parquet(
            f"{landing}/{table}.parquet"
        )
    pairs_df = streams.stream_attach_labels(spark, str(landing), store.folder)
    rows_per_task = collect_sorted_rows(
        pairs_df.groupBy(F.input_file_name()).count(), "count"
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 1600 and max(
        rows_per_task
    ) < (800,)


def test_late_arriving_older_report_does_not_overwrite_label(
    spark, odd_dir, store, deliver
):
    specimens_df = read_table(spark, odd_dir, "specimens")
    run_with_restarts(
        store,
        lambda batch_index: labels.upsert_latest_labels(
            specimens_df, deliver("pathology_reports", batch_index), store
        ),
    )
    assert_same_table(
        labels.CURRENT_LABELS.read(store).toArrow(),
        run_sql(streams_sql.STREAM_LABEL_UPSERT, odd_dir),
    )
