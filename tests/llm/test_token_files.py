from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from nearlab.llm.token_files import OrcLayout, read_token_files, write_token_files
from nearlab.llm.tokenizer import vocabulary_path
from tests.compare import collect_sorted_rows, collect_distinct_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_VOCABULARY,
    documents,
    reference_token_ids,
    generate_prose,
)

N_DOCUMENTS = 6000


def write(spark, rows, output_dir, layout=OrcLayout()):
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        vocabulary_path(WORD_VOCABULARY),
        1,
        layout,
    )
    return read_token_files(spark, str(output_dir))


def count_scanned_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Write documents with even IDs to a single multi-stripe ORC file and return the output directory."""
    output_dir = tmp_path_factory.mktemp("striped")
    rows = [(2 * i, generate_prose(i, 12)) for i in range(N_DOCUMENTS)]
    write(
        spark,
        rows,
        output_dir,
        OrcLayout(stripe_bytes=10_000, bloom_false_positives=0.001),
    )
    return output_dir


def test_round_trip_sorts_by_doc_id_across_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100_000),
        *(generate_prose(i, i) for i in range(60)),
    ]
    rows = [(None, "no id"), *enumerate(texts, -5), (2**40, "twice"), (2**40, "twice")]
    encoded = [[*reference_token_ids(text), 1] for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, encoded)
    ]
    assert collect_sorted_rows(write(spark, rows[::-1], tmp_path)) == expected

    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == encoded


def test_ids_are_run_length_encoded(spark, tmp_path):
    write(spark, [(1, "the " * 200_000)], tmp_path, OrcLayout(compression="none"))
    assert sum(file.stat().st_size for file in tmp_path.glob("tokens/*.orc")) < 10_000


def test_multi_stripe_file_is_split_across_partitions(spark, configure, striped):
    (file,) = striped.glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 3 and orc.ORCFile(file).row_index_stride == 1000
    configure({"spark.sql.files.maxPartitionBytes": file.stat().st_size // 4})
    tokens_df = read_token_files(spark, str(striped))
    assert (
        len(
            collect_distinct_values(
                tokens_df.withColumn("task", F.spark_partition_id()), "task"
            )
        )
        > 2
    )
    assert tokens_df.count() == N_DOCUMENTS


def test_point_lookups_are_pruned_by_row_index_and_bloom_filter(spark, striped, capsys):
    tokens_df = spark.read.orc(str(striped / "tokens"))
    assert 0 < count_scanned_rows(tokens_df.filter("doc_id = 5000")) <= 1000
    assert count_scanned_rows(tokens_df.filter("doc_id = 5001")) == 0
    read_token_files(spark, str(striped)).filter("doc_id = 5000").explain("formatted")
    assert "EqualTo(doc_id,5000)" in capsys.readouterr().out


def test_empty_corpus_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    assert write(spark, [], tmp_path).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, [(1, "text")], tmp_path)
