"""Tests for reading CSV files. All test files, including the corrupted ones, are synthetic."""

import csv
import io
from random import Random

import pytest
from pyspark.sql import functions as F
from nearlab.sources import csv_table
from nearlab.sources.csv_table import read_csv, get_majority_columns
from tests.compare import collect_sorted_rows

DIRTY_CSV = "id,diagnosis,f1,f2\n1,M,1.0,10\n2,B,2.0,20\n2,B,2.0,20\n3,B,,30\n3,M,4.0,abc\n4,X,NA,\n"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "csv").mkdir()
    return tmp_path / "csv"


def test_infers_schema_after_parsing_missing_values(spark, folder):
    (folder / "any name é.csv").write_text(DIRTY_CSV)
    df = read_csv(spark, folder).drop("upload_id", "fault", "faulty_text")
    assert df.dtypes[1:] == [
        ("id", "bigint"),
        ("diagnosis", "string"),
        ("f1", "double"),
        ("f2", "string"),
    ]
    assert collect_sorted_rows(df)[-3:] == [
        (5, 3, "B", None, "30"),
        (6, 3, "M", 4.0, "abc"),
        (7, 4, "X", None, None),
    ]


def test_merges_columns_from_all_headers(spark, folder, caplog):
    (folder / "upload_id=1.csv").write_text("id,x\n1,a")
    (folder / "upload_id=2.csv").write_text("id,x\n2,b")
    (folder / "upload_id=3.csv").write_text("id,x,y,X,,y,fault\n3,c,1.5,d,e,f,g")
    df = read_csv(spark, folder).drop("upload_id", "line_no", "fault", "faulty_text")
    assert df.columns == ["id", "x", "y", "X_2", "unnamed_4", "y_2", "fault_2"]
    assert collect_sorted_rows(df) == [
        (1, "a", *[None] * 5),
        (2, "b", *[None] * 5),
        (3, "c", 1.5, "d", "e", "f", "g"),
    ]
    assert (
        get_majority_columns(spark, folder) == ["id", "x"] and "'y', 'X'" in caplog.text
    )


def test_rejects_too_many_columns(spark, folder, monkeypatch):
    monkeypatch.setattr(csv_table, "MAX_COLUMNS", 3)
    (folder / "a.csv").write_text(DIRTY_CSV)
    with pytest.raises(ValueError, match="more than 3 columns"):
        read_csv(spark, folder)


def test_preserves_raw_text_of_malformed_lines(spark, folder):
    (folder / "a.csv").write_text('n,day\n1,2025-01-02\nmany,NA\n2,,\n"3')
    df = read_csv(spark, folder, "n int, day date").withColumn("day", F.day("day"))
    assert collect_sorted_rows(df.drop("upload_id")) == [
        (2, 1, 2, None, None),
        (3, None, None, "mistyped_cell", "many,NA"),
        (4, None, None, "too_many_cells", "2,,"),
        (5, None, None, "faulty_quoting", '"3'),
    ]
