"""Tests for multiline CSV records. All test files, including the corrupted ones, are synthetic."""

import csv
import io
import re
from random import Random

import pandas as pd
import pytest

from nearlab import cli
from nearlab.plans.study import Study
from nearlab.sources.csv_table import read_csv
from tests.compare import collect_sorted_rows

CELL_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'
VALID_RECORD_PATTERN = re.compile(f"{CELL_PATTERN}(?:,{CELL_PATTERN})*")


def parse_records_sequentially(
    lines: list[str], max_record_lines: int
) -> list[tuple[int, str, bool]]:
    """Return each record's starting line number, its text, and whether its quoting is valid."""
    records, line_idx = [], 0
    while line_idx < len(lines):
        candidates = (
            "\n".join(lines[line_idx : line_idx + n])
            for n in range(1, max_record_lines + 1)
        )
        text = next(filter(VALID_RECORD_PATTERN.fullmatch, candidates), lines[line_idx])
        if text:
            records.append(
                (line_idx + 1, text, bool(VALID_RECORD_PATTERN.fullmatch(text)))
            )
        line_idx += text.count("\n") + 1
    return records


def test_multiline_records_match_pandas(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,note,f1\n1,"sent twice,\n\nsee ""2""",1.5\n2,plain,2\n3,"x\n4,y,9",3\n'
    )
    df = read_csv(spark, tmp_path, record_lines=10)
    expected_pdf = pd.read_csv(tmp_path / "a.csv")
    assert collect_sorted_rows(df, *expected_pdf.columns) == list(
        expected_pdf.itertuples(index=False)
    )
    assert collect_sorted_rows(df, "line_no", "fault") == [
        (2, None),
        (5, None),
        (6, None),
    ]


def test_cli_ingests_multiline_records_and_quarantines_only_truncated_line(
    tmp_path, store
):
    (tmp_path / "a.csv").write_text(
        'id,"lab\nnote",diagnosis,f1\n1,"cut off\n2,,B,2\n3,"two\nlines",M,3\n'
    )
    cli.main(["ingest", f"{tmp_path}/a.csv", store.folder, "--record-lines", "10"])
    assert collect_sorted_rows(
        store.load("typed"), "line_no", "id", "diagnosis", "f1"
    ) == [(4, 2, "B", 2.0), (5, 3, "M", 3.0)]
    assert collect_sorted_rows(
        store.load("malformed"), "line_no", "text", "reason"
    ) == [(3, '1,"cut off', "faulty_quoting")]
