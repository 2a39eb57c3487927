"""Tests for the digests a job's store uses to detect changed input files. All test files are synthetic."""

import os

import pytest
from nearlab.sources.digests import folder_digest

LINES = ["id,diagnosis,f01", *(f"{i},M,{i % 7}" for i in range(100, 400))]


def test_digest_depends_on_file_names_and_contents_not_location_or_partitioning(
    spark, tmp_path, configure
):
    def write_and_hash(
        dir_name: str, lines: list[str], file_name: str = "a.csv"
    ) -> str:
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / file_name).write_text("\n".join(lines))
        return folder_digest(spark, str(tmp_path / dir_name))

    original_digest = write_and_hash("original", LINES)
    swapped_lines = [*LINES[:-2], LINES[-1], LINES[-2]]
    modified_digests = [
        write_and_hash("renamed", LINES, "b.csv"),
        write_and_hash("swapped", swapped_lines),
        write_and_hash("closed", [*LINES, ""]),
    ]
    assert len({original_digest, *modified_digests}) == 4
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    assert write_and_hash("copied", LINES) == original_digest
