"""Audits of staged records, on rows made up here."""

import pytest

from pedalcube.plans import audits
from pedalcube.schemas import STAGING_COLUMNS, STAGING_SCHEMA


def staged(spark, rows):
    """Staged records that differ in their first two columns and their file."""
    filler = [None] * (len(STAGING_COLUMNS) - 3)
    return spark.createDataFrame([(a, b, *filler, file) for a, b, file in rows], STAGING_SCHEMA)


ROWS = [("1", None, "f"), (None, "1", "f"), ("2", "x", "f"), ("2", "x", "f"), ("2", "x", "f"), ("2", "x", "g"), ("2", "X", "g"), ("3", None, None), ("3", None, None)]


@pytest.mark.parametrize("most_broadcast", [1 << 22, 0])
def test_duplicate_rows(spark, most_broadcast):
    found = audits.duplicate_rows(staged(spark, ROWS), most_broadcast)
    assert found.columns == [*STAGING_COLUMNS, "copies"]
    assert {(r[0], r[1], r["file_name"], r["copies"]) for r in found.collect()} == {("2", "x", "f", 3), ("3", None, None, 2)}


def test_file_row_counts(spark):
    found = {tuple(r) for r in audits.file_row_counts(staged(spark, ROWS)).collect()}
    assert found == {("f", 5, 3, 2), ("g", 2, 2, 0), (None, 2, 1, 1)}


@pytest.mark.parametrize("audit", [audits.duplicate_rows, audits.file_row_counts])
def test_only_repeated_rows_are_exchanged_whole(spark, audit):
    plan = audit(staged(spark, ROWS))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "broadcast" in plan
