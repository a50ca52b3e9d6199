"""Data-quality audits of the staged records, before any typing.

These read staged text only, so they run on every load and show what the
typing and cleaning stages will meet: repeats, late rows, timestamp
spellings and missing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.functions import is_month_first, parse_trip_time, period_key
from pedalcube.functions.timestamps import is_fractional, lacks_seconds
from pedalcube.operators import materialize
from pedalcube.schemas import STAGING_COLUMNS


def row_copies(staged: DataFrame) -> DataFrame:
    """Each distinct staged row with its number of copies (nulls compare equal)."""
    return staged.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_rows(staged: DataFrame, most_broadcast: int = 1 << 22) -> DataFrame:
    """Distinct staged rows occurring at least twice, with their copies.

    Few rows repeat, so that only their hashes are exchanged at first.  The rows
    whose hash occurs again are then compared in full.  Where more than
    ``most_broadcast`` hashes repeat, too many to send to every task, all rows are.
    """
    row_hash = F.xxhash64(*STAGING_COLUMNS).alias("row_hash")
    hashes = staged.select(row_hash).groupBy("row_hash").agg(F.count(F.lit(1)).alias("rows"))
    repeated = materialize(hashes.filter(F.col("rows") >= 2).select("row_hash"))
    if repeated.count() <= most_broadcast:
        staged = staged.select(*STAGING_COLUMNS, row_hash).join(F.broadcast(repeated), "row_hash", "left_semi")
    return row_copies(staged).filter(F.col("copies") >= 2)


def file_row_counts(staged: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows and repeats.

    Rows are counted where they are read; the repeats come from the rows that
    occur more than once.
    """
    repeats = duplicate_rows(staged).select("file_name", (F.col("copies") - 1).alias("repeats"), F.lit(0).alias("rows"))
    rows = staged.groupBy("file_name").agg(F.lit(0).cast("long").alias("repeats"), F.count(F.lit(1)).alias("rows"))
    totals = rows.unionByName(repeats).groupBy("file_name").agg(F.sum("rows").alias("no_rows"), F.sum("repeats").alias("no_repeated_rows"))
    return totals.select("file_name", "no_rows", (F.col("no_rows") - F.col("no_repeated_rows")).alias("no_distinct_rows"), "no_repeated_rows")


def file_period(file_name) -> F.Column:
    """First six digits of a file name after deleting every non-digit."""
    return F.substring(F.regexp_replace(file_name, "[^0-9]", ""), 1, 6)


def late_file_rows(staged: DataFrame) -> DataFrame:
    """Rows whose start month differs from their file's month, per file and month."""
    tagged = staged.select(
        "file_name",
        file_period(F.col("file_name")).alias("file_period"),
        period_key(parse_trip_time("start_time")).alias("start_period"),
    )
    return (
        tagged.filter(F.col("start_period") != F.col("file_period"))
        .groupBy("file_name", "file_period", "start_period")
        .agg(F.count(F.lit(1)).alias("no_rows"))
    )


def timestamp_format_mix(staged: DataFrame) -> DataFrame:
    """Per file: how many start times use each spelling."""
    t = F.col("start_time")
    mf = is_month_first(t)
    return staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("no_rows"),
        F.count_if(mf).alias("month_first"),
        F.count_if(~mf).alias("year_first"),
        F.count_if(is_fractional(t)).alias("fractional"),
        F.count_if(lacks_seconds(t)).alias("no_seconds"),
    )


def staging_null_profile(staged: DataFrame) -> DataFrame:
    """Per staging column: real nulls, ``NULL`` texts and blank values.

    One aggregate pass computes all counts; the one-row result is then
    unrolled into a row per column.
    """
    aggs = []
    for c in STAGING_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(v == "NULL").alias(f"{c}__null_texts"),
            F.count_if(v.rlike(r"(?U)^\s*$")).alias(f"{c}__blanks"),
        ]
    wide = staged.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__null_texts").alias("null_texts"),
                        F.col(f"{c}__blanks").alias("blanks"),
                    )
                    for c in STAGING_COLUMNS
                ]
            )
        )
    )
