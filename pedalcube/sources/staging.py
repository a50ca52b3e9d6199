"""Consolidated staging datasets as CSV, written and bulk-loaded.

The CSV dialect doubles inner quotes, quotes only where needed, keeps white
space as it is, writes a null as an empty unquoted field and an empty text
as ``""``.  Loading binds the sixteen columns by position as text and fails
on any record with another field count, even when a query reads only some
columns (CSV column pruning is switched off for that reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcube.schemas import STAGING_SCHEMA

_NULL_MARKER = "\u0000"

DIALECT = {
    "header": "true",
    "lineSep": "\n",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a DataFrame as a CSV dataset; by default a rerun replaces it.

    Each part file starts with the same header row of column names, so the
    dataset reads back with ``header`` and any number of parts.
    """
    df.write.mode(mode).options(**DIALECT, nullValue="", emptyValue='""').csv(path)


def load_staging(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Bulk-load a consolidated CSV dataset into the sixteen text columns.

    With ``multi_line``, quoted values may hold line breaks; each file is then
    read by one task, since it cannot be split at line ends.
    """
    return (
        spark.read.schema(STAGING_SCHEMA)
        .options(
            **DIALECT,
            mode="FAILFAST",
            multiLine=multi_line,
            columnPruning="false",
            enforceSchema="true",
            # An unquoted empty field comes back as the parser's null marker
            # and a quoted one as its empty value; a marker that cannot
            # occur in text keeps the two apart.
            nullValue=_NULL_MARKER,
            emptyValue="",
        )
        .csv(path)
    )


def export_report(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Export a report as comma-separated text with a header, optionally sorted.

    A sorted export is range-partitioned by Spark, so part files are in
    order and no single task has to hold the whole report.
    """
    if order_by:
        df = df.orderBy(*order_by)
    write_csv(df, path)
