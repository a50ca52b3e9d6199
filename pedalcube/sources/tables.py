"""Reading the stored input tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A short text that changes with the files of a table: their names, lengths and times.

    Only the listing is read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{tables_dir.rstrip('/')}/{name}.parquet")
    listed = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.count(F.lit(1))).first()
    return f"{(listed[0] or 0) % 2**64:016x}{listed[1]:x}"
