"""Stored Parquet tables: written in a layout for selective reads, read back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pedalcube.sources.staging import export_report


def store_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and read it back.

    A partitioned table is dealt out by ranges of the partition column and the
    sort columns, and each file is sorted: a value too large for one task gets
    several files, whose ranges do not overlap.  Spark samples the input for
    this, so it should be a stored table.  Readers that filter on the partition
    column skip the other folders.  Reading back with the written schema keeps the
    partition column's type.
    """
    spark = df.sparkSession
    if partition_by:
        keys = [partition_by, *(sort_by or [])]
        laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        laid_out.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        laid_out = df.sortWithinPartitions(*sort_by) if sort_by else df
        laid_out.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def store_for_lookup(df: DataFrame, path: str, keys: list[str], group_bytes: int = 16 << 20) -> DataFrame:
    """Store ``df`` so that a filter on ``keys`` reads few of its row groups.

    Rows are dealt out and sorted by the keys and then by all other columns, so
    that a very common key fills several files.  Parquet keeps the least and
    greatest value of each row group and page, and readers pass over those that
    cannot hold a value.
    """
    order = [*keys, *[c for c in df.columns if c not in keys]]
    laid_out = df.repartitionByRange(*order).sortWithinPartitions(*order)
    laid_out.write.mode("overwrite").option("parquet.block.size", group_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None where none was written to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return None
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def publish_report(df: DataFrame, table_path: str, export_path: str, order_by: list) -> DataFrame:
    """Store a report table, export it as sorted CSV with a header, return the stored table."""
    stored = store_table(df, table_path)
    export_report(stored, export_path, order_by)
    return stored
