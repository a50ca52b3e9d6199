"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcube.operators.ids import assign_row_ids
from pedalcube.session import ensure_checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder.

    The folder is removed when the session's JVM ends.
    """
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of a query as soon as the query is done."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return it read back.

    It cuts the lineage, so that a lost executor costs no earlier step, and it
    fixes values that a second evaluation could give otherwise, such as row ids.
    The shuffle files behind the table go once it is written.
    """
    path = shared_path(df.sparkSession, name)
    with dropping_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filtered_by_row(documents: DataFrame, kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``documents`` that ``kept`` returns, each judged by itself.

    ``kept`` tells rows apart by doc_id.  Where doc_ids repeat, it gets a number in
    its place that grows with it, and the rows have their own doc_id back afterwards.
    """
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return kept(documents)
    columns = documents.columns
    numbered = assign_row_ids(documents, [F.col("doc_id").asc_nulls_first()], "number_of_row")
    numbered = numbered.withColumn("own_doc_id", F.col("doc_id")).withColumn("doc_id", F.col("number_of_row"))
    return kept(numbered).withColumn("doc_id", F.col("own_doc_id")).select(columns)
