"""Intermediate tables, stored where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pedalcube.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Store a DataFrame as Parquet under the session's checkpoint folder and read it back.

    Later steps read only the columns and row groups they need, a lost executor
    never forces a recomputation, and Spark knows the table's size when it picks
    a join.  The folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
