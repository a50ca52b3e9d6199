"""A staging table stored file by file, so that a new delivery replaces only its own file.

``<path>`` holds one partition per export file; ``<path>-taken`` is the record of
the deliveries taken in.  The record is written after the files.  If a run stops
in between, the next one writes the same files again, to the same end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcube.operators import materialize
from pedalcube.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from pedalcube.sources.store import stored_table

DELIVERY = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("turn", T.LongType()),
    ]
)


def first_deliveries(records: DataFrame) -> DataFrame:
    """The files of ``records``, as deliveries that have no batch."""
    none = [F.lit(None).cast(field.dataType).alias(field.name) for field in DELIVERY.fields[1:3]]
    return records.select("file_name").distinct().select("file_name", *none)


def taken_in(spark: SparkSession, path: str) -> DataFrame:
    """The delivery that the stored table holds of each file."""
    taken = stored_table(spark, f"{path}-taken", DELIVERY)
    if taken is None:
        taken = spark.createDataFrame([], DELIVERY)
    latest = taken.groupBy("file_name").agg(F.max_by(F.struct("delivered_at", "batch_id"), "turn").alias("held"), F.max("turn").alias("turn"))
    return latest


def take_in(records: DataFrame, deliveries: DataFrame, path: str) -> DataFrame:
    """Bring the stored table up to ``deliveries`` and return its records.

    ``deliveries`` names the delivery (file_name, delivered_at, batch_id) that is
    to be held of each file, and ``records`` has the records of those deliveries.
    Files already held in that delivery are left alone, so that a rerun writes nothing.
    """
    spark = records.sparkSession
    held = materialize(taken_in(spark, path))
    turn = held.agg(F.coalesce(F.max("turn"), F.lit(0))).first()[0] + 1
    wanted = F.struct("delivered_at", "batch_id")
    missing = deliveries.join(held.drop("turn"), "file_name", "left").filter(~wanted.eqNullSafe(F.col("held")))
    missing = materialize(missing.select("file_name", "delivered_at", "batch_id", F.lit(turn).cast("long").alias("turn")))
    if not missing.isEmpty():
        fresh = records.select(*STAGING_COLUMNS).join(missing.select("file_name"), "file_name", "left_semi")
        by_file = fresh.select(*STAGING_COLUMNS, F.md5("file_name").alias("file_key")).hint("rebalance", "file_key")
        by_file.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_key").parquet(path)
        missing.coalesce(1).write.mode("append").parquet(f"{path}-taken")
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_COLUMNS)
