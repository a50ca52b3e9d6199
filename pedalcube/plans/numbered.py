"""A stored trip table whose ids stay: new files are numbered on from the last id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalcube.operators import assign_row_ids, materialize
from pedalcube.plans.trips import TRIP_ID_ORDER, enrich_trips, type_trips, with_trip_ids
from pedalcube.schemas import ENRICHED_SCHEMA, TRIP_COLUMNS
from pedalcube.sources.store import stored_table

NUMBERED_SCHEMA = T.StructType([T.StructField("id", T.LongType()), *ENRICHED_SCHEMA.fields])
STORED_SCHEMA = T.StructType([*NUMBERED_SCHEMA.fields, T.StructField("load", T.IntegerType())])
LOADS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("load", T.IntegerType())])


def insert_by_position(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Write a query's rows to ``path`` as rows of a declared table.

    Columns are taken by their place, whatever their names, and cast to the
    declared types; another number of columns is an error.
    """
    if len(df.columns) != len(schema):
        raise ValueError(f"{len(df.columns)} columns for a table of {len(schema)}")
    named = df.toDF(*schema.names)
    named.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.mode("overwrite").parquet(path)


def append_files(spark: SparkSession, path: str, staged: DataFrame, new: DataFrame) -> DataFrame:
    """The numbered trip table at ``path``, with the files of ``new`` that it does not have yet.

    The table begins with the trips of ``staged``, numbered by start time.  New
    trips follow by file name, and within a file by start time.  Each load has a
    folder of its own, and the record of files is written last: a load that was
    cut short is not seen, and the next run replaces it.
    """
    loads = stored_table(spark, f"{path}/files", LOADS)
    if loads is None:
        insert_by_position(with_trip_ids(materialize(enrich_trips(type_trips(staged)))), f"{path}/trips/load=0", NUMBERED_SCHEMA)
        staged.select("file_name").distinct().withColumn("load", F.lit(0)).coalesce(1).write.mode("append").parquet(f"{path}/files")
        loads = spark.read.schema(LOADS).parquet(f"{path}/files")
    loads = materialize(loads)
    last = loads.agg(F.max("load")).first()[0] or 0
    stored = spark.read.schema(STORED_SCHEMA).parquet(f"{path}/trips").filter(F.col("load") <= last)
    unseen = materialize(new.join(loads.select("file_name"), "file_name", "left_anti"))
    if not unseen.isEmpty():
        last_id = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        typed = type_trips(unseen, "file_name")
        trips = materialize(enrich_trips(typed, "file_name"))
        ordered = assign_row_ids(trips, [F.col(c).asc_nulls_last() for c in ("file_name", *TRIP_ID_ORDER)])
        load = last + 1
        insert_by_position(ordered.select(F.col("id") + last_id, *TRIP_COLUMNS), f"{path}/trips/load={load}", NUMBERED_SCHEMA)
        unseen.select("file_name").distinct().withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{path}/files")
        last = load
    table = spark.read.schema(STORED_SCHEMA).parquet(f"{path}/trips")
    return table.filter(F.col("load") <= last).select(*NUMBERED_SCHEMA.names)
