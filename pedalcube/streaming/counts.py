"""Running trip counts and bike positions maintained while staged records stream in.

The aggregates run in update mode without a watermark, so late records are
never dropped: a late record updates its group in a later batch.
Each micro-batch's updated groups are written to a change log, one folder
per batch id (overwritten if a batch is replayed after a failure, so replays
are idempotent); the current table is, per key, the row of the latest batch
that touched it.  Compaction folds the batches into a snapshot so that reads
stay proportional to the number of keys, not to the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from pedalcube.functions import period_key
from pedalcube.plans.fleet import ride_times, station_at
from pedalcube.plans.trips import type_trips
from pedalcube.schemas import STAGING_SCHEMA


def staged_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int = 64
) -> DataFrame:
    """Staged trip records arriving in a folder, as Parquet files or as folders of them."""
    return (
        spark.readStream.schema(STAGING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{file_glob}")
    )


def period_user_counts(staged: DataFrame) -> DataFrame:
    """Typed trips per start month and user type (a null user type is a group)."""
    typed = type_trips(staged)
    return typed.groupBy(period_key("start_time").alias("period"), "user_type").agg(
        F.count(F.lit(1)).alias("no_trips")
    )


def hourly_departures(staged: DataFrame) -> DataFrame:
    """Typed trips per start station and wall-clock hour window."""
    typed = type_trips(staged)
    return typed.groupBy(
        "start_station_id", F.window("start_time", "1 hour").start.alias("window_start")
    ).agg(F.count(F.lit(1)).alias("no_trips"))


def bike_positions(staged: DataFrame) -> DataFrame:
    """Where each bike was last parked and since when, over every record, cleaned or not.

    The last trip is the one that ends last; among equals the one that starts
    last, then a known end station before an unknown one, then the greatest id.
    So neither repeated records nor their order change a position.
    """
    trips = ride_times(staged, station_at("end"))
    last = F.max(F.struct("end_time", "start_time", F.col("end_station").isNotNull().alias("known"), "end_station"))
    return trips.groupBy("bike_id").agg(last.alias("last")).select(
        "bike_id", F.col("last.end_station").alias("station_id"), F.col("last.end_time").alias("parked_at")
    )


def start_changelog(
    counts: DataFrame, out_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Run an aggregate in update mode, appending each batch's changes under ``out_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_rows(
    spark: SparkSession, out_dir: str, keys: list[str], schema: str
) -> DataFrame:
    """The latest row of every key recorded in a change log of columns ``schema``.

    When the log has been compacted, the latest snapshot stands for every
    batch up to its batch id, and only later batches are read (the batch id
    is a partition column, so older batch folders are skipped unopened).
    """
    changes = spark.read.schema(f"{schema}, batch_id long").parquet(f"{out_dir}/changes")
    upto = _latest_snapshot(spark, out_dir)
    if upto is not None:
        snapshot = (
            spark.read.schema(f"{schema}, upto long")
            .parquet(f"{out_dir}/snapshots")
            .filter(F.col("upto") == upto)
            .select(*[c for c in changes.columns if c != "batch_id"], F.col("upto").alias("batch_id"))
        )
        changes = snapshot.unionByName(changes.filter(F.col("batch_id") > upto))
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, "latest.*")


def _latest_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    try:
        snaps = spark.read.schema("upto long").parquet(f"{out_dir}/snapshots")
    except AnalysisException:
        return None
    return snaps.agg(F.max("upto")).first()[0]


def compact_changelog(
    spark: SparkSession, out_dir: str, keys: list[str], schema: str
) -> int | None:
    """Fold every batch written so far into a snapshot; returns its batch id.

    Later reads take the snapshot and only newer batches.  Batch folders are
    left in place; the snapshot is written to a new folder, so a failed
    compaction leaves the previous state readable.
    """
    try:
        last = (
            spark.read.schema(f"{schema}, batch_id long")
            .parquet(f"{out_dir}/changes")
            .agg(F.max("batch_id"))
            .first()[0]
        )
    except AnalysisException:
        return None
    if last is None or last == _latest_snapshot(spark, out_dir):
        return last
    current = current_rows(spark, out_dir, keys, schema)
    current.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={last}")
    return last
