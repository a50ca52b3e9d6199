"""Continuous consolidation of export files as their lines arrive.

Each arriving file of feed lines is split exactly like the batch
consolidation (header and empty lines skipped, fifteen-field records kept,
other lines quarantined).  The work per line is stateless, so the stream
needs no state store; the file sink's commit log together with the
checkpoint makes every record land exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pedalcube.schemas import FEED_LINE_SCHEMA, STAGING_SCHEMA
from pedalcube.sources import feed


def feed_line_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int = 64
) -> DataFrame:
    """Feed lines arriving in a folder, as Parquet files or as folders of them."""
    return (
        spark.readStream.schema(FEED_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder}/{file_glob}")
    )


def start_ingest(
    lines: DataFrame, out_dir: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the record and quarantine sinks below ``out_dir``."""
    queries = []
    for name, df in (("records", feed.feed_records(lines)), ("quarantine", feed.ragged_lines(lines))):
        writer = (
            df.writeStream.format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries[0], queries[1]


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records committed by the ingest stream so far."""
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{out_dir}/records")


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines committed by the ingest stream so far."""
    return spark.read.parquet(f"{out_dir}/quarantine")
