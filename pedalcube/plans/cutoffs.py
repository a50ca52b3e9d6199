"""The duration cut-off after each delivery, from sums kept per file and delivery.

Count, sum and sum of squares can be added and taken away exactly.  A delivery
takes its file's earlier sums away and adds its own, so the trips of other files
are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcube.config import DEFAULT_RULES, Rules
from pedalcube.operators import materialize
from pedalcube.operators.moments import exact_moment_sums
from pedalcube.plans.trips import known_user_gender, moments_of_sums, type_trips
from pedalcube.sources.store import stored_table

SUMS = ["n", "sx", "sxx"]


def duration_sums(records: DataFrame, *keys: str) -> DataFrame:
    """Sums behind the duration moments per ``keys``; zeros where no trip counts."""
    counted = known_user_gender(type_trips(records, *keys)).groupBy(*keys).agg(*exact_moment_sums(F.col("trip_duration_sec")))
    return records.select(*keys).distinct().join(counted, list(keys), "left").fillna(0, ["n"]).select(
        *keys, "n", *[F.coalesce(c, F.lit(0).cast("decimal(38,0)")).alias(c) for c in SUMS[1:]]
    )


def kept_sums(spark: SparkSession, path: str, staged: DataFrame, resend: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sums of the files held at first and of all deliveries, stored below ``path``.

    Only deliveries that are not in the store yet are read.
    """
    deliveries = resend.select("batch_id", "file_name", "delivered_at").distinct()
    first = stored_table(spark, f"{path}/first", duration_sums(staged.limit(0), "file_name").schema)
    if first is None:
        duration_sums(staged, "file_name").write.mode("overwrite").parquet(f"{path}/first")
        first = spark.read.parquet(f"{path}/first")
    keys = ["batch_id", "file_name", "delivered_at"]
    schema = duration_sums(resend.limit(0), *keys).schema
    known = stored_table(spark, f"{path}/deliveries", schema)
    new = deliveries if known is None else deliveries.join(known.select("batch_id"), "batch_id", "left_anti")
    new = materialize(new.select("batch_id"))
    if known is None or not new.isEmpty():
        # Made complete before it is appended: a run that stops here leaves nothing half done.
        sums = materialize(duration_sums(resend.join(new, "batch_id", "left_semi"), *keys))
        sums.coalesce(1).write.mode("append").parquet(f"{path}/deliveries")
    return first, spark.read.schema(schema).parquet(f"{path}/deliveries")


def cutoff_history(first: DataFrame, deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Duration moments and cut-off over all records held right after each delivery.

    ``deliveries`` has one row per delivered file: few enough for one ordered pass.
    """
    in_turn = Window.partitionBy("file_name").orderBy("delivered_at", "batch_id")
    held = first.select("file_name", F.struct(*SUMS).alias("held"))
    before = F.coalesce(F.lag(F.struct(*SUMS)).over(in_turn), "held")
    changes = deliveries.join(held, "file_name", "left").withColumn("before", before)
    total = materialize(first.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)").alias(f"first_{c}") for c in SUMS]))
    so_far = Window.orderBy("delivered_at", "batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = lambda c: F.col(c) - F.coalesce(F.col(f"before.{c}"), F.lit(0))
    running = changes.crossJoin(F.broadcast(total)).select(
        F.row_number().over(Window.orderBy("delivered_at", "batch_id")).cast("long").alias("delivery_no"),
        "batch_id",
        "file_name",
        *[(F.col(f"first_{c}") + F.sum(change(c)).over(so_far)).cast("long" if c == "n" else "decimal(38,0)").alias(c) for c in SUMS],
    )
    return moments_of_sums(running, rules, "delivery_no", "batch_id", "file_name")
