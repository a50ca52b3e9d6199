"""What re-delivered export files change, trip by trip, before they are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcube.schemas import STAGING_COLUMNS
from pedalcube.sources.resend import latest_deliveries

TRIP = ["file_name", "bike_id", "start_time", "stop_time"]
DETAILS = [c for c in STAGING_COLUMNS if c not in TRIP]


def review_redeliveries(staged: DataFrame, resend: DataFrame) -> DataFrame:
    """Trips that the latest deliveries add, drop, repeat or correct.

    A trip is known by its file, bike and times, as exact text.  Returns those
    columns, the trip's records before and after the merge (0 when it is absent),
    and corrected_columns: the other columns whose distinct values differ, where
    both sides have the trip.  Trips that stay as they are have no row.

    Only files with a delivery are read into the comparison.  Each task first
    reduces a trip's records to their number and distinct versions.
    """
    winners = latest_deliveries(resend)
    before = staged.join(winners, "file_name", "left_semi").select(*STAGING_COLUMNS, F.lit(False).alias("delivered"))
    after = resend.join(winners, ["file_name", "batch_id"], "left_semi").select(*STAGING_COLUMNS, F.lit(True).alias("delivered"))
    version = F.struct(*DETAILS)
    trips = before.unionByName(after).groupBy(*TRIP).agg(
        F.count_if(~F.col("delivered")).alias("rows_before"),
        F.count_if("delivered").alias("rows_after"),
        F.collect_set(F.when(~F.col("delivered"), version)).alias("before"),
        F.collect_set(F.when(F.col("delivered"), version)).alias("after"),
    )

    def values(side: str, column: str) -> Column:
        return F.sort_array(F.array_distinct(F.col(side)[column]))

    corrected = F.array_compact(F.array(*[F.when(values("before", c) != values("after", c), F.lit(c)) for c in DETAILS]))
    both = F.least("rows_before", "rows_after") > 0
    corrected = F.when(both, corrected).otherwise(F.array().cast("array<string>"))
    return trips.select(*TRIP, "rows_before", "rows_after", corrected.alias("corrected_columns")).filter(
        "rows_before <> rows_after or size(corrected_columns) > 0"
    )
