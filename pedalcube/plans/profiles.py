"""Fleet and ridership profiles over the cleaned trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.functions import gender_label, whole_minutes
from pedalcube.operators import count_by


def active_bikes_by_month(facts: DataFrame) -> DataFrame:
    """Exact distinct bikes and trips per month."""
    return facts.groupBy("period").agg(
        F.count_distinct("bike_id").alias("active_bikes"), F.count(F.lit(1)).alias("no_trips")
    )


def bike_monthly_usage(facts: DataFrame) -> DataFrame:
    """Trips and supplied riding seconds per bike and month."""
    return facts.groupBy("bike_id", "period").agg(
        F.count(F.lit(1)).alias("no_trips"),
        F.sum(F.col("trip_duration_sec").cast("long")).alias("total_duration_sec"),
    )


def daily_ridership(facts: DataFrame) -> DataFrame:
    """Trips per wall-clock calendar day, with subscriber and customer counts."""
    return facts.groupBy(F.to_date("start_time").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("no_trips"),
        F.count_if(F.col("user_type") == "Subscriber").alias("subscribers"),
        F.count_if(F.col("user_type") == "Customer").alias("customers"),
    )


def weekday_hour_profile(facts: DataFrame) -> DataFrame:
    """Trips per ISO weekday (1 Monday .. 7 Sunday) and start hour."""
    return count_by(
        facts,
        [
            (F.weekday("start_time") + 1).alias("weekday"),
            F.hour("start_time").alias("hour"),
        ],
    )


def gender_age_distribution(facts: DataFrame) -> DataFrame:
    """Trips per rider age and gender label."""
    return count_by(facts, ["age", gender_label("gender").alias("gender")])


def station_hour_profile(facts: DataFrame) -> DataFrame:
    """Departures per start station and start hour."""
    return count_by(facts, ["start_station_id", F.hour("start_time").alias("hour")])


def trip_duration_histogram(typed: DataFrame) -> DataFrame:
    """Typed trips (before cleaning) per whole minute of duration."""
    return count_by(typed, [whole_minutes("trip_duration_sec").alias("minutes")])
