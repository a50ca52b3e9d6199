"""Where the bikes are: how many are out at once, and which were moved between rides.

Both questions follow each bike from trip to trip.  A bike id that stands for
many rides (a test bike, a default value) would put them all into one task, so
the trips are followed within a bike's day, and one small row per bike and day
carries over what the next or the earlier days need to know.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcube.functions import parse_trip_time, strict_int
from pedalcube.operators import materialize


def ride_times(staged: DataFrame, *also: Column) -> DataFrame:
    """Bike and both times of every staged record, uncleaned, with the start date as ``day``."""
    times = staged.select(
        strict_int("bike_id", "bike id").alias("bike_id"),
        parse_trip_time("start_time").alias("start_time"),
        parse_trip_time("stop_time").alias("end_time"),
        *also,
    )
    return times.withColumn("day", F.to_date("start_time"))


def _times_out(staged: DataFrame) -> DataFrame:
    """Stretches of time in which a bike is out; those of one bike do not overlap.

    A trip adds what no earlier trip of the bike covers yet: from the latest end
    so far, or its own start, to its own end.
    """
    trips = ride_times(staged).filter("end_time > start_time")
    trips = materialize(trips.groupBy("bike_id", "day", "start_time").agg(F.max("end_time").alias("end_time")))
    days = trips.groupBy("bike_id", "day").agg(F.max("end_time").alias("end_time"))
    earlier_days = Window.partitionBy("bike_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("bike_id", "day", F.max("end_time").over(earlier_days).alias("out_until"))
    earlier_trips = Window.partitionBy("bike_id", "day").orderBy("start_time").rowsBetween(Window.unboundedPreceding, -1)
    # greatest() leaves nulls out: a first trip has nothing before it.
    since = F.greatest("start_time", "out_until", F.max("end_time").over(earlier_trips))
    return trips.join(days, ["bike_id", "day"]).select(since.alias("since"), F.col("end_time").alias("until")).filter("since < until")


def peak_bikes_out(staged: DataFrame) -> DataFrame:
    """Per calendar day, the most bikes out at one moment, and the first such moment.

    Every staged record counts, cleaned or not.  A bike is out from the start of
    a trip up to, but not at, its end; overlapping trips of one bike count once.

    Each day is counted by itself: a stretch that passes midnight begins anew on
    the next day.  Changes of the same second are added up before they are put
    in order, so that no day has more rows than seconds.
    """
    last_day = F.to_date(F.expr("until - interval 1 microsecond"))
    later_days = F.expr("if(last_day > first_day, sequence(date_add(first_day, 1), last_day), array())")
    out = _times_out(staged).withColumn("first_day", F.to_date("since")).withColumn("last_day", last_day)
    change = lambda at, by: F.struct(at.cast("timestamp_ntz").alias("at"), F.lit(by).alias("change"))
    changes = F.concat(
        F.array(change(F.col("since"), 1)),
        F.transform(later_days, lambda day: change(day, 1)),
        F.when(F.to_date("until") == F.col("last_day"), F.array(change(F.col("until"), -1))).otherwise(F.array()),
    )
    moments = out.select(F.inline(changes)).groupBy("at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("ride_date").orderBy("at")
    levels = moments.withColumn("ride_date", F.to_date("at")).select("ride_date", "at", F.sum("change").over(so_far).alias("bikes"))
    return levels.groupBy("ride_date").agg(
        F.max("bikes").alias("peak_bikes"), F.min_by("at", F.struct(-F.col("bikes"), "at")).alias("peak_at")
    )


def station_at(side: str) -> Column:
    """Station id of a trip end; null where it is unknown."""
    return strict_int(F.nullif(F.col(f"{side}_station_id"), F.lit("NULL")), "station id").alias(f"{side}_station")


def bike_relocations(staged: DataFrame) -> DataFrame:
    """Bikes that were moved between two rides: the next ride starts where the last did not end.

    Every staged record counts, cleaned or not; repeated records count once.  A
    bike's trips follow each other by start time, end time, start station and
    end station, unknown stations last.  Nothing is concluded from a trip whose
    station is unknown, nor where the next trip starts before the last has ended.
    """
    trip = ["start_time", "end_time", "start_station", "end_station"]
    trips = materialize(ride_times(staged, station_at("start"), station_at("end")).select("bike_id", "day", *trip).distinct())
    place = F.struct(
        "start_time", "end_time", F.col("start_station").isNull().alias("start_unknown"), "start_station", F.col("end_station").isNull().alias("end_unknown"), "end_station"
    )
    days = trips.groupBy("bike_id", "day").agg(F.min(place).alias("first"))
    later_day = F.lead("first").over(Window.partitionBy("bike_id").orderBy("day"))
    days = days.select("bike_id", "day", later_day.alias("later_day"))
    same_day = F.lead("place").over(Window.partitionBy("bike_id", "day").orderBy("place"))
    followed = trips.withColumn("place", place).withColumn("same_day", same_day).join(days, ["bike_id", "day"])
    return (
        followed.withColumn("next", F.coalesce("same_day", "later_day"))
        .filter("end_station <> next.start_station and next.start_time >= end_time")
        .select(
            "bike_id",
            F.col("end_station").alias("from_station_id"),
            F.col("next.start_station").alias("to_station_id"),
            F.col("end_time").alias("parked_at"),
            F.col("next.start_time").alias("ridden_at"),
        )
    )
