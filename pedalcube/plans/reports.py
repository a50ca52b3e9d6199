"""The six dashboard reports over the cleaned trip table, and their roll-ups.

Every report is a grouped count or mean over the fact table; Spark combines
partial aggregates on the map side, so a hot key (a busy station or month)
never funnels its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.config import DEFAULT_RULES, Rules
from pedalcube.functions import gender_label, operating_year, season_of, whole_minutes
from pedalcube.functions.labels import OPERATING_YEAR_LABELS
from pedalcube.operators import count_by, filter_range
from pedalcube.operators.topk import top_n_per_group


def _operating_year(rules: Rules):
    labels = OPERATING_YEAR_LABELS[: rules.operating_years]
    return operating_year(
        "start_time", labels, rules.first_operating_year, rules.first_operating_month
    )


def monthly_ridership(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trips per month, operating year, user type and gender label."""
    labelled = facts.select(
        "period",
        _operating_year(rules).alias("real_period"),
        "user_type",
        gender_label("gender").alias("gender"),
    ).filter(F.col("real_period").isNotNull())
    return count_by(labelled, ["period", "real_period", "user_type", "gender"])


def season_hour_profile(facts: DataFrame) -> DataFrame:
    """Trips per season and wall-clock start hour."""
    return count_by(
        facts, [season_of("start_time").alias("season"), F.hour("start_time").alias("hour")]
    )


def season_hour_by_user_type(facts: DataFrame) -> DataFrame:
    """Trips per season, start hour and user type."""
    return count_by(
        facts,
        [season_of("start_time").alias("season"), F.hour("start_time").alias("hour"), "user_type"],
    )


def period_of(instant: str) -> str:
    """``YYYYMM`` of a ``YYYY-MM-DD ...`` instant text."""
    return instant[:4] + instant[5:7]


def final_year_trips(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trips whose start time lies within the station reports' window, both ends inclusive.

    ``period`` is the start time's month, so the same window also bounds the
    period; on a fact table stored partitioned by period that bound lets the
    scan skip every other month's files.
    """
    lo, hi = rules.station_window_lo, rules.station_window_hi
    in_months = F.col("period").between(period_of(lo), period_of(hi))
    return filter_range(facts.filter(in_months), "start_time", lo, hi)


def station_departures(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trips per month and start station over the final operating year."""
    return count_by(final_year_trips(facts, rules), ["period", "start_station_id"])


def station_arrivals(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trips per month and end station; window and period use the start time."""
    return count_by(final_year_trips(facts, rules), ["period", "end_station_id"])


def station_net_flow(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Departures, arrivals and their difference per month and station.

    Each trip is unrolled into a departure row and an arrival row, so both
    counts come from a single aggregation instead of joining two reports.
    """
    trips = final_year_trips(facts, rules)
    ends = trips.select(
        "period",
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ),
    )
    return (
        ends.groupBy("period", "station_id")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("net_flow", F.col("departures") - F.col("arrivals"))
    )


def busiest_stations(departures: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest start stations of each month, ties to the smaller id."""
    ranked = top_n_per_group(
        departures,
        ["period"],
        [F.col("no_trips").desc(), F.col("start_station_id").asc()],
        n,
    )
    return ranked.select(
        "period", F.col("rank").cast("int").alias("rank"), "start_station_id", "no_trips"
    )


def duration_by_age(facts: DataFrame) -> DataFrame:
    """Mean whole minutes per rider age (minutes truncated before averaging)."""
    m = whole_minutes("trip_duration_sec")
    return facts.groupBy("age").agg(
        (F.sum(m.cast("long")).cast("double") / F.count(m)).alias("avg")
    )


def operating_year_totals(monthly: DataFrame) -> DataFrame:
    """Roll-up of the monthly ridership report to operating year and user type."""
    return monthly.groupBy("real_period", "user_type").agg(
        F.sum("no_trips").cast("long").alias("no_trips")
    )


def station_daily_balance(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Departures, arrivals and their difference per calendar day and station.

    Same window as the station reports; the day is the start time's
    wall-clock date.  Each trip is unrolled into a departure and an arrival
    row so one aggregation yields both counts.
    """
    trips = final_year_trips(facts, rules)
    ends = trips.select(
        F.to_date("start_time").alias("trip_date"),
        F.inline(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ),
    )
    return (
        ends.groupBy("trip_date", "station_id")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("net_flow", F.col("departures") - F.col("arrivals"))
    )


def rider_age_bands(facts: DataFrame) -> DataFrame:
    """Trips and mean whole minutes per ten-year age band and user type.

    ``age_band`` is the band's lower bound (30 for ages 30 to 39; negative
    ages fall in negative bands).
    """
    m = whole_minutes("trip_duration_sec")
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return facts.groupBy(band.alias("age_band"), "user_type").agg(
        F.count(F.lit(1)).alias("no_trips"),
        (F.sum(m.cast("long")).cast("double") / F.count(m)).alias("avg_minutes"),
    )
