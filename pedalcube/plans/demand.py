"""Departures per station and day for the coming week, from the weeks before."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcube.operators import materialize

FIT_WEEKS = 12
LONG_WEEKS = 12
SHORT_WEEKS = 4
SIGNALS = ["same_weekday", "short_level", "long_level"]


def _weekly_signals(facts: DataFrame) -> DataFrame:
    """Departures of every station on every day of the last weeks, and what the weeks before each said.

    Weeks are counted from the last known one (0), which ends with the latest
    date; week 1 is still to come.  The signals of a week use only earlier weeks:
    the mean of the same weekday over four weeks, and the station's daily mean
    over a short and a long time, shared out over the weekdays as in all stations.
    """
    counts = materialize(facts.groupBy("start_station_id", F.to_date("start_time").alias("trip_date")).agg(F.count(F.lit(1)).alias("no_trips")))
    last = counts.agg(F.max("trip_date").alias("last"))
    first_week = -(FIT_WEEKS + LONG_WEEKS)
    days = last.select(
        "last", F.explode(F.sequence(F.lit(7 * first_week), F.lit(13))).alias("day")
    ).select(F.expr("date_add(last, day - 6)").alias("trip_date"), F.floor(F.col("day") / 7).cast("int").alias("week"), F.expr("pmod(day, 7)").alias("weekday"))
    stations = counts.crossJoin(F.broadcast(last)).filter("trip_date < date_sub(last, 6)").select("start_station_id").distinct()
    grid = stations.crossJoin(F.broadcast(days)).join(counts, ["start_station_id", "trip_date"], "left")
    known = grid.withColumn("trips", F.when(F.col("week") < 1, F.coalesce("no_trips", F.lit(0))))

    def weeks_before(n: int, *keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy("week").rangeBetween(-n, -1)

    same_weekday = F.sum("trips").over(weeks_before(SHORT_WEEKS, "start_station_id", "weekday")) / SHORT_WEEKS
    level = lambda n: F.sum("trips").over(weeks_before(n, "start_station_id")) / (7 * n)
    signals = known.select("*", same_weekday.alias("same_weekday"), level(SHORT_WEEKS).alias("short"), level(LONG_WEEKS).alias("long"))
    everywhere = known.groupBy("week", "weekday").agg(F.sum("trips").alias("trips"))
    weekday_sum = F.sum("trips").over(weeks_before(LONG_WEEKS, "weekday"))
    everywhere = everywhere.select("week", "weekday", weekday_sum.alias("weekday_sum"))
    all_days = F.sum("weekday_sum").over(Window.partitionBy("week"))
    factors = everywhere.select("week", "weekday", F.coalesce(F.try_divide(7 * F.col("weekday_sum"), all_days), F.lit(1.0)).alias("factor"))
    return materialize(
        signals.join(F.broadcast(factors), ["week", "weekday"])
        .filter(F.col("week") >= -FIT_WEEKS)
        .select(
            "start_station_id", "trip_date", "week", "trips", "same_weekday",
            (F.col("short") * F.col("factor")).alias("short_level"), (F.col("long") * F.col("factor")).alias("long_level"),
        )
    )


def _fit(signals: DataFrame, before: int) -> list[float]:
    """Least-squares weights of the signals over the weeks before ``before``.

    Spark adds up the products; only the sums, a few numbers, reach the driver.
    """
    product = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).cast("double")
    weeks = signals.filter(F.col("week").between(before - FIT_WEEKS, before - 1))
    sums = weeks.agg(*[product(a, b).alias(f"{a}-{b}") for a in SIGNALS for b in (*SIGNALS, "trips")]).first()
    sums = np.array(sums, float).reshape(len(SIGNALS), len(SIGNALS) + 1)
    return np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)[0].tolist()


def forecast_station_demand(facts: DataFrame) -> DataFrame:
    """Expected departures per station for the week after the latest trip, and for the week before, as a test.

    Returns 14 days per station that had departures before the last known week:
    start_station_id, trip_date, no_trips (null for days to come) and forecast.
    The forecast of the last known week is learned from the weeks before it
    alone, so that it can be held against ``no_trips``.  It mixes the recent mean
    of the same weekday with the station's level; the mix is fitted to the
    twelve weeks before, so that quiet stations lean on their level and busy ones
    on their own weekdays.
    """
    signals = _weekly_signals(facts)

    def mixed(week: int) -> Column:
        return sum((F.col(name) * F.lit(weight) for name, weight in zip(SIGNALS, _fit(signals, week))), F.lit(0.0))

    forecast = F.greatest(F.when(F.col("week") == 0, mixed(0)).otherwise(mixed(1)), F.lit(0.0))
    return signals.filter("week >= 0").select("start_station_id", "trip_date", F.col("trips").alias("no_trips"), forecast.alias("forecast"))
