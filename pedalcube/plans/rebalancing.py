"""Truck moves that give every station back the bikes it lost over a day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.config import DEFAULT_RULES, Rules
from pedalcube.operators.transport import cheapest_moves
from pedalcube.plans.reports import station_daily_balance

PARTS = 128


def _miles(a: pd.DataFrame, b: pd.DataFrame, radius: float) -> np.ndarray:
    """Great-circle miles from each row of ``a`` to each of ``b``; the farthest possible where a point is unknown."""
    lat_a, lon_a = np.radians(a[["lat", "lon"]].to_numpy(float).T)[:, :, None]
    lat_b, lon_b = np.radians(b[["lat", "lon"]].to_numpy(float).T)
    half = np.sin((lat_a - lat_b) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return 2 * radius * np.arcsin(np.sqrt(np.clip(np.nan_to_num(half, nan=1.0), 0, 1)))


def plan_bike_moves(facts: DataFrame, stations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bikes to move between stations after each day of the final operating year, at the fewest bike miles.

    A station's surplus is its arrivals less its departures on trips between
    stations of the station table.  Returns move_date, from_station, to_station
    and bikes.  Spark counts the trips; a day's plan gets at most one row per
    station.  The days are spread by number, as their few rows take long to plan.
    """
    for end in ("start_station_id", "end_station_id"):
        facts = facts.join(stations.select(F.col("station_id").alias(end)), end, "left_semi")
    balance = station_daily_balance(facts, rules).filter("net_flow <> 0")
    points = stations.select("station_id", F.col("station_lat").cast("double").alias("lat"), F.col("station_lon").cast("double").alias("lon"))
    radius = rules.earth_radius_miles

    def plan(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("station_id")
        full, empty = day[day.net_flow < 0], day[day.net_flow > 0]
        moved = cheapest_moves(-full.net_flow.to_numpy(), empty.net_flow.to_numpy(), _miles(full, empty, radius))
        source, target = np.nonzero(moved)
        return pd.DataFrame(
            {
                "move_date": day.trip_date.iloc[0],
                "from_station": full.station_id.to_numpy()[source],
                "to_station": empty.station_id.to_numpy()[target],
                "bikes": moved[source, target],
            }
        )

    days = balance.select("trip_date", "station_id", "net_flow").join(points, "station_id").repartition(PARTS, "trip_date")
    return days.groupBy("trip_date").applyInPandas(plan, "move_date date, from_station int, to_station int, bikes long")
