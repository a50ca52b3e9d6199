"""Areas of stations that riders mostly stay within."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_areas(flows: pd.DataFrame) -> pd.DataFrame:
    """Stations joined into areas as long as a union raises the score.

    ``flows`` has one row per pair of stations: a, b and trips.  The score of a
    grouping is its share of trips that stay inside an area, less the share
    expected if trip ends were paired at random.  Each step joins the two areas
    that gain most; ties go to the smallest station ids.
    """
    stations, ends = np.unique(flows[["a", "b"]].to_numpy(), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    between = np.zeros((len(stations), len(stations)))
    between[a, b] = between[b, a] = flows.trips
    at, total = between.sum(1), float(flows.trips.sum())
    gain = 2 * total * between - np.outer(at, at)  # of the score, times 2 * total ** 2
    np.fill_diagonal(gain, -np.inf)
    area = np.arange(len(stations))
    while True:
        kept, joined = np.unravel_index(gain.argmax(), gain.shape)
        if gain[kept, joined] <= 0:
            return pd.DataFrame({"station_id": stations, "area_id": stations[area]})
        between[kept] += between[joined]
        between[:, kept] = between[kept]
        between[joined] = between[:, joined] = 0
        at[kept], at[joined] = at[kept] + at[joined], 0
        area[area == joined] = kept
        gain[kept] = gain[:, kept] = 2 * total * between[kept] - at[kept] * at
        gain[joined] = gain[:, joined] = gain[kept, kept] = -np.inf


def station_areas(facts: DataFrame) -> DataFrame:
    """The area of each station with trips to or from another one; area_id is its least station_id.

    Spark counts the trips between each two stations, in either direction.  Only
    these counts, at most one per pair of stations and none of the trips, go to
    the task that joins stations into areas.
    """
    pair = [F.least("start_station_id", "end_station_id").alias("a"), F.greatest("start_station_id", "end_station_id").alias("b")]
    flows = facts.filter("start_station_id <> end_station_id").groupBy(*pair).agg(F.count(F.lit(1)).alias("trips"))
    return flows.groupBy().applyInPandas(merged_areas, "station_id int, area_id int")
