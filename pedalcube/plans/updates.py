"""What a periodic update changes in the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcube.functions import whole_minutes

REPORT_KEYS = {
    "monthly_ridership": ["period", "real_period", "user_type", "gender"],
    "season_hour_profile": ["season", "hour"],
    "station_departures": ["period", "start_station_id"],
    "station_arrivals": ["period", "end_station_id"],
    "duration_by_age": ["age"],
    "bike_mileage": ["bike_id"],
}


def exact_duration_by_age(facts: DataFrame) -> DataFrame:
    """Sum and number behind each mean of the report on trip length by age.

    Two means can be equal as doubles and yet differ; their fractions tell.
    """
    return facts.groupBy("age").agg(F.sum(whole_minutes("trip_duration_sec").cast("decimal(38,0)")).alias("minutes"), F.count(F.lit(1)).alias("no_trips"))


def _same_mean(a: str, b: str) -> Column:
    crosswise = lambda x, y: F.col(f"{x}.minutes") * F.col(f"{y}.no_trips").cast("decimal(20,0)")
    return crosswise(a, b).eqNullSafe(crosswise(b, a))


def report_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows of a report were there before and after, added, removed and changed.

    Rows are matched on the report's keys, in which nulls are equal.  Both sides
    go through one grouping, where each key has at most two rows.
    """
    keys = REPORT_KEYS[name]
    values = F.struct(*[c for c in after.columns if c not in keys])
    side = lambda df, then, now: df.select(*keys, F.when(F.lit(then), values).alias("was"), F.when(F.lit(now), values).alias("now"))
    both = side(before, True, False).union(side(after, False, True))
    matched = both.groupBy(*keys).agg(F.first("was", ignorenulls=True).alias("was"), F.first("now", ignorenulls=True).alias("now"))
    same = _same_mean("was", "now") if name == "duration_by_age" else F.col("was").eqNullSafe(F.col("now"))
    was, now = F.col("was").isNotNull(), F.col("now").isNotNull()
    return matched.agg(
        F.count_if(was).alias("rows_before"),
        F.count_if(now).alias("rows_after"),
        F.count_if(now & ~was).alias("added"),
        F.count_if(was & ~now).alias("removed"),
        F.count_if(was & now & ~same).alias("changed"),
    ).select(F.lit(name).alias("report"), "*")


def all_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The changes of every report of ``REPORT_KEYS``."""
    return reduce(DataFrame.union, [report_changes(name, before[name], after[name]) for name in REPORT_KEYS])
