"""Approximate fleet statistics for very large trip tables.

Distinct bikes use HyperLogLog++ (``approx_count_distinct``), duration
quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
and frequent routes use Misra-Gries summaries: each task keeps at most
``counters`` routes, the per-task summaries are added up per route, and every
route's estimate undercounts its true count by at most N / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.operators import materialize

# Relative standard deviation of the distinct-bike estimate.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_active_bikes(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct bikes per month."""
    return facts.groupBy("period").agg(
        F.approx_count_distinct("bike_id", rsd).cast("long").alias("approx_active_bikes")
    )


def approx_duration_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and estimated median and 90th percentile duration per age."""
    q = F.percentile_approx("trip_duration_sec", [0.5, 0.9], accuracy)
    return (
        facts.groupBy("age")
        .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
        .select(
            "age",
            "n_trips",
            F.col("q")[0].cast("int").alias("p50_sec"),
            F.col("q")[1].cast("int").alias("p90_sec"),
        )
    )


_SUMMARY_SCHEMA = "start_station_id int, end_station_id int, est long, is_total boolean"


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for pdf in batches:
            total += len(pdf)
            vc = pdf.groupby(["start_station_id", "end_station_id"], dropna=False).size()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 2 * counters:
                counts = _prune(counts, counters)
        if counts is not None and len(counts) > counters:
            counts = _prune(counts, counters)
        if counts is not None and len(counts):
            idx = counts.index.to_frame(index=False)
            yield pd.DataFrame(
                {
                    "start_station_id": idx["start_station_id"].astype("Int32"),
                    "end_station_id": idx["end_station_id"].astype("Int32"),
                    "est": counts.to_numpy().astype("int64"),
                    "is_total": False,
                }
            )
        yield pd.DataFrame(
            {
                "start_station_id": pd.array([None], dtype="Int32"),
                "end_station_id": pd.array([None], dtype="Int32"),
                "est": [total],
                "is_total": [True],
            }
        )

    return summarize


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    # Misra-Gries reduction: subtract the (counters + 1)-th largest count
    # from every counter and keep the positive ones.
    cut = counts.nlargest(counters + 1).iloc[-1]
    left = counts - cut
    return left[left > 0]


def frequent_routes(
    facts: DataFrame, support: float = 0.001, counters: int = 4000
) -> DataFrame:
    """Routes with at least ``support`` of all trips, with estimated counts.

    With ``counters`` per task, every estimate is at most N / (counters + 1)
    below the true count.  Routes are reported when their estimate reaches
    ``support`` minus that bound, so every route at or above ``support`` is
    reported and none below ``support - 2 / (counters + 1)``.
    """
    summaries = facts.select("start_station_id", "end_station_id").mapInPandas(
        _misra_gries(counters), _SUMMARY_SCHEMA
    )
    # At most ``counters`` rows per task: store them once for both uses below.
    summaries = materialize(summaries)
    total = summaries.filter("is_total").agg(F.sum("est").alias("n"))
    n = total.scalar()
    merged = (
        summaries.filter(~F.col("is_total"))
        .groupBy("start_station_id", "end_station_id")
        .agg(F.sum("est").alias("est_trips"))
    )
    threshold = (support - 1.0 / (counters + 1)) * n
    return merged.filter(F.col("est_trips") >= threshold).select(
        "start_station_id", "end_station_id", F.col("est_trips").cast("long").alias("est_trips")
    )
