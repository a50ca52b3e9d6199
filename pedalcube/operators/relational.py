"""Filters, deletes, aggregates and set operations with SQL semantics.

Where Spark's own method already is the operation (``union``, ``distinct``,
``groupBy``) these helpers only pin down the semantics that are easy to get
wrong: null-aware deletes, sentinel texts, one-sided bounds, and scalar
statistics attached to every row without a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_sentinel_rows(df: DataFrame, cols: Iterable[str], sentinel: str = "NULL") -> DataFrame:
    """Drop a row when any listed column is a real null or the sentinel text."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(sentinel))
    return df.filter(cond)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; rows where it is unknown stay.

    This is SQL ``DELETE ... WHERE p``, which differs from ``filter(~p)``: a
    null predicate keeps the row instead of dropping it.
    """
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def filter_in_list(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose value is in a literal list."""
    return df.filter(F.col(col).isin(list(values)))


def filter_range(
    df: DataFrame,
    col: str,
    lo=None,
    hi=None,
    lo_inclusive: bool = True,
    hi_inclusive: bool = True,
) -> DataFrame:
    """Keep rows within a bound on each side that is given.

    Timestamp bounds are given as text and compared as zone-less instants,
    so ``2020-05-31`` means midnight and excludes the rest of that day.
    """
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        lit = _bound(lo)
        cond = cond & (c >= lit if lo_inclusive else c > lit)
    if hi is not None:
        lit = _bound(hi)
        cond = cond & (c <= lit if hi_inclusive else c < lit)
    return df.filter(cond)


def _bound(v) -> Column:
    if isinstance(v, str):
        return F.to_timestamp_ntz(F.lit(v))
    return F.lit(v)


def scalar_row(stats: DataFrame) -> Column:
    """A one-row DataFrame as a struct-valued scalar subquery.

    Fields are read with ``scalar_row(df)[name]``.  Spark evaluates the
    subquery once and substitutes the value, so attaching global statistics
    to every row needs neither a join nor a trip through the driver.
    """
    return stats.select(F.struct(*stats.columns).alias("s")).scalar()


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "count") -> DataFrame:
    """Keys occurring more than once, with their counts (``GROUP BY ... HAVING``)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def canonicalize(df: DataFrame, key: str, rules: Mapping[str, str]) -> DataFrame:
    """One row per key, each attribute taken by its own ``max`` or ``min``.

    The attributes are chosen independently, so a result row may combine
    values that never occurred together.
    """
    fns = {"max": F.max, "min": F.min}
    return df.groupBy(key).agg(*[fns[fn](F.col(c)).alias(c) for c, fn in rules.items()])


def count_by(df: DataFrame, keys: list, name: str = "no_trips") -> DataFrame:
    """Row count per group; a null key forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
