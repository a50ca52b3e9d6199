"""Top-n rows per group and overall."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_cols: list[str], order_by: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in the given order, ranked from 1.

    A ``row_number() <= n`` filter lets Spark cut each group to ``n`` rows on
    the map side before the shuffle, so a hot group costs no more than others.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, ranked from 1.

    ``orderBy().limit()`` keeps only ``n`` rows per task before merging; the
    ranking window then runs over those ``n`` rows alone.
    """
    head = df.orderBy(*order_by).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
