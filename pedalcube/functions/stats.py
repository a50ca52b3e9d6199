"""Small statistical expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcube.functions._util import col


def z_score(c: Column | str, mean: Column, sd: Column) -> Column:
    """(value - mean) / sd as a double; null when sd is zero or null."""
    return F.when(sd != 0, (col(c).cast("double") - mean) / sd)


def whole_minutes(seconds: Column | str) -> Column:
    """Integer seconds divided by 60, truncated toward zero (SQL integer division).

    The quotient of two integers is exact in a double except for the
    truncation, so the cast gives the same result as integer division.
    """
    return (col(seconds) / F.lit(60)).cast("int")
