"""Strict and lenient readings of integer and decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcube.functions._util import col


def strict_int(c: Column | str, what: str = "integer") -> Column:
    """The integer a text spells; unreadable non-null text is an error.

    Surrounding white space is allowed, as in a SQL cast.  The check does not
    rely on the session's ANSI mode.
    """
    raw = col(c)
    return F.coalesce(
        raw.try_cast("int"),
        F.when(raw.isNotNull(), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw)).cast("int")),
    )


def strict_decimal(c: Column | str, precision: int, scale: int, what: str = "number") -> Column:
    """Decimal reading of a text, rounding half away from zero; bad text is an error."""
    raw = col(c)
    dtype = f"decimal({precision},{scale})"
    return F.coalesce(
        raw.try_cast(dtype),
        F.when(raw.isNotNull(), F.raise_error(F.concat(F.lit(f"unreadable {what}: "), raw)).cast(dtype)),
    )


def digits_or_null(c: Column | str) -> Column:
    """Integer when the text is one or more ASCII digits only, otherwise null.

    Stricter than a cast: ``-5``, `` 12 ``, ``1985.0``, ``\\N`` and the empty
    text all give null, and so does a digit string too large for an int.
    """
    raw = col(c)
    return F.when(raw.rlike("^[0-9]+$"), raw.try_cast("int"))
