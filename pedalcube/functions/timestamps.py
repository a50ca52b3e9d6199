"""Parsing of the export files' three timestamp spellings, and calendar keys.

Exports spell start and stop times in three ways depending on their era:
``2013-06-01 00:01:57``, ``9/1/2014 09:24:02`` (month first, unpadded, maybe
without seconds) and ``2018-09-20 10:37:48.2143`` (a trailing fraction).  A
time is read month-first when its first four characters contain a non-digit,
otherwise year-first; a trailing fraction is dropped.  All values stay
zone-less wall-clock times (``TIMESTAMP_NTZ``), so a clock-change hour such as
``2:30`` on a spring-forward day is never shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcube.functions._util import col


def strip_fraction(c: Column | str) -> Column:
    """Drop a trailing dot followed by digits (``.2143``)."""
    return F.regexp_replace(col(c), r"\.[0-9]+$", "")


def is_month_first(c: Column | str) -> Column:
    """True when the first four characters of the text contain a non-digit."""
    return F.substring(col(c), 1, 4).rlike("[^0-9]")


def is_fractional(c: Column | str) -> Column:
    """True when the text ends in a dot followed by one or more digits."""
    return col(c).rlike(r"\.[0-9]+$")


def lacks_seconds(c: Column | str) -> Column:
    """True when, after dropping a fraction, the time part is only hour:minute."""
    return strip_fraction(c).rlike(r"(^|\s)[0-9]{1,2}:[0-9]{1,2}$")


# Full grammar of each spelling, with an optional trailing fraction that is
# dropped.  A text that does not match falls to the last alternative and is
# replaced by a text no cast accepts, so it reads as unreadable.
_MONTH_FIRST = (
    r"^(?:([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)"
    r"(?:\.[0-9]+)?|.*)$"
)
_YEAR_FIRST = (
    r"^(?:([0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)"
    r"(?:\.[0-9]+)?|.*)$"
)


def parse_trip_time(c: Column | str, strict: bool = True) -> Column:
    """Parse one staged time text into ``TIMESTAMP_NTZ``.

    Accepted: ``M/D/YYYY h:mm[:ss]`` when the first four characters contain
    a non-digit, else ``YYYY-M-D h:mm[:ss]``; fields may be unpadded and a
    trailing dot with digits is dropped.  One anchored regular expression per
    spelling checks the whole text and rewrites it as year-first without the
    fraction; Spark's string-to-timestamp cast then reads it, rejecting
    impossible dates and times.  The expression references the input only
    twice, so it stays cheap even where the optimizer copies it into filters.

    With ``strict`` an unreadable non-null text raises an error whatever the
    session's ANSI setting; otherwise it becomes null.
    """
    raw = col(c)
    year_first = F.when(
        is_month_first(raw), F.regexp_replace(raw, _MONTH_FIRST, "$3-$1-$2 $4")
    ).otherwise(F.regexp_replace(raw, _YEAR_FIRST, "$1"))
    parsed = year_first.try_cast("timestamp_ntz")
    if not strict:
        return parsed
    # coalesce evaluates the parse once and reaches the error only when the
    # parse gave null for a non-null text.
    return F.coalesce(
        parsed,
        F.when(
            raw.isNotNull(),
            F.raise_error(F.concat(F.lit("unreadable trip time: "), raw)).cast("timestamp_ntz"),
        ),
    )


def period_key(ts: Column | str) -> Column:
    """``YYYYMM`` text of a timestamp: four-digit year and zero-padded month."""
    t = col(ts)
    return F.concat(
        F.lpad(F.year(t).cast("string"), 4, "0"), F.lpad(F.month(t).cast("string"), 2, "0")
    )


def age_at(ts: Column | str, birth_year: Column | str) -> Column:
    """Calendar year of ``ts`` minus the birth year; null when that is unknown."""
    return F.year(col(ts)) - col(birth_year)
