"""Report labels: operating years, seasons and gender."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalcube.functions._util import col

# Labels of the seven June-to-May operating years, as the published monthly
# ridership report spells them (including "3th").
OPERATING_YEAR_LABELS = [
    "1st yr Jun 2013 - May 2014",
    "2nd yr Jun 2014 - May 2015",
    "3th yr Jun 2015 - May 2016",
    "4th yr Jun 2016 - May 2017",
    "5th yr Jun 2017 - May 2018",
    "6th yr Jun 2018 - May 2019",
    "7th yr Jun 2019 - May 2020",
]

# Season of each calendar month.
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
    "Winter": (12, 1, 2),
}

# Gender codes of the exports; any other code has no label.
GENDER_LABELS = {1: "Male", 2: "Female"}


def operating_year_index(ts: Column | str, first_year: int = 2013, first_month: int = 6) -> Column:
    """0 for the operating year starting in ``first_month`` of ``first_year``, and so on."""
    t = col(ts)
    return F.year(t) - first_year - F.when(F.month(t) < first_month, 1).otherwise(0)


def operating_year(
    ts: Column | str,
    labels: list[str] = OPERATING_YEAR_LABELS,
    first_year: int = 2013,
    first_month: int = 6,
) -> Column:
    """Label of the June-to-May operating year of a time, null outside the list."""
    idx = operating_year_index(ts, first_year, first_month)
    return F.when(
        (idx >= 0) & (idx < len(labels)),
        F.element_at(F.array(*[F.lit(v) for v in labels]), idx + 1),
    )


def season_of(ts: Column | str) -> Column:
    """Season name of a time's calendar month."""
    m = F.month(col(ts))
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F if expr is None else expr).when(m.isin(*months), F.lit(name))
    return expr


def gender_label(code: Column | str) -> Column:
    """'Male' for 1, 'Female' for 2, null for any other code or null."""
    c = col(code)
    expr = None
    for k, v in GENDER_LABELS.items():
        expr = (F if expr is None else expr).when(c == k, F.lit(v))
    return expr
