"""Mean and sample standard deviation from exact sums.

Spark's ``stddev_samp`` merges per-task partial moments in floating point,
so its last bits depend on how the rows are partitioned.  Here the count,
sum and sum of squares of a column scaled to integers are aggregated exactly
(decimal with scale 0), the variance numerator n*Sxx - Sx^2 is formed
exactly, and it is converted to a double once, through its decimal text,
which rounds correctly.  The result is the same for any partitioning and
any engine that follows the same steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _to_double(c: Column) -> Column:
    return c.cast("string").cast("double")


def exact_moment_sums(x: Column, scale: int = 0, prefix: str = "") -> list[Column]:
    """Aggregates n, sum and sum of squares of ``x * 10**scale`` (an integer)."""
    scaled = (x * F.lit(10**scale)).cast(_EXACT) if scale else x.cast(_EXACT)
    return [
        F.count(x).alias(f"{prefix}n"),
        F.sum(scaled).alias(f"{prefix}sx"),
        F.sum(scaled * scaled).alias(f"{prefix}sxx"),
    ]


def exact_mean(prefix: str = "", scale: int = 0) -> Column:
    """Mean from the sums of ``exact_moment_sums``; null for no rows."""
    n, sx = F.col(f"{prefix}n"), F.col(f"{prefix}sx")
    mean = _to_double(sx) / n.cast("double")
    if scale:
        mean = mean / F.lit(float(10**scale))
    return F.when(n > 0, mean)


def exact_sd(prefix: str = "", scale: int = 0) -> Column:
    """Sample standard deviation (divisor n - 1); null below two rows."""
    n, sx, sxx = F.col(f"{prefix}n"), F.col(f"{prefix}sx"), F.col(f"{prefix}sxx")
    nd = n.cast(_EXACT)
    numerator = nd * sxx - sx * sx
    var = _to_double(numerator) / _to_double(nd * (nd - 1))  # n * (n - 1) outgrows a long from 3 billion rows on
    if scale:
        var = var / F.lit(float(10 ** (2 * scale)))
    return F.when(n >= 2, F.sqrt(var))
