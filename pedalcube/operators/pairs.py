"""All ordered pairs of two small keyed tables, spread over a grid of tasks.

The result is quadratic in the input, so this is only for dimension tables
of bounded size (stations), never for facts.  Each side is cut into ``b``
hash blocks and every left block meets every right block in its own cell of
a ``b x b`` grid, joined on the cell number: an equi-join whose work per
task stays near ``block_rows**2`` pairs however large the tables grow.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def all_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    n_rows: int,
    block_rows: int = 250,
    exclude_equal_keys: bool = True,
) -> DataFrame:
    """Every (left row, right row) pair, optionally without equal keys.

    ``n_rows`` is the known size of the larger side (the caller has counted
    it); it fixes the number of blocks.  Columns of both sides are kept, so
    they must not share names.
    """
    blocks = max(1, math.ceil(n_rows / block_rows))
    seq = F.sequence(F.lit(0), F.lit(blocks - 1))
    lb = F.pmod(F.xxhash64(F.col(left_key)), F.lit(blocks))
    rb = F.pmod(F.xxhash64(F.col(right_key)), F.lit(blocks))
    left_cells = left.withColumn("__other", F.explode(seq)).withColumn(
        "__cell", lb * blocks + F.col("__other")
    )
    right_cells = right.withColumn("__other", F.explode(seq)).withColumn(
        "__cell", F.col("__other") * blocks + rb
    )
    pairs = left_cells.drop("__other").join(right_cells.drop("__other").hint("shuffle_hash"), "__cell").drop("__cell")
    if exclude_equal_keys:
        pairs = pairs.filter(F.col(left_key) != F.col(right_key))
    return pairs
