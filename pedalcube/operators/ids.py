"""Dense, repeatable row ids in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by the sort key (Spark samples the key
to balance the partitions), each row's position inside its sorted partition
is read from ``monotonically_increasing_id`` (partition index in the upper
bits, position in the lower 33), and the id is the row count of all earlier
partitions plus that position.  A unique tie-breaker taken from the input
keeps even a huge group of identical rows spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcube.operators.sizing import materialize

_POSITION_BITS = 33


def assign_row_ids(df: DataFrame, order_by: list[Column], id_col: str = "id") -> DataFrame:
    """Number rows 1..n without gaps in the given order; the id comes first.

    Rows equal in every ordering key take consecutive ids; when the keys
    cover all columns those rows are identical, so the output does not
    depend on partitioning or reruns.
    """
    columns = df.columns
    tie, pos, part, idx = "__tie", "__pos", "__part", "__idx"
    ordered = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .orderBy(*order_by, F.col(tie).asc())
        .withColumn(pos, F.monotonically_increasing_id())
    )
    # Freeze the sorted layout: the offsets and the ids below must see the
    # same partitions, and a lost executor must not reshuffle them.
    ordered = materialize(ordered)
    located = ordered.withColumn(part, F.shiftright(F.col(pos), _POSITION_BITS)).withColumn(
        idx, F.col(pos).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    # One row per partition, so this window and broadcast stay tiny.
    offsets = (
        located.groupBy(part)
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__n").over(
                    Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(part, "__offset")
    )
    return located.join(F.broadcast(offsets), part).select(
        (F.col("__offset") + F.col(idx) + 1).cast("long").alias(id_col), *columns
    )
