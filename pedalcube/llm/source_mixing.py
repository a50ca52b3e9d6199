"""Mixing sources to target weights by Pfair scheduling."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcube.llm.storage import store
from pedalcube.operators.ids import assign_row_ids


def pfair_slots(blocks: Sequence[int], weights: Sequence[float]) -> list[list[int]]:
    """The slots of each source's blocks, all slots from 0 being used.

    With w its exact share of all weights, block i of a source is released at
    floor(i / w) and due by ceil((i + 1) / w).  Each moment takes the released
    block that is due first, which keeps every block within its times: a source is
    always less than one block ahead of its share or behind it.  Moments at which
    only used-up sources would have a turn are left out of the slots.
    """
    exact = [Fraction(weight) for weight in weights]
    whole = math.lcm(*(weight.denominator for weight in exact))
    parts = [int(weight * whole) for weight in exact]
    total = sum(parts)
    slots: list[list[int]] = [[] for _ in blocks]
    waiting = [(0, source) for source, count in enumerate(blocks) if count]
    ready: list[tuple[int, int]] = []
    moment = 0
    for slot in range(sum(blocks)):
        if not ready:
            moment = max(moment, waiting[0][0])
        while waiting and waiting[0][0] <= moment:
            source = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[source]) + 1) * total // parts[source]), source))
        source = heapq.heappop(ready)[1]
        slots[source].append(slot)
        if len(slots[source]) < blocks[source]:
            heapq.heappush(waiting, (len(slots[source]) * total // parts[source], source))
        moment += 1
    return slots


def mixing_order(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_documents: int = 4,
    most_blocks: int = 200_000,
    bucket_rows: int = 20_000,
) -> DataFrame:
    """Place of every document in a mix of the sources.

    Each source's documents are taken in an order that has nothing to do with
    their doc_ids, in blocks of ``block_documents``, or of more where the corpus
    would have over ``most_blocks``.  ``weights`` are the sources' target weights,
    above 0; without them, or for a source not among them, the number of documents
    counts.  Once a source has no blocks left the others go on in their
    proportions, so that every document has a place.  Returns one row per row of
    ``documents``: doc_id, source, slot (of the schedule), position (from 0,
    without gaps).  A null source is a source too.

    Sources that do not fill a block cannot be a block off, wherever they stand,
    and share their blocks.  So the schedule has a bounded size, however many
    sources there are.  A source is numbered in buckets of about ``bucket_rows``
    rows, so that one with most of the rows is spread over many tasks.
    """
    spark, weights = documents.sparkSession, weights or {}
    rows = documents.select("doc_id", "source", F.xxhash64("doc_id", F.lit("mix")).alias("shuffled"))
    rows = store(rows.withColumn("row", F.monotonically_increasing_id()), "mixing-rows")
    counts = store(rows.groupBy("source").agg(F.count("*").alias("documents")), "source-counts")
    total = counts.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    size = max(block_documents, -(-total // most_blocks))
    named = F.coalesce(F.col("source").isin([s for s in weights if s is not None]), F.lit(None in weights))
    own = [tuple(row) for row in counts.filter((F.col("documents") > size) | named).collect()]
    lanes = own + [("", total - sum(count for _, count in own))]  # the last one is shared
    targets = [weights.get(source, count) for source, count in own] + [max(1, lanes[-1][1])]
    slots = pfair_slots([-(-count // size) for _, count in lanes], targets)
    schedule = spark.createDataFrame(list(enumerate(slots)), "in_lane int, slots array<long>", verifySchema=False)
    schedule = schedule.select("in_lane", F.posexplode("slots").alias("in_block", "slot"))
    lane_of = spark.createDataFrame([(source, lane) for lane, (source, _) in enumerate(own)], "of string, lane int")

    bits = max(0, (total // bucket_rows).bit_length())
    rows = rows.join(F.broadcast(lane_of), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "source", "shuffled", "row",
        F.coalesce("lane", F.lit(len(own))).alias("lane"),
        (F.shiftrightunsigned("shuffled", 64 - bits) if bits else F.lit(0).cast("long")).alias("bucket"),
    )
    before = Window.partitionBy("lane").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("lane", "bucket").agg(F.count("*").alias("rows"))
    buckets = buckets.select("lane", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("lane", "bucket").orderBy("shuffled", "row"))
    numbered = rows.withColumn("inside", inside - 1).join(buckets, ["lane", "bucket"])
    numbered = numbered.withColumn("block", F.expr(f"(before + inside) div {size}"))
    placed = numbered.join(F.broadcast(schedule), (F.col("lane") == F.col("in_lane")) & (F.col("block") == F.col("in_block")))
    ordered = assign_row_ids(store(placed.select("doc_id", "source", "slot", "row"), "mixing-slots"), ["slot", "row"], "position")
    return ordered.select("doc_id", "source", "slot", (F.col("position") - 1).alias("position"))


def mix_documents(documents: DataFrame, weights: Mapping[str, float] | None = None, **options) -> DataFrame:
    """``documents``, all of them, in the order of :func:`mixing_order`.

    The added column mix_position keeps the order, which stored files lose on
    reading; it takes the place of one that is there already.
    """
    documents = documents.drop("mix_position")
    places = mixing_order(documents, weights, **options).groupBy(F.col("doc_id").alias("placed_id")).agg(F.min("position").alias("mix_position"))
    placed = documents.join(places, documents["doc_id"].eqNullSafe(places["placed_id"]))
    position = places["mix_position"]
    ordered = placed.repartitionByRange(position).sortWithinPartitions(position)
    return ordered.select(*[documents[column] for column in documents.columns], position)
