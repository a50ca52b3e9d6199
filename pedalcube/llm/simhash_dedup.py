"""SimHash near-duplicates, found through one-wildcard segment signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.llm.components import connected_components
from pedalcube.llm.runs import key_runs
from pedalcube.llm.storage import filtered_by_row, store

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = 3, chunk: int = 1 << 16) -> int:
    """64-bit fingerprint of a text: bit i is set if over half the shingles' hashes set it.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, chunk):
        part = words[at : at + chunk + width - 1]
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
        starts = np.concatenate(([0], ends[: len(part) - width])).tolist()
        joined = b" ".join(part)
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def spanning_links(values: np.ndarray, max_bits: int, cells: int = 1 << 21) -> list[tuple[int, int]]:
    """Links that join what lies within ``max_bits``, directly or by way of others.

    A value leaves the rest as soon as it is reached, so that there are fewer
    links than values, and close values cost little.
    """
    links, rest = [], values
    while len(rest) > 1:
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            some = max(1, cells // len(rest))
            now, front = front[:some], front[some:]
            near = np.bitwise_count(now[:, None] ^ rest[None, :]) <= max_bits
            hit = near.any(axis=0)
            links += zip(now[near[:, hit].argmax(axis=0)].tolist(), rest[hit].tolist())
            front, rest = np.concatenate((front, rest[hit])), rest[~hit]
    return links


def _links_by_key(key: np.ndarray, value: np.ndarray, left_out: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within each run of equal keys."""
    edges = np.flatnonzero(np.diff(key)) + 1
    starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(key)]))
    pairs = starts[ends - starts == 2]
    pairs = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= max_bits]
    links = list(zip(value[pairs].tolist(), value[pairs + 1].tolist()))
    for i in np.flatnonzero(ends - starts > 2):
        group, bit = value[starts[i] : ends[i]], np.uint64(left_out[starts[i]].view(np.uint64))
        same = group & bit == group[0] & bit
        if not bit or not same.all():  # else these values also meet under the signature with nothing left out
            links += spanning_links(group, max_bits)
    return links


def _with_signatures(rows: DataFrame) -> DataFrame:
    """Signature rows of each value: its free bits cut in two, one half kept with a bit left out.

    Takes key, value, low and width (the free bits are ``width`` bits from bit
    ``low``).  A pair that differs in at most 3 free bits differs in at most one
    bit of one half, and shares the signature that leaves this bit out.  What is
    then still free is the other half.
    """
    halves = rows.select("*", F.expr("cast(width div 2 as int)").alias("half"), F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    halves = halves.select(
        "*",
        F.expr("shiftrightunsigned(value, cast(low + side * half as int)) & (shiftleft(1L, half) - 1)").alias("segment"),
        F.expr("explode(sequence(0, half))").alias("wildcard"),
    )
    return halves.select(
        F.expr(
            "xxhash64(key, side, wildcard, if(wildcard < half, segment & ~shiftleft(1L, wildcard), segment))"
        ).alias("key"),
        "value",
        F.expr("low + (1 - side) * half").alias("low"),
        F.col("half").cast("long").alias("width"),
        F.expr("if(wildcard < half, shiftleft(1L, cast(low + side * half + wildcard as int)), 0L)").alias("left_out"),
    )


def near_links(values: DataFrame, max_bits: int = 3, group_limit: int = 1 << 15) -> DataFrame:
    """Links (a, b) between distinct 64-bit ``value``s that join all within ``max_bits``.

    The links span each group of close values, rather than listing all its
    pairs.  Values that share a signature meet in one task.  Where more than
    ``group_limit`` do, they are not compared but get finer signatures, from the
    bits that are still free; after three cuts, 11 free bits bound a group.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("signatures with one wildcard find at most 3 differing bits")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, value, low, width, left_out), too_large in key_runs(batches, group_limit):
            if too_large:
                columns = [pa.array(value), pa.nulls(len(value), pa.int64()), *map(pa.array, (key, low, width))]
            else:
                links = np.array(_links_by_key(key, value.view(np.uint64), left_out, max_bits), np.uint64)
                ends = links.reshape(-1, 2).T.copy().view(np.int64)
                columns = [*map(pa.array, ends), *[pa.nulls(len(links), pa.int64())] * 3]
            yield pa.record_batch(columns, ["a", "b", "key", "low", "width"])

    rows = values.select(F.lit(0).cast("long").alias("key"), "value", F.lit(0).cast("long").alias("low"), F.lit(64).cast("long").alias("width"))
    found = None
    while True:
        met = _with_signatures(rows).repartition("key").sortWithinPartitions("key")
        met = store(met.mapInArrow(compared, "a long, b long, key long, low long, width long"), "near-links")
        links = met.filter("key is null").select("a", "b")
        found = links if found is None else found.union(links)
        rows = met.filter("key is not null").select("key", F.col("a").alias("value"), "low", "width")
        if rows.isEmpty():
            return found.distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, **options) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link at ``max_bits`` or fewer differing bits.

    Returns one row per row of ``documents``: doc_id, fingerprint (16 hex
    digits), component_id (the smallest doc_id that can be reached over links).
    Equal fingerprints count once in the search, so that copies cost nothing
    there.  A null or empty text has fingerprint 0 and links like any other.
    """
    marked = store(fingerprints(documents, shingle_words), "fingerprints")
    first = store(marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first_id")), "values")
    nodes = connected_components(near_links(first.select("value"), max_bits, **options))
    grouped = first.join(nodes.withColumnRenamed("node", "value"), "value", "left").withColumn(
        "component", F.coalesce("component", "value")
    )
    grouped = store(grouped, "grouped-values")
    lowest = store(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "lowest-ids")
    named = store(
        grouped.join(lowest, "component").select(F.col("value").alias("fingerprint"), "component_id"), "named-values"
    )
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one document, that of the smallest doc_id, of each group of near copies."""

    def kept(rows: DataFrame) -> DataFrame:
        ids = near_duplicates(rows, **options).filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id"))
        return rows.join(ids, rows["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")

    return filtered_by_row(documents, kept)
