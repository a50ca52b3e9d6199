"""Packing documents into training sequences by harmonic classes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcube.llm.storage import store
from pedalcube.llm.token_text import text_encoder
from pedalcube.operators.ids import assign_row_ids

#: From this class on, pieces of somewhat different lengths share a class.
LOOSE_CLASS = 16


def harmonic_cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """Lengths and classes of the pieces of a document.

    Pieces of class k are at most 1/k of a sequence long, so that k of them fill
    one.  While a rest would leave much of its place empty, as much is cut off it
    as exactly fills a place of the next class.
    """
    cuts = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        if rest == capacity // k or k >= LOOSE_CLASS:
            return [*cuts, (rest, k)]
        cuts.append((capacity // (k + 1), k + 1))
        rest -= capacity // (k + 1)
    return cuts


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """The documents' ids, cut into pieces, stored.

    ``tokenizer`` is the content of a tokenizer file.  Each document ends with
    ``end_id``; a null or empty text has this id alone.  Returns per piece:
    doc_id, start, length, ids (little-endian 32-bit integers), doc_tokens, and
    its class, the task that cut it, its number among the task's pieces of this
    class, and turn, which grows in the order of the documents.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "class", "task", "number", "turn"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        seen, task = Counter(), TaskContext.get().partitionId()
        turn = task << 40
        for batch in batches:
            of, columns = [], [[] for _ in names[1:]]
            for i, text in enumerate(batch.column(1)):
                ids, start = encoder.ids(text.as_py()) + end, 0
                for length, k in harmonic_cuts(len(ids) // 4, capacity):
                    of.append(i)
                    row = (start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, k, task, seen[k], turn)
                    for column, value in zip(columns, row):
                        column.append(value)
                    seen[k] += 1
                    turn += 1
                    start += length
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([batch.column(0).take(pa.array(of, pa.int64())), *map(pa.array, columns, kinds)], names)

    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, class long, task long, number long, turn long"
    return store(documents.select("doc_id", "text").mapInArrow(cut, schema), "pieces")


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a sequence and an offset in it.

    Each task's pieces of a class are numbered on from those of the tasks before
    it, and every k pieces of class k make a sequence, whichever tasks they come
    from.  Only the last, incomplete sequence of each class is taken apart: these
    pieces, a bounded number at any size of input, go where they fit best.
    Sequences of all classes are then numbered together by their earliest piece,
    so that they follow the order of the documents.  Returns the columns of
    ``pieces`` but class, task, number and turn, with sequence_id and offset.
    """
    counts = pieces.groupBy("task", "class").agg(F.count("*").alias("count"))
    before = Window.partitionBy("class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = counts.select("task", "class", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    classes = counts.groupBy("class").agg(F.expr("sum(count) div class").alias("full"))
    before = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select("class", "full", F.coalesce(F.sum("full").over(before), F.lit(0)).alias("first_id"))
    numbered = (
        pieces.join(store(tasks.join(classes, "class"), "piece-numbers"), ["task", "class"])
        .withColumn("place", F.col("before") + F.col("number"))
        .withColumn("bin", F.expr("place div class"))
        .drop("before", "task", "number")
    )
    numbered = store(numbered, "numbered-pieces")
    columns = [c for c in pieces.columns if c not in ("class", "task", "number")]
    full = numbered.filter("bin < full").withColumn("sequence_id", F.col("first_id") + F.col("bin"))
    exact = full.filter(f"class < {LOOSE_CLASS}").withColumn("offset", F.expr("place % class * length"))
    inside = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    loose = full.filter(f"class >= {LOOSE_CLASS}").withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))

    def best_fit(rest: pd.DataFrame) -> pd.DataFrame:
        rest = rest.sort_values(["length", "class", "place"], ascending=[False, True, True])
        room = np.zeros(0, np.int64)
        for i, length in zip(rest.index, rest["length"]):
            fits = np.flatnonzero(room >= length)
            if not len(fits):
                room, fits = np.append(room, capacity), np.array([len(room)])
            best = fits[room[fits].argmin()]
            rest.loc[i, ["sequence_id", "offset"]] = rest.loc[i, "sequence_id"] + best, capacity - room[best]
            room[best] -= length
        return rest[["class", "place", "sequence_id", "offset"]]

    last = classes.agg(F.coalesce(F.max(F.col("first_id") + F.col("full")), F.lit(0)).alias("sequence_id"))
    rest = numbered.filter("bin >= full")
    placed = (
        rest.select("class", "place", "length", F.lit(0).cast("long").alias("offset"))
        .crossJoin(F.broadcast(last))
        .groupBy()
        .applyInPandas(best_fit, "class long, place long, sequence_id long, offset long")
    )
    rest = rest.join(placed, ["class", "place"])
    columns += ["sequence_id", "offset"]
    packed = store(exact.select(columns).unionByName(loose.select(columns)).unionByName(rest.select(columns)), "packed-pieces")
    first = packed.groupBy("sequence_id").agg(F.min("turn").alias("turn"))
    order = assign_row_ids(first, ["turn"], "rank").select("sequence_id", (F.col("rank") - 1).alias("rank"))
    ordered = packed.join(store(order, "sequence-order"), "sequence_id").withColumn("sequence_id", F.col("rank"))
    return ordered.select([c for c in columns if c != "turn"])


def packed_sequences(pieces: DataFrame, placed: DataFrame, piece_key: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """The ids of each sequence on end: sequence_id, length, ids, doc_ids (the documents of its pieces, in order)."""
    places = placed.select(*dict.fromkeys([*piece_key, "doc_id", "length", "sequence_id", "offset"]))
    whole = pieces.select(*piece_key, "ids").join(places, list(piece_key))
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return whole.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id",
        "length",
        F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
    )


def training_sequences(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """All documents as sequences of at most ``capacity`` token ids, in the order of the documents.

    Returns per sequence: sequence_id, length, ids (little-endian 32-bit
    integers) and doc_ids.  Null and empty texts have an end id alone.
    """
    pieces = token_pieces(documents, tokenizer, end_id, capacity).withColumn("piece", F.col("turn"))
    return packed_sequences(pieces, place_pieces(pieces.drop("ids"), capacity), ("piece",))


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``capacity`` tokens.

    Returns per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    pieces = token_pieces(documents, tokenizer, end_id, capacity)
    columns = ["doc_id", "start", "length", "doc_tokens", "class", "task", "number", "turn"]
    return place_pieces(pieces.select(*columns, F.crc32("ids").alias("ids_crc32")), capacity)
