"""Removal of long byte strings that occur more than once, by difference-cover sampling.

A full suffix array would sort every byte position of the corpus.  To find
strings of one fixed length, it is enough to sort what a difference cover
samples, and to treat the remaining suffixes only where a sampled one repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcube.llm.storage import store

SEGMENT = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
#: The strings left open are matched in so many parts, so that few are on disk at once.
OPEN_PARTS = 3


@lru_cache
def difference_cover(prime: int) -> tuple[int, list[int]]:
    """A period v = p * p + p + 1 and p + 1 residues whose differences give every residue of v.

    The residues are the zeros of a linear recurrence of order 3 modulo p.
    """
    period = prime * prime + prime + 1
    for a, b, c in product(range(prime), range(prime), range(1, prime)):
        terms = [0, 0, 1]
        while len(terms) < period:
            terms.append((a * terms[-1] + b * terms[-2] + c * terms[-3]) % prime)
        zeros = [i for i, term in enumerate(terms) if not term]
        if len({(x - y) % period for x in zeros for y in zeros}) == period and len(zeros) == prime + 1:
            return period, zeros
    raise ValueError(f"{prime} is no prime")


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    inverse = pow(base, -1, 1 << 64)
    return tuple(
        np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(count, x, np.uint64)))) for x in (base, inverse)
    )


def _hashes(data: np.ndarray, base: int, windows: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Hashes of the windows (starts, ends) of ``data``, as signed longs."""
    powers, inverses = _powers(base, SEGMENT + 4096)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])))
    out = []
    for starts, ends in windows:
        h = (sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(BASES[1])
        h = (h ^ (h >> np.uint64(29))) * np.uint64(BASES[0])
        out.append((h ^ (h >> np.uint64(32))).view(np.int64))
    return out


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (key, longer) whose key has another row; whole tells if that holds for both.

    Equal rows are neighbours, so that the last row of a batch, held until the next
    one comes, is all that a key of any size needs.
    """
    held = [np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int32)]
    links = False, False  # of the held row to the one before it
    for batch in chain(batches, [None]):
        rows = held
        if batch is not None:
            rows = [np.concatenate((h, c.to_numpy(zero_copy_only=False))) for h, c in zip(held, batch.columns)]
        done = len(rows[0]) - (batch is not None)
        if done < 1:
            held = rows
            continue
        key, longer, of, place = rows
        same = key[1:] == key[:-1]
        both = same & (longer[1:] == longer[:-1])
        same, both = (np.concatenate(([link], x, [False])) for link, x in zip(links, (same, both)))
        keep = np.flatnonzero((same[1:] | same[:-1])[:done])
        whole = (both[1:] | both[:-1])[keep]
        yield pa.record_batch([pa.array(c) for c in (key[keep], of[keep], place[keep], whole)], ["key", "of", "place", "whole"])
        held, links = [x[done:] for x in rows], (same[done], both[done])


def _covered(count: int, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``count`` places lie in one of the ranges."""
    steps = np.zeros(count + 1, np.int32)
    np.add.at(steps, np.clip(firsts, 0, count), 1)
    np.add.at(steps, np.clip(ends, 0, count), -1)
    return np.cumsum(steps[:-1]) > 0


def _marked_starts(starts: int, samples: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of a text's starts are known to repeat, and which may repeat."""
    place, whole = samples >> 1, (samples & 1).astype(bool)
    known = _covered(starts, place[whole], place[whole] + period)
    return known, _covered(starts, place - period + 1, place + 1) & ~known


def repeated_spans(documents: DataFrame, span: int = 400, prime: int = 13) -> DataFrame:
    """The bytes of each text that lie in a ``span``-byte string found anywhere else too.

    For any two places there is an offset below the cover's period at which both
    are sampled.  So two equal strings share a sampled substring of the length
    that the period leaves, and the tables of sampled substrings show all places
    where a string may repeat:

    1. Sampled substrings are sorted by two prefixes: the shortest that equal
       strings must share, and one a period longer than ``span``.  If the longer
       one repeats, so do all strings that start in its first period.
    2. That leaves strings open at the edges of repeats.  The remaining strings of
       ``span`` bytes are sorted, but only where a sample has a short prefix in
       common with one beside an open string, and as far before the sample as open
       strings start.  Equal neighbours repeat.
       They outnumber the samples, and so are dealt out in parts by their hashes.

    Prefixes are compared by 128-bit fingerprints in all: where many texts go on
    differently after a shared passage, the 64 bits of the longer one alone tell
    them apart.  Returns one row per
    row of ``documents``: doc_id, n_bytes, spans (start and end of each maximal
    run to remove) and kept (the bytes that stay).  A null text is an empty one.
    Matches do not cross documents; a row that is repeated matches its repeats.
    """
    period, cover = difference_cover(prime)
    short, long = span - period + 1, span + period - 1
    if short < 1:
        raise ValueError("the cover's period exceeds the span")
    repeated_ids = documents.groupBy("doc_id").count().filter("count > 1 or doc_id is null")
    row_key: Column = F.col("doc_id").cast("long") if repeated_ids.isEmpty() else F.xxhash64("doc_id", "text")
    texts = documents.select("doc_id", row_key.alias("of"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    names = ["key", "longer", "of", "place"]
    schema = "key long, longer long, of long, place int"

    def segments(body: bytes) -> Iterator[tuple[int, np.ndarray]]:
        for at in range(0, len(body), SEGMENT):
            yield at, np.frombuffer(body, np.uint8, min(SEGMENT + long, len(body) - at), at)

    def rows(keys: np.ndarray, longer: np.ndarray, of: int, places: np.ndarray) -> pa.RecordBatch:
        columns = [keys, longer, np.full(len(keys), of), places.astype(np.int32)]
        return pa.record_batch([pa.array(c) for c in columns], names)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        residues = np.array(cover)
        for batch in batches:
            found = []
            for of, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = body.as_py()
                for at, data in segments(body):
                    first = at // period * period
                    places = (np.arange(first, min(at + SEGMENT, len(body)), period)[:, None] + residues).ravel() - at
                    places = places[(places >= 0) & (places < SEGMENT) & (places + short <= len(data))]
                    if len(places) and len(body) >= span:
                        short_ends, long_ends = places + short, np.minimum(places + long, len(data))
                        keys = _hashes(data, BASES[0], [(places, short_ends), (places, long_ends)])
                        found.append(rows(*keys, of, places + at))
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    def open_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((3, 0), np.int64)]
            for anchors in batch.column(0):
                code, key = (anchors.values.field(i).to_numpy() for i in (0, 1))
                place = code >> 1
                # the text may end before the last of these starts
                still_open = np.flatnonzero(_marked_starts(int(place.max()) + 1, code, period)[1])
                first, after = np.searchsorted(still_open, place - period + 1), np.searchsorted(still_open, place, "right")
                near = first < after
                found.append(np.stack([key[near], place[near] - still_open[after[near] - 1], place[near] - still_open[first[near]]]))
            yield pa.record_batch([pa.array(c) for c in np.concatenate(found, axis=1)], ["key", "nearest", "farthest"])

    def remaining(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for of, body, anchors in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                    body = body.as_py()
                    first, last = (anchors.values.field(i).to_numpy() for i in (0, 1))
                    places = np.flatnonzero(_covered(max(len(body) - span + 1, 0), first, last + 1))
                    for at, data in segments(body):
                        here = places[(places >= at) & (places < at + SEGMENT)] - at
                        if len(here):
                            keys = _hashes(data, BASES[0], [(here, here + span)])[0]
                            mine = keys % OPEN_PARTS == part
                            here = here[mine]
                            found.append(rows(keys[mine], _hashes(data, BASES[1], [(here, here + span)])[0], of, here + at))
                if found:
                    yield from pa.Table.from_batches(found).combine_chunks().to_batches()

        return strings

    def repeats(strings: DataFrame, *order: str) -> DataFrame:
        ordered = strings.repartition("key").sortWithinPartitions(*order)
        return ordered.mapInArrow(_repeats, "key long, of long, place int, whole boolean")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_spans, kept = [], []
            for body, anchors, others in zip(*batch.columns[1:]):
                body = body.as_py()
                anchors, others = (x.values.to_numpy() if x.is_valid else np.zeros(0, np.int64) for x in (anchors, others))
                starts = _marked_starts(max(len(body) - span + 1, 0), anchors, period)[0]
                starts[others] = True
                edges = np.flatnonzero(np.diff(np.concatenate(([False], starts, [False]))))
                spans: list[list[int]] = []
                for start, end in edges.reshape(-1, 2).tolist():
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = end - 1 + span
                    else:
                        spans.append([start, end - 1 + span])
                cuts = [0, *[x for pair in spans for x in pair], len(body)]
                kept.append(b"".join([body[a:b] for a, b in zip(cuts[::2], cuts[1::2])]))
                all_spans.append([{"start": a, "end": b} for a, b in spans])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(body.as_buffer()) for body in batch.column(1)], pa.int64())
            yield pa.record_batch(
                [batch.column(0), sizes, pa.array(all_spans, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    samples = store(repeats(texts.select("of", "body").mapInArrow(sampled, schema), "key", "longer"), "repeated-samples")
    code = F.expr("place * 2L + int(whole)").alias("code")
    listed = store(samples.groupBy("of").agg(F.collect_list(F.struct(code, "key")).alias("samples")), "sample-lists")
    keys = listed.select("samples").mapInArrow(open_keys, "key long, nearest long, farthest long")
    keys = store(keys.groupBy("key").agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest")), "open-keys")
    ranges = F.struct((F.col("place") - F.col("farthest")).alias("first"), (F.col("place") - F.col("nearest")).alias("last"))
    near_open = store(samples.join(keys, "key").groupBy("of").agg(F.collect_list(ranges).alias("near_open")), "near-open")
    open_texts = store(texts.join(near_open, "of").select("of", "body", "near_open"), "open-texts")
    anchors = listed.select("of", F.col("samples.code").alias("anchors"))
    # both hashes are of the same string here: one brings equal strings together, and a sort by one number is faster
    parts = [repeats(open_texts.mapInArrow(remaining(part), schema), "key").filter("whole") for part in range(OPEN_PARTS)]
    others = reduce(DataFrame.union, [store(part.select("of", "place"), "other-repeats") for part in parts])
    others = others.groupBy("of").agg(F.collect_set("place").alias("others"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(anchors, "of", "left")
        .join(others, "of", "left")
        .select("doc_id", "body", "anchors", "others")
        .mapInArrow(removed, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    )
