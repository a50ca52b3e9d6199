"""Which tokens of one tokenizer cover the same bytes as which tokens of another."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pedalcube.llm.storage import store
from pedalcube.llm.token_text import text_encoder

ALIGNED = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, times binary, pairs array<long>, documents array<int>"
ALIGNED_ARROW = pa.schema(
    [("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
     ("groups_sha256", pa.string()), ("links", pa.binary()), ("times", pa.binary()), ("pairs", pa.list_(pa.int64())), ("documents", pa.list_(pa.int32()))]
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def coalesced_groups(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Group number of each interval: a new group begins where a start reaches every earlier end."""
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    begins = np.concatenate(([0], starts[order][1:] >= reached[:-1]))
    groups = np.empty(len(starts), np.int64)
    groups[order] = np.cumsum(begins)
    return groups


def overlapping(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping intervals, as positions in A and in B; both lists ascend and do not overlap within."""
    first = np.searchsorted(ends_b, starts_a, "right")
    count = np.maximum(np.searchsorted(starts_b, ends_a, "left") - first, 0)
    in_a = np.repeat(np.arange(len(starts_a)), count)
    return in_a, np.arange(len(in_a)) + np.repeat(first - np.cumsum(count) + count, count)


class _Vocabulary:
    """Bytes, byte length and decimal digits of each id."""

    def __init__(self, entries: list[bytes]):
        self.entries = entries
        self.sizes = np.array([len(entry) for entry in entries])
        self.digits = np.array([str(i).encode() for i in range(len(entries))])

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(map(self.entries.__getitem__, ids.tolist())) == text


def _byte_level_alphabet() -> dict[str, int]:
    """The letter that stands for each byte: itself if it prints in Latin-1, else the next one from U+0100."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printing]
    return {chr(byte): byte for byte in printing} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TextAligner:
    """Tokens of a byte-level BPE file (A) and of a piece model with byte fallback (B), over the same bytes.

    Both see the text with one space before it.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.encoder = text_encoder(byte_level)
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        letters = _byte_level_alphabet()
        entries = {i: token for token, i in self.encoder.tokenizer.get_vocab().items()}
        self.a = _Vocabulary([bytes(letters[c] for c in entries.get(i, "")) for i in range(max(entries) + 1)])
        self.b = _Vocabulary([self._piece(i) for i in range(self.pieces.get_piece_size())])

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids in A and in B; none for an empty text or one that either of them does not spell byte for byte."""
        if text:
            # A full stop before a space is a token of its own, and the space then stands before a word like any other.
            a = np.frombuffer(self.encoder.ids(". " + text), "<u4")[1:]
            b = np.array(self.pieces.encode(text, num_threads=1), "<u4")
            spelled = (" " + text).encode()
            if self.a.spells(a, spelled) and self.b.spells(b, spelled):
                return a, b
        return np.empty(0, "<u4"), np.empty(0, "<u4")

    def align(self, texts: list[str | None]) -> tuple[list[dict], np.ndarray, np.ndarray]:
        """Counts and groups of each text, and of all links the text's number and the id pair (A id times size of B, plus B id)."""
        tokens = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(pair[k]) for pair in tokens]) for k in (0, 1))
        a, b = (np.concatenate([pair[k] for pair in tokens]).astype(np.int64) for k in (0, 1))
        if not len(a):
            return [dict(n_a=0, n_b=0, n_groups=0, n_links=0, groups_sha256="") for _ in texts], a, a
        # Texts lie end to end: A and B both end where a text ends, so that no group and no link crosses.
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        starts_a, starts_b = ends_a - self.a.sizes[a], ends_b - self.b.sizes[b]
        side = np.repeat([0, 1], [len(a), len(b)])
        groups = coalesced_groups(np.concatenate((starts_a, starts_b)), np.concatenate((ends_a, ends_b)), side)
        in_a, in_b = overlapping(starts_a, ends_a, starts_b, ends_b)
        text_of = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.bincount(text_of, np.diff(groups[: len(a)], prepend=-1) > 0, len(texts)).astype(int)
        n_links = np.bincount(text_of[in_a], minlength=len(texts))
        written = self._written(a, b, groups, side, n_a + n_b)
        found = [
            dict(n_a=x, n_b=y, n_groups=g, n_links=n, groups_sha256=hashlib.sha256(text).hexdigest() if x else "")
            for x, y, g, n, text in zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), written)
        ]
        return found, text_of[in_a], a[in_a] * len(self.b.entries) + b[in_b]

    def _written(self, a: np.ndarray, b: np.ndarray, groups: np.ndarray, side: np.ndarray, n_tokens: np.ndarray) -> Iterator[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        place = 2 * groups + side
        order = np.argsort(place, kind="stable")
        digits = np.concatenate((self.a.digits[a], self.b.digits[b]))[order]
        last = np.diff(place[order], append=-1) != 0
        sign = np.where(last, np.where(side[order], b";", b"|"), b",")
        letters = np.concatenate((digits.view(np.uint8).reshape(len(digits), -1), sign.view(np.uint8)[:, None]), axis=1)
        used = letters > 0
        ends = np.concatenate(([0], np.cumsum(used.sum(axis=1))))[np.concatenate(([0], np.cumsum(n_tokens)))]
        line = letters[used].tobytes()
        return (line[start : max(start, end - 1)] for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()))


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> TextAligner:
    return TextAligner(byte_level, pieces)


def _distinct_links(text_of: np.ndarray, pairs: np.ndarray, n_pairs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair and number of occurrences of each pair that a text holds."""
    keys, times = np.unique(text_of * n_pairs + pairs, return_counts=True)
    return keys // n_pairs, keys % n_pairs, times


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: bytes, slice_chars: int = 1 << 19, chunk_links: int = 1 << 22) -> DataFrame:
    """Groups of tokens that cover the same bytes, and how usual each document's token links are in the corpus.

    ``byte_level`` is the content of a byte-level BPE file of the tokenizers
    library (A), ``pieces`` that of a sentencepiece model with byte fallback (B).
    Two tokens are linked where their byte ranges overlap.  The count of an id
    pair is the number of documents in which it is linked.

    Returns per row of ``documents``: doc_id, n_a, n_b (tokens), n_groups,
    n_links, n_best (links whose pair has the highest count among the pairs of
    its A id, ties included), count_sum (counts of the pairs of all links) and
    groups_sha256 (of the groups written as ``a1,a2|b1;a3|b2,b3``).  A null or
    empty text, and one that a tokenizer changes, has zeros and an empty string.
    Repeated rows count as documents of their own.

    Each task gathers documents into chunks of at least ``chunk_links`` distinct
    links.  A chunk asks for the count of each of its pairs once, however many
    documents hold it, so that very common pairs are no burden, and its counts
    come back to one task of bounded size.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        n_pairs = len(aligner.a.entries) * len(aligner.b.entries)
        chunk = TaskContext.get().partitionId() << 33
        rows, texts, links = [], [], []

        def take_texts() -> None:
            found, text_of, pairs = aligner.align(texts)
            text_of, pairs, times = _distinct_links(text_of, pairs, n_pairs)
            links.append((text_of + len(rows) - len(texts), pairs, times))
            for row, counts in zip(rows[len(rows) - len(texts) :], found):
                row.update(counts)
            texts.clear()

        def whole_chunk() -> pa.RecordBatch:
            text_of, pairs, times = (np.concatenate(column) for column in zip(*links))
            distinct, place, count = np.unique(pairs, return_inverse=True, return_counts=True)
            ends = np.searchsorted(text_of, np.arange(1, len(rows)))
            for row, places, n in zip(rows, np.split(place.astype("<u4"), ends), np.split(times.astype("<u4"), ends)):
                # Ascending places are kept as steps, which take less room.
                row.update(chunk=chunk, links=np.diff(places, prepend=places.dtype.type(0)).tobytes(), times=n.tobytes())
            summary = dict(chunk=chunk, pairs=distinct, documents=count.astype(np.int32))
            batch = pa.RecordBatch.from_pylist([*rows, summary], ALIGNED_ARROW)
            rows.clear()
            links.clear()
            return batch

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                rows.append({"doc_id": doc_id.as_py()})
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= slice_chars:
                    take_texts()
                    held = 0
                    if sum(len(pairs) for _, pairs, _ in links) >= chunk_links:
                        yield whole_chunk()
                        chunk += 1
        if texts:
            take_texts()
        if rows:
            yield whole_chunk()

    def with_counts(documents: pa.Table, counts: pa.Table) -> pa.Table:
        at = counts["place"].to_numpy()
        count, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        count[at], best[at] = counts["count"].to_numpy(), counts["best"].to_numpy()
        n_best, count_sum = [], []
        for links, times in zip(documents["links"], documents["times"]):
            places = np.cumsum(np.frombuffer(links.as_py(), "<u4"), dtype=np.int64)
            times = np.frombuffer(times.as_py(), "<u4").astype(np.int64)
            n_best.append(int(best[places] @ times))
            count_sum.append(int(count[places] @ times))
        columns = {name: documents[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        return pa.table({**columns, "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64()), "groups_sha256": documents["groups_sha256"]})

    size_b = SentencePieceProcessor(model_proto=pieces).get_piece_size()
    found = store(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED), "aligned-tokens")
    chunk_pairs = found.filter("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "held"))
    chunk_pairs = chunk_pairs.select("chunk", "place", F.col("held.pairs").alias("pair"), F.col("held.documents").alias("documents"))
    counts = store(chunk_pairs.groupBy("pair").agg(F.sum("documents").alias("count")), "pair-counts")
    counts = counts.withColumn("a", F.expr(f"pair div {size_b}"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    answers = chunk_pairs.join(counts, "pair").select(F.col("chunk").alias("for_chunk"), "place", "count", "best")
    rows = found.filter("pairs is null").drop("pairs", "documents")
    return rows.groupBy("chunk").cogroup(answers.groupBy("for_chunk")).applyInArrow(with_counts, RESULT)
