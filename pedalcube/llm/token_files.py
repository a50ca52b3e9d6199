"""Token files: one long array of ids, with document boundaries in Elias-Fano code."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcube.llm.token_text import text_encoder

SAMPLE = 64
FORMAT = "shard int, block int, doc_ids array<long>, n_ids long, ids binary, low_width int, low binary, high binary, samples binary"


class EliasFano:
    """Ascending integers in about 2 + log2(largest / count) bits each, with access by position.

    The low bits of each value are kept as they are.  The rest is a row of bits
    in which the i-th 1 stands at place (value >> low_width) + i.  ``samples``
    has the place of every 64th 1, from where :meth:`select` counts on.
    """

    def __init__(self, low_width: int, low: bytes, high: bytes, samples: bytes):
        self.low_width = low_width
        self.low = np.frombuffer(low, np.uint8)
        self.high = np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count, largest = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (largest // count).bit_length() - 1) if count else 0
        low = (values[:, None] >> np.arange(width)) & 1
        places = (values >> width) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(width, pack(low), pack(high), places[::SAMPLE].astype("<u4").tobytes())

    def _low(self, i: int) -> int:
        at, width = i * self.low_width, self.low_width
        part = int.from_bytes(self.low[at // 8 : (at + width + 7) // 8].tobytes(), "little")
        return part >> at % 8 & (1 << width) - 1

    def select(self, i: int) -> int:
        """The i-th value."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, ones = at // 8, np.bitwise_count(self.high[at // 8] & (0xFF >> (8 - at % 8)))
        left += int(ones)  # counted from the start of the sample's byte
        while left >= (here := int(np.bitwise_count(self.high[byte]))):
            left, byte = left - here, byte + 1
        place = 8 * byte + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[left])
        return (place - i << self.low_width) + self._low(i)

    def values(self, count: int) -> np.ndarray:
        """All values at once."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:count]
        low = np.unpackbits(self.low, count=count * self.low_width, bitorder="little").reshape(count, self.low_width)
        return (places - np.arange(count) << self.low_width) + low.astype(np.int64) @ (1 << np.arange(self.low_width))


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, block_ids: int = 1 << 20
) -> None:
    """Encode every text and write the ids to ``path``, in ascending order of doc_id.

    ``tokenizer`` is the content of a tokenizer file.  Each document ends with
    ``end_id``; a null or empty text has this id alone.  A file of the Parquet
    dataset holds the documents of one range of doc_ids, in blocks of about
    ``block_ids`` ids: the ids on end (16 bits each where they fit) and the end
    of each document among them.  A document lies in one block.
    """
    narrow = text_encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16
    names = [part.split()[0] for part in FORMAT.split(", ")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        doc_ids, texts, held, block, shard = [], [], 0, 0, TaskContext.get().partitionId()

        def row() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            ends = EliasFano.of(np.cumsum([len(t) // 4 for t in texts]))
            values = [shard, block, doc_ids, len(ids), ids.astype("<u2" if narrow else "<u4").tobytes()]
            values += [ends.low_width, ends.low.tobytes(), ends.high.tobytes(), ends.samples.tobytes()]
            return pa.RecordBatch.from_pylist([dict(zip(names, values))], schema)

        schema = pa.schema(
            [("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("ids", pa.binary()),
             ("low_width", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())]
        )
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(encoder.ids(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= block_ids:
                    yield row()
                    doc_ids, texts, held, block = [], [], 0, block + 1
        if texts:
            yield row()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(encoded, FORMAT)
    blocks.write.option("compression", "zstd").parquet(path)


def token_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_token_files`, read back.

    Returns doc_id, start (number of ids before the document in the whole
    array), n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers).
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                count = len(row["doc_ids"])
                ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // row['n_ids']}").astype("<u4")
                ends = EliasFano(row["low_width"], row["low"], row["high"], row["samples"]).values(count)
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [np.full(count, row["shard"]), np.full(count, row["block"]), row["doc_ids"], starts, ends - starts, sums]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["shard", "block", "doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    found = files.mapInArrow(documents, "shard long, block long, doc_id long, start long, n_tokens long, ids_crc32 long")
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    blocks = files.select("shard", "block", before(Window.partitionBy("shard").orderBy("block")).alias("block_start"))
    starts = blocks.join(shards, "shard").select(
        F.col("shard").cast("long"), F.col("block").cast("long"), (F.col("shard_start") + F.col("block_start")).alias("before")
    )
    return found.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
