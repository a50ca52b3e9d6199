"""Text quality learned from labelled documents, on word vectors of the whole corpus."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.llm.storage import store

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ROWS, DIMENSIONS = 1 << 15, 32
PARTS = 16
BLOCK_WORDS = 1 << 19


class _Units(dict):
    """Rows of the vector table for a word and for its last three characters, packed into one integer."""

    def __missing__(self, word: str) -> int:
        rows = crc32(word.encode()) % ROWS << 32 | crc32(word[-3:].encode(), 1) % ROWS
        if len(self) >= 1_000_000:
            self.clear()
        if len(word) <= 64:
            self[word] = rows
        return rows


def _unit_rows(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the two table rows of each word, one above the other."""
    units = _Units()
    for text in texts:
        packed = np.array(list(map(units.__getitem__, WORD.findall(text or ""))), np.int64)
        yield np.stack((packed >> 32, packed & 0xFFFFFFFF))


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The sparse random vector of each table row: two places and their signs."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (2, ROWS)), random.choice((-1, 1), (2, ROWS))


def context_sums(texts: list[np.ndarray]) -> np.ndarray:
    """For each table row, the sum of the index vectors of the words beside its words."""
    places, signs = _index_vectors()
    units = np.concatenate(texts, axis=1)
    text_of = np.repeat(np.arange(len(texts)), [text.shape[1] for text in texts])
    left = np.flatnonzero(text_of[1:] == text_of[:-1])
    sums = np.zeros(ROWS * DIMENSIONS)
    for word, neighbour in ((left, left + 1), (left + 1, left)):
        for row in units[:, word]:
            for beside in units[:, neighbour]:
                for place, sign in zip(places, signs):
                    sums += np.bincount(row * DIMENSIONS + place[beside], sign[beside], len(sums))
    return sums


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Random-indexing vectors of all words of all documents, ``ROWS`` rows of length one (or zero).

    A word's vector is the sum of fixed random vectors of the words next to it.
    Words share ``ROWS`` rows by checksum, so that the table has the same size
    for every corpus.  Each task adds up its own texts and hands on only the
    cells that are not zero.
    """
    cells = ROWS * DIMENSIONS // PARTS

    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, words = np.zeros(ROWS * DIMENSIONS), [], 0
        for batch in batches:
            for units in _unit_rows(batch.column(0).to_pylist()):
                held.append(units)
                words += units.shape[1]
                if words >= BLOCK_WORDS:
                    total += context_sums(held)
                    held, words = [], 0
        if held:
            total += context_sums(held)
        yield from parts(total.reshape(PARTS, cells))

    def parts(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        for part, row in enumerate(sums):
            places = np.flatnonzero(row)
            if len(places):
                values = [[part], [places.astype("<u4").tobytes()], [row[places].astype("<f8").tobytes()]]
                yield pa.record_batch([pa.array(v, t) for v, t in zip(values, (pa.int32(), pa.binary(), pa.binary()))], ["part", "places", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, cells))
        for batch in batches:
            for part, places, sums in zip(*(column.to_pylist() for column in batch.columns)):
                total[part, np.frombuffer(places, "<u4")] += np.frombuffer(sums, "<f8")
        yield from parts(total)

    schema = "part int, places binary, sums binary"
    sums = documents.select("text").mapInArrow(task_sums, schema).repartition(PARTS, "part").mapInArrow(added, schema)
    vectors = np.zeros((PARTS, cells))
    for part, places, values in sums.toLocalIterator():  # PARTS rows, ROWS * DIMENSIONS numbers at most
        vectors[part, np.frombuffer(places, "<u4")] = np.frombuffer(values, "<f8")
    vectors = vectors.reshape(ROWS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(units: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and deviation of the vectors of a text's words, and the logarithm of their number."""
    found = np.concatenate((vectors[units[0]], vectors[units[1]]), axis=1)
    if not len(found):
        return np.zeros(4 * DIMENSIONS + 1, np.float32)
    return np.concatenate((found.mean(axis=0), found.std(axis=0), [np.log1p(len(found))]))


def document_features(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """doc_id and features (16-bit floats) of each document."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(units, vectors).astype("<f2").tobytes() for units in _unit_rows(batch.column(1).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "features"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(features, "doc_id long, features binary")


def row_products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``rows @ weights``, where no row's result depends on the rows beside it, not even in its last digit.

    Matrix libraries add up in an order that varies with the number of rows.
    """
    total = np.zeros((len(rows), weights.shape[1]))
    for column, weight in zip(np.ascontiguousarray(rows.T), weights):
        total += column[:, None] * weight
    return total


@dataclass
class QualityNetwork:
    """Two layers: tanh units and one logistic output, whose logit is divided by a temperature."""

    mean: np.ndarray
    deviation: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.hidden + self.hidden_bias)

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh(row_products((features - self.mean) / self.deviation, self.hidden) + self.hidden_bias)
        return row_products(hidden, self.output[:, None])[:, 0] + self.output_bias

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -60, 60)))

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, units: int = 32, epochs: int = 60, rate: float = 3e-3, decay: float = 1e-4) -> QualityNetwork:
        """Train on four fifths of the rows; the others set the temperature.

        Without any rows every score is one half.
        """
        random, width = np.random.default_rng(11), features.shape[1]
        calibration = np.arange(len(labels)) % 5 == 4
        x, y = features[~calibration], labels[~calibration]
        mean, deviation = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(width), np.ones(width))
        network = cls(mean, deviation, random.normal(0, width**-0.5, (width, units)), np.zeros(units), np.zeros(units), np.zeros(1))
        x = (x - mean) / deviation
        weights = [network.hidden, network.hidden_bias, network.output, network.output_bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs if len(x) else 0):
            for rows in np.array_split(random.permutation(len(x)), -(-len(x) // 128)):
                hidden = network._hidden(x[rows])
                error = (1 / (1 + np.exp(-(hidden @ network.output + network.output_bias))) - y[rows]) / len(rows)
                behind = np.outer(error, network.output) * (1 - hidden**2)
                slopes = [x[rows].T @ behind + decay * network.hidden, behind.sum(axis=0), hidden.T @ error + decay * network.output, error.sum(keepdims=True)]
                step += 1
                for weight, slope, (first, second) in zip(weights, slopes, moments):
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    weight -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if calibration.any():
            margins = (2 * labels[calibration] - 1) * network.logits(features[calibration])
            network.temperature = min(np.geomspace(0.2, 20, 60), key=lambda t: np.logaddexp(0, -margins / t).mean())
        return network


def score_quality(documents: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """Probability that a document is of label 1, learned from ``labels`` (doc_id, quality 0 or 1).

    Word vectors come from all documents.  The network learns from labelled
    documents, at most ``most_labels`` of them, chosen by a hash of doc_id; rows
    without a label do not count.  Returns doc_id and score per row of
    ``documents``.  A null text is an empty one, and gets the score of a text
    without words.  Without labels every score is 0.5.
    """
    features = store(document_features(documents, word_vectors(documents)), "text-features")
    by_hash = F.xxhash64("doc_id")
    chosen = labels.filter("quality is not null").select(F.col("doc_id").cast("long"), "quality").orderBy(by_hash, "doc_id", "quality").limit(most_labels)
    known = features.join(chosen, "doc_id").orderBy(by_hash, "doc_id", "quality", "features").limit(most_labels)
    rows = known.select("features", "quality").collect()
    wide = lambda values: np.frombuffer(b"".join(values), "<f2").reshape(-1, 4 * DIMENSIONS + 1).astype(np.float64)
    network = QualityNetwork.fit(wide([row.features for row in rows]), np.array([row.quality for row in rows], float))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = network.scores(wide(batch.column(1).to_pylist()))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return features.mapInArrow(scored, "doc_id long, score double")
