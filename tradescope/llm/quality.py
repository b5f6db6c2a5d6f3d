"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. The vector of a word's meaning is the
sum of the random vectors of the words around it, over the whole corpus. A document
is described by the mean and spread of its words' vectors and by how much neighbouring
words agree; a network with one hidden layer turns that into a probability, which is
calibrated by a temperature on labelled documents that it has not seen.

Words are told apart by a checksum with ``BUCKETS`` values, so the vectors have one
size whatever the corpus holds; rare words share vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, send_package, slices
from tradescope.llm.samples import sample_ids

THRESHOLD = 0.3
BUCKETS, SIZE = 16384, 32
# Entries of a random vector that are not zero, and neighbours that count on either side.
MARKS, REACH = 2, 2
# Bound of the labelled sample, for each of the two labels; only its pooled vectors come to the driver.
SAMPLE_TEXTS = 4000
HIDDEN, ROUNDS = 16, 20

# Texts are read in pieces of at most this size, cut at a blank where there is one.
PIECE_BYTES = 1 << 17
# Kinds of bytes: white space, signs, and letters or digits; bytes above 127 belong to letters outside ASCII.
_KINDS = np.array([0 if chr(b).isspace() else 2 if b > 127 or chr(b).isalnum() else 1 for b in range(128)] + [2] * 128, np.uint8)


def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of an odd number and of its inverse, all modulo 2 ** 64."""
    factor, values = 0x9E3779B97F4A7C15, np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
    powers = [np.cumprod(np.full(PIECE_BYTES, base, np.uint64)) for base in (factor, pow(factor, -1, 1 << 64))]
    return values, *powers


class Words:
    """Words of texts as bucket numbers, by a polynomial hash over all bytes at once.

    A word is a run of letters and digits or a run of signs.
    """

    def __init__(self):
        self.values, self.powers, self.inverses = _hash_tables()

    def __call__(self, texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For packs of pieces: all words, the place of each piece's first word, and the number of its text."""
        pack, owners, size = [], [], 0
        for number, text in enumerate(texts):
            for piece in _pieces(text or b""):
                if size + len(piece) >= PIECE_BYTES:
                    yield self._buckets(pack, owners)
                    pack, owners, size = [], [], 0
                pack.append(piece)
                owners.append(number)
                size += len(piece) + 1
        if pack:
            yield self._buckets(pack, owners)

    def _buckets(self, pack: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\n".join(pack) + b"\n", np.uint8)
        kinds = _KINDS[data]
        borders = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        if kinds[0]:
            borders = np.concatenate([[0], borders])
        inside = kinds[borders[:-1]] > 0
        starts, ends = borders[:-1][inside], borders[1:][inside]
        sums = np.cumsum(self.values[data] * self.powers[:len(data)])
        hashes = (sums[ends - 1] - sums[starts] + self.values[data[starts]] * self.powers[starts]) * self.inverses[starts]
        words = ((hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)).astype(np.int64) % BUCKETS
        piece_starts = np.cumsum([0] + [len(piece) + 1 for piece in pack[:-1]])
        firsts = np.searchsorted(starts, piece_starts)
        filled = np.diff(firsts, append=len(words)) > 0
        return words, firsts[filled], np.array(owners)[filled]


def _pieces(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = start + PIECE_BYTES - 2
        if end < len(text):
            end = max(text.rfind(b" ", start + 1, end), text.rfind(b"\n", start + 1, end), -1)
            end = end if end > start else start + PIECE_BYTES - 2
        yield text[start:end]
        start = end


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Every bucket's sparse random vector: the places of its entries and their signs."""
    chance = np.random.default_rng(7)
    return chance.integers(0, SIZE, (MARKS, BUCKETS)), chance.choice([-1, 1], (MARKS, BUCKETS))


def _add_neighbours(totals: np.ndarray, words: np.ndarray, firsts: np.ndarray, marks: tuple) -> None:
    """Add the random vectors of each word's neighbours in the same piece to the word's cells."""
    piece = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(words)))
    for distance in range(1, REACH + 1):
        same = piece[distance:] == piece[:-distance]
        left, right = words[:-distance][same], words[distance:][same]
        for places, signs in zip(*marks):
            np.add.at(totals, left * SIZE + places[right], signs[right])
            np.add.at(totals, right * SIZE + places[left], signs[left])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all buckets, from the neighbours of every word in all texts of ``docs``.

    Each task adds up its own texts; Spark adds up the tasks. A bucket without words has a zero vector.
    """
    send_package(docs.sparkSession.sparkContext)

    def add_up(batches):
        totals, marks, words_of = np.zeros(BUCKETS * SIZE, np.int64), _random_vectors(), Words()
        for batch in slices(batches):
            for words, firsts, _ in words_of(batch.column("text").to_pylist()):
                if len(words):
                    _add_neighbours(totals, words, firsts, marks)
        totals = totals.reshape(BUCKETS, SIZE)
        used = np.flatnonzero(totals.any(axis=1))
        rows = pa.FixedSizeListArray.from_arrays(pa.array(totals[used].ravel()), SIZE)
        yield pa.record_batch([pa.array(used, pa.int32()), rows.cast(pa.list_(pa.int64()))], ["bucket", "total"])

    parts = _as_bytes(docs).select("text").mapInArrow(add_up, "bucket int, total array<bigint>")
    rows = parts.groupBy("bucket").agg(*[F.sum(F.col("total")[i]) for i in range(SIZE)]).collect()
    vectors = np.zeros((BUCKETS, SIZE))
    for bucket, *total in rows:
        vectors[bucket] = total
    used = vectors.any(axis=1)
    # What all words have in common tells nothing.
    common = vectors.sum(axis=0) / max(1e-9, np.linalg.norm(vectors.sum(axis=0)))
    vectors -= np.outer(vectors @ common, common)
    vectors[used] /= np.linalg.norm(vectors[used], axis=1, keepdims=True) + 1e-9
    return vectors.astype(np.float32)


def _as_bytes(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(CAST(text AS STRING) AS BINARY) AS text")


class Pooling:
    """Describes texts by the mean and spread of their words' vectors and the mean product of neighbours."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.words = vectors, Words()

    def __call__(self, texts: list[bytes | None]) -> np.ndarray:
        """One row a text; a text without words gives zeros."""
        sums, counts = np.zeros((len(texts), 3, SIZE)), np.zeros((len(texts), 1))
        for words, firsts, owners in self.words(texts):
            if len(words):
                found = self.vectors.take(words, axis=0)
                for owner, start, end in zip(owners, firsts, np.append(firsts[1:], len(words))):
                    piece = found[start:end]
                    sums[owner] += [piece.sum(axis=0), np.einsum("ij,ij->j", piece, piece),
                                    np.einsum("ij,ij->j", piece[1:], piece[:-1])]
                    counts[owner] += end - start
        mean, squares, products = np.moveaxis(sums / np.maximum(counts, 1)[:, None], 1, 0)
        return np.hstack([mean, np.sqrt(np.maximum(squares - mean ** 2, 0)), products])


@dataclass
class QualityModel:
    """Word vectors and network; about two megabytes, whatever it was trained on."""

    vectors: np.ndarray
    middle: np.ndarray
    width: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner = np.tanh(_with_one((pooled - self.middle) / self.width) @ self.hidden)
        return _with_one(inner) @ self.out / self.temperature

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        if not hasattr(self, "_pool"):
            self._pool = Pooling(self.vectors)
        return _sigmoid(self.logits(self._pool(texts)))


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, good_share: float) -> QualityModel:
    """Train on pooled vectors with labels 0 and 1. ``good_share`` is the share of label 1 among all labelled rows.

    A fifth of the rows sets the temperature. Without examples of both labels every text gets that share.
    """
    width = pooled.shape[1] if len(pooled) else 3 * SIZE
    model = QualityModel(vectors, np.zeros(width), np.ones(width), np.zeros((width + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    counts = np.bincount(labels.astype(int), minlength=2)
    if counts.min() < 10:
        share = np.clip(good_share, 1e-3, 1 - 1e-3)
        model.out[-1] = np.log(share / (1 - share))
        return model
    # The sample holds as many rows of either label as it can; the weights restore their true shares.
    weight = np.where(labels == 1, good_share / counts[1], (1 - good_share) / counts[0]) * len(labels)
    tuning = np.arange(len(labels)) % 5 == 0
    model.middle, model.width = pooled[~tuning].mean(axis=0), pooled[~tuning].std(axis=0) + 1e-4
    _fit(model, pooled[~tuning], labels[~tuning], weight[~tuning])
    logits = model.logits(pooled[tuning])

    def loss(temperature: float) -> float:
        signed = np.where(labels[tuning] == 1, logits, -logits) / temperature
        return float((weight[tuning] * np.logaddexp(0, -signed)).sum())

    model.temperature = min(np.geomspace(0.25, 8, 61), key=loss)
    return model


def _fit(model: QualityModel, pooled: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
    """Gradient descent with Adam's step sizes over small groups of rows."""
    chance = np.random.default_rng(11)
    rows = _with_one((pooled - model.middle) / model.width)
    model.hidden = chance.normal(0, 1 / np.sqrt(rows.shape[1]), (rows.shape[1], HIDDEN))
    layers = [model.hidden, model.out]
    speed, size = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    steps = [part for _ in range(ROUNDS) for part in np.array_split(chance.permutation(len(rows)), len(rows) // 200 + 1)]
    for step, part in enumerate(steps, 1):
        inner = np.tanh(rows[part] @ model.hidden)
        error = weight[part] * (_sigmoid(_with_one(inner) @ model.out) - labels[part]) / len(part)
        slopes = [rows[part].T @ (np.outer(error, model.out[:-1]) * (1 - inner ** 2)), _with_one(inner).T @ error]
        for layer, slope, v, s in zip(layers, slopes, speed, size):
            slope += 1e-3 * layer
            v += 0.1 * (slope - v)
            s += 0.01 * (slope ** 2 - s)
            layer -= 0.005 * (v / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)


def train_on_table(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Word vectors from all of ``docs``, and a network trained on a sample of the labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are ignored). At most
    SAMPLE_TEXTS documents of each label are trained on, each id once.
    """
    known = labels.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(quality AS INT) AS quality").where("quality IN (0, 1)")
    share = known.agg(F.avg("quality")).first()[0] or 0.0
    vectors = word_vectors(docs)
    sent = docs.sparkSession.sparkContext.broadcast(vectors)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        pooled = [row.tobytes() for row in Pooling(sent.value)(batch.column("text").to_pylist()).astype("<f4")]
        return pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(pooled, pa.binary())],
                               ["doc_id", "quality", "pooled"])

    chosen = _as_bytes(docs).join(F.broadcast(sample_ids(known, "quality", SAMPLE_TEXTS)), "doc_id")
    rows = (map_slices(chosen, work, "doc_id long, quality int, pooled binary")
            .groupBy("doc_id", "quality").agg(F.min("pooled").alias("pooled")).collect())
    rows.sort(key=lambda row: row.doc_id)
    pooled = np.frombuffer(b"".join(row.pooled for row in rows), "<f4").reshape(len(rows), 3 * SIZE).astype(float)
    return train(vectors, pooled, np.array([row.quality for row in rows], float), share)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from its whole text only.

    Missing texts count as empty; an empty text has a score like any other. Repeated
    rows are scored each, rows without ``doc_id`` too, and other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = sent.value.scores(batch.column("text").to_pylist())
        return pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_slices(_as_bytes(docs), work, "doc_id long, score double")
