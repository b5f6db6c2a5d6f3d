"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic
text. A short window of words that shrinks more under the toxic dictionary is
closer to toxic text. How many windows of a text do so, and by how many bytes,
is turned into a probability whose thresholds are calibrated on labelled texts
that the dictionaries have not seen.

Labels mark whole texts, most of which is ordinary prose. The toxic dictionary is
therefore trained on the wording that sets labelled texts apart; the prose that
both kinds share goes into both dictionaries, so that it cancels out.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, texts_of
from tradescope.llm.samples import sample_ids

THRESHOLD = 0.3
WINDOW_WORDS, WINDOW_STEP = 3, 2
# The compressor finds matches from six bytes on; wide borders make short whole words long enough.
BORDER = "  "
# Bounds of the labelled sample that is brought to the driver for training.
TOXIC_SAMPLE, ORDINARY_SAMPLE, LONGEST_SAMPLE_TEXT = 1500, 3000, 20_000
DICTIONARY_BYTES, WORDING_BYTES = 30_000, 10_000
# Saved bytes from which a window counts, one threshold for each feature.
SAVED_BYTES = (1, 2, 3, 4, 5, 6)


def _windows(text: str) -> list[bytes]:
    words = text.lower().split()
    return [f"{BORDER}{BORDER.join(words[i:i + WINDOW_WORDS])}{BORDER}".encode("utf-8", "replace")
            for i in range(0, max(1, len(words) - WINDOW_WORDS + WINDOW_STEP), WINDOW_STEP)]


def _length_under(content: bytes):
    """A function that gives the compressed form of a window under one dictionary."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=16, hash_log=17, chain_log=17, search_log=3, min_match=6, strategy=zstandard.STRATEGY_DFAST,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries and the calibration; small enough to send to every task."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def features(self, text: str) -> np.ndarray:
        """Of all windows of the text: mean saving, share and number that save enough bytes, largest saving."""
        if not hasattr(self, "_compress"):
            self._compress = _length_under(self.ordinary), _length_under(self.toxic)
        ordinary, toxic = self._compress
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in _windows(text)])
        reached = np.array([(saved >= least).sum() for least in SAVED_BYTES])
        return np.concatenate([[1.0, saved.mean(), max(saved.max(), 0) / 8],
                               reached / len(saved) * 10, np.log1p(reached)])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))

    def __getstate__(self):
        return {name: getattr(self, name) for name in ("ordinary", "toxic", "weights")}


def _fresh_words(texts: list[str]) -> list[str]:
    """Words of all lines, a line that several texts share taken once."""
    lines = dict.fromkeys(line for text in texts for line in text.lower().split("\n"))
    return [word for line in lines for word in line.split()]


def _stems(word: str) -> list[str]:
    """Beginnings of a word, the last one with its end."""
    word += " "
    return [word[:size] for size in range(min(4, len(word)), min(12, len(word)) + 1)]


def telling_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words of toxic texts that begin in a way which is clearly more frequent there, rarest first."""
    toxic_words, ordinary_words = _fresh_words(toxic), _fresh_words(ordinary)
    here = Counter(stem for word in toxic_words for stem in _stems(word))
    there = Counter(stem for word in ordinary_words for stem in _stems(word))
    share = len(toxic_words) / max(1, len(toxic_words) + len(ordinary_words))

    def tells(stem: str) -> bool:
        expected = share * (here[stem] + there[stem])
        return here[stem] >= min(3, 0.5 / share) * expected and here[stem] - expected >= 4 * np.sqrt(expected + 1)

    stems = {stem for stem in here if tells(stem)}
    found = Counter(word for word in toxic_words if not stems.isdisjoint(_stems(word)))
    return [word for word, _ in reversed(found.most_common())]


def _trained(windows: list[bytes], size: int) -> bytes:
    """Content of a trained dictionary; too few samples to train on are taken as they are."""
    try:
        return zstandard.train_dictionary(size, windows).as_bytes()[-size + 2000:]
    except zstandard.ZstdError:
        return b"".join(windows)[-size + 2000:]


def train(texts: list[str], toxic: list[bool], toxic_share: float) -> ToxicityModel:
    """Train on labelled texts. ``toxic_share`` is the share of toxic ones among all labelled rows.

    Without examples of both kinds nothing can be told apart, and the model gives that share to all texts.
    """
    bad = [t for t, is_toxic in zip(texts, toxic) if is_toxic]
    good = [t for t, is_toxic in zip(texts, toxic) if not is_toxic]
    n_features = 3 + 2 * len(SAVED_BYTES)
    if len(bad) < 6 or len(good) < 6:
        odds = np.clip(toxic_share, 1e-3, 1 - 1e-3)
        return ToxicityModel(b" ", b" ", np.eye(n_features)[0] * np.log(odds / (1 - odds)))
    # Two thirds train the dictionaries, the rest calibrates.
    learn_bad, learn_good = [[t for i, t in enumerate(kind) if i % 3] for kind in (bad, good)]
    wording = b"".join(f"{BORDER}{word}".encode() for word in telling_words(learn_bad, learn_good))[-WORDING_BYTES:]
    shared = _trained([w for text in learn_good for w in _windows(text)], DICTIONARY_BYTES)
    told = set(wording.decode("utf-8", "ignore").split())
    rare = [word for word in dict.fromkeys(_fresh_words(learn_good)) if len(word) > 5 and word not in told]
    filler = b"".join(f"{BORDER}{word}".encode("utf-8", "replace") for word in rare)[:len(wording)]
    # What comes last in a dictionary is matched first.
    model = ToxicityModel(shared + filler, shared + wording, np.zeros(n_features))
    rows = np.array([model.features(t) for kind in (bad, good) for t in kind[::3]])
    counts = [len(bad[::3]), len(good[::3])]
    labels = np.repeat([1.0, 0.0], counts)
    model.weights = _calibrate(rows, labels, np.repeat([toxic_share / counts[0], (1 - toxic_share) / counts[1]], counts))
    return model


def _calibrate(rows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, each row weighted to the classes' true shares."""
    weight = weight * len(labels)
    penalty = np.diag([1e-3] + [0.3] * (rows.shape[1] - 1))
    w = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (weight * (labels - p)) - penalty @ w
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + penalty, slope)
        w += step * min(1, 5 / (np.abs(step).max() + 1e-9))
    return w


def train_on_table(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). At most
    TOXIC_SAMPLE and ORDINARY_SAMPLE documents, chosen by a hash, are trained on, each
    id once; of a text longer than LONGEST_SAMPLE_TEXT characters that many count. This
    bounds what is broadcast and what comes to the driver.
    """
    known = labels.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(toxic AS INT) AS toxic").where("toxic IN (0, 1)")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = sample_ids(known.where("toxic = 1"), "toxic", TOXIC_SAMPLE).union(
        sample_ids(known.where("toxic = 0"), "toxic", ORDINARY_SAMPLE))
    rows = (docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"left(CAST(text AS STRING), {LONGEST_SAMPLE_TEXT}) AS text")
            .where("length(text) > 0").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).collect())
    rows.sort(key=lambda row: row.doc_id)
    return train([row.text for row in rows], [row.toxic == 1 for row in rows], share)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text only; missing texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [sent.value.score(text) for text in texts_of(batch)]
        return pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(rows, work, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([sent.value.score(text) < threshold for text in texts_of(batch)], pa.bool_()))

    return map_slices(docs, keep, docs.schema)
