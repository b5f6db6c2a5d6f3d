"""Language identification by known words first, then by parts of words.

A word seen in training scores each language by the logarithm of its frequency
there. An unseen word is scored by its longest known character n-grams: if none
of one length is known, the next shorter length is tried. The language with the
highest sum over all words of a text wins.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, texts_of
from tradescope.llm.samples import sample_ids

UNDETERMINED = "und"
# Bounds of the labelled sample that is brought to the driver for training, per language.
SAMPLE_TEXTS, LONGEST_SAMPLE_TEXT = 1500, 20_000
# The most frequent words and n-grams that the model keeps.
KNOWN_WORDS, KNOWN_GRAMS = 50_000, 100_000
GRAM_LENGTHS = (5, 4, 3, 2, 1)
# Unseen words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 400_000

# Signs such as ½ or ② count as parts of words but aren't letters.
_parts_of = re.compile(r"[^\W\d_]+").findall


def words_of(text: str) -> list[str]:
    return [part for part in _parts_of(text) if part.isalpha() or any(map(str.isalpha, part))]


def _grams(word: str, length: int) -> list[str]:
    marked = f" {word} " if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def _log_shares(counts: dict[str, Counter], languages: list[str], keep: int) -> dict[str, np.ndarray]:
    """For the most frequent entries, the log of their smoothed share in every language."""
    total = sum(counts.values(), Counter())
    sizes = np.array([sum(counts[name].values()) for name in languages]) + 0.5 * (len(total) + 1)
    return {entry: np.log((np.array([counts[name][entry] for name in languages]) + 0.5) / sizes).astype(np.float32)
            for entry, _ in total.most_common(keep)}


class LanguageModel:
    """Log frequencies of words and of character n-grams per language."""

    def __init__(self, texts: list[str], labels: list[str]):
        self.languages = sorted(set(labels))
        words = {name: Counter() for name in self.languages}
        for text, label in zip(texts, labels):
            words[label].update(words_of(text.lower()))
        self.words = _log_shares(words, self.languages, KNOWN_WORDS)
        self.grams: dict[str, np.ndarray] = {}
        for length in GRAM_LENGTHS:
            grams = {name: Counter() for name in self.languages}
            for name in self.languages:
                for word in words[name]:
                    grams[name].update(_grams(word, length))
            self.grams |= _log_shares(grams, self.languages, KNOWN_GRAMS // len(GRAM_LENGTHS))

    def backed_off(self, word: str) -> np.ndarray:
        """Scores of an unseen word: the mean over its known n-grams of the longest length that has any."""
        for length in GRAM_LENGTHS:
            known = [self.grams[gram] for gram in _grams(word, length) if gram in self.grams]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages), np.float32)

    def _forget(self) -> None:
        self._places = {word: place for place, word in enumerate(self.words)}
        self._scores = np.zeros((len(self.words) + REMEMBERED_WORDS, len(self.languages)), np.float32)
        if self.words:
            self._scores[:len(self.words)] = list(self.words.values())

    def _place(self, word: str) -> int:
        place = len(self._places)
        self._scores[place] = self.backed_off(word)
        self._places[word] = place
        return place

    def predict(self, text: str) -> tuple[str, float]:
        """The language of a text and how clearly it leads, from 0 to 1; no letters or no training: undetermined, 0."""
        words = words_of(text.lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if not hasattr(self, "_places") or len(self._places) + len(words) > len(self._scores):
            self._forget()
        if len(words) > REMEMBERED_WORDS:
            counted = Counter(words)
            totals = sum(n * self.words.get(w, self.backed_off(w)) for w, n in counted.items()).astype(np.float64)
        else:
            known = self._places
            places = [known[w] if w in known else self._place(w) for w in words]
            totals = self._scores[places].sum(axis=0, dtype=np.float64)
        odds = np.exp(totals - totals.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())

    def __getstate__(self):
        return {name: getattr(self, name) for name in ("languages", "words", "grams")}


def train_on_table(docs: DataFrame) -> LanguageModel:
    """Train on the texts that carry a ``lang``: of each language at most SAMPLE_TEXTS documents, chosen by a hash.

    Of a text longer than LONGEST_SAMPLE_TEXT characters that many are learned from; an id counts once.
    """
    labelled = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(lang AS STRING) AS lang",
                               f"left(CAST(text AS STRING), {LONGEST_SAMPLE_TEXT}) AS text").where("length(text) > 0")
    chosen = sample_ids(labelled, "lang", SAMPLE_TEXTS)
    rows = labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text")).collect()
    rows.sort()
    return LanguageModel([row.text for row in rows], [row.lang for row in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text only.

    Missing texts and texts without a letter are undetermined, with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [sent.value.predict(text) for text in texts_of(batch)]
        return pa.record_batch([batch.column("doc_id"), pa.array([name for name, _ in found], pa.string()),
                                pa.array([score for _, score in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(rows, work, "doc_id long, lang_pred string, score double")
