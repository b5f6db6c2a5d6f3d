"""Ranked lexical search of a whole corpus for a table of items, by trees of frequent terms.

A document is reduced to how often it holds each term of the items, most frequent terms
first. In each task these vectors form prefix trees. A subtree keeps the largest count of
each of its terms and the smallest length norm, which bound the score of all documents
below. The search goes down depth first for all items at once and leaves a subtree when
no item could still find a better document there than those it has.

A term's weight is floor(1000 ln((2 N + 2) / (2 df + 1))) for N documents with terms, df of
them with this one. A document's score for an item adds, for each of the item's terms,
weight * (10^9 tf div (1000 tf + 12 m)) with m = 75 + 25 n N div L, for tf occurrences in
the document, n terms in it and L in all documents. All but the logarithm is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, slices
from tradescope.session import materialize

# Bytes of item texts that one pass over the documents searches for; more items take more passes.
PASS_BYTES = 16_000_000
# Documents of one tree, and those that are scored together at its ends.
TREE_DOCUMENTS, LEAF_DOCUMENTS = 4096, 32
PIECE_BYTES = 1 << 20
# Best documents of all items are brought in order when this many new ones wait.
WAITING = 4000

# Terms consist of ASCII letters and digits, with A-Z in lower case, and of all characters beyond ASCII.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    text, start = text.translate(_TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def top_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``k`` best documents with a score above 0.

    Equal scores are ranked by ``doc_id``. Of items with one ``item_id`` the first text in order counts; items
    without id or terms find nothing. Missing texts have no terms. Repeated documents count and are ranked each;
    rows without ``doc_id`` count in the statistics and are not ranked. Other columns are ignored.
    """
    items = items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.min(F.col("text").cast("string")).cast("binary").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    found = [_best_of_pass(docs, items.where(f"pmod(xxhash64(item_id), {passes}) = {part}").collect(), k) for part in range(passes)]
    order = "OVER (PARTITION BY item_id ORDER BY score DESC, doc_id, copy)"
    return (reduce(DataFrame.union, found).selectExpr("item_id", f"row_number() {order} AS rank", "doc_id", "score")
            .where(f"rank <= {k}"))


def _best_of_pass(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents of every task for a bounded number of items."""
    spark = docs.sparkSession
    items = sorted((row.item_id, Counter(term for piece in terms_of(row.text) for term in piece)) for row in items)
    # Number 0 stands for terms of no item.
    numbers = {term: number for number, term in enumerate(sorted(set().union(*(terms for _, terms in items))), 1)}
    vectors = materialize(_vectors(docs, numbers))
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(numbers) + 1, np.int64)
    for number, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[number] = count
    index = spark.sparkContext.broadcast(ItemIndex(items, numbers, frequency, n_docs))

    def search(batches):
        best = Best(len(items), k)
        for batch in slices(batches, TREE_DOCUMENTS):
            tree = Tree(batch, index.value)
            tree.search(index.value, best)
        yield best.rows(index.value.ids)

    norm = f"75 + CAST(25 * n AS DECIMAL(20, 0)) * CAST({n_docs} AS DECIMAL(18, 0)) div {max(1, n_terms)}"
    return (vectors.where("doc_id IS NOT NULL AND size(terms) > 0").selectExpr("doc_id", f"{norm} AS norm", "terms", "counts")
            .mapInArrow(search, "item_id long, doc_id long, score long, copy long"))


def _vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For every document its number of terms, and the numbers and counts of those that items hold."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        number_of, lengths, terms, counts = sent.value.get, [], [], []
        for text in batch.column("text").to_pylist():
            length, known = 0, Counter()
            for piece in terms_of(text or b""):
                length += len(piece)
                known.update(filter(None, map(number_of, piece)))
            lengths.append(length)
            terms.append(list(known.keys()))
            counts.append(list(known.values()))
        return pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    rows = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(CAST(text AS STRING) AS BINARY) AS text")
    return map_slices(rows, work, "doc_id long, n long, terms array<int>, counts array<bigint>")


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several stretches, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class ItemIndex:
    """For every term, by falling frequency, the items that hold it and its weight there."""

    def __init__(self, items: list[tuple[int, Counter]], numbers: dict[bytes, int], frequency: np.ndarray, n_docs: int):
        self.ids = np.array([item_id for item_id, _ in items], np.int64)
        # Place of each term number in the order of frequency.
        self.places = np.empty(len(frequency), np.int64)
        self.places[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
        entries = sorted((self.places[numbers[term]], item, times, frequency[numbers[term]])
                         for item, (_, terms) in enumerate(items) for term, times in terms.items())
        self.items = np.array([item for _, item, _, _ in entries], np.int64)
        self.weights = np.array([times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                                 for _, _, times, df in entries], np.int64)
        self.lengths = np.bincount([place for place, *_ in entries], minlength=len(frequency)).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def scores(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, norms: np.ndarray, n_rows: int) -> np.ndarray:
        """Scores of ``n_rows`` vectors for all items; entry i says that vector ``rows[i]`` holds a term so many times."""
        shares = 1_000_000_000 * counts // (1000 * counts + 12 * norms)
        lengths = self.lengths[terms]
        places = _spread(self.starts[terms], lengths)
        scores = np.zeros(n_rows * len(self.ids), np.int64)
        np.add.at(scores, np.repeat(rows * len(self.ids), lengths) + self.items[places],
                  np.repeat(shares, lengths) * self.weights[places])
        return scores.reshape(n_rows, len(self.ids))


class Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items, np.int64)
        self.kept, self.waiting, self.size = np.zeros((4, 0), np.int64), [], 0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        self.waiting.append(np.array([item, doc_ids[row], scores[row, item], np.zeros(len(row), np.int64)]))
        self.size += len(row)
        if self.size > WAITING:
            self.settle()

    def settle(self) -> None:
        rows = np.concatenate([self.kept, *self.waiting], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        firsts = np.searchsorted(rows[0], rows[0])
        # The place also tells repeated documents apart.
        rows[3] = np.arange(rows.shape[1]) - firsts
        last = rows[3] == self.k - 1
        self.least[rows[0, last]] = rows[2, last]
        self.kept, self.waiting, self.size = rows[:, rows[3] < self.k], [], 0

    def rows(self, item_ids: np.ndarray) -> pa.RecordBatch:
        self.settle()
        item, *others = self.kept
        return pa.record_batch([pa.array(column) for column in (item_ids[item], *others)], ["item_id", "doc_id", "score", "copy"])


class Tree:
    """Documents in the order of a prefix tree over their terms; a subtree is a stretch of documents."""

    def __init__(self, batch: pa.RecordBatch, index: ItemIndex):
        lists = batch.column("terms")
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        terms, counts = index.places[lists.flatten().to_numpy()], batch.column("counts").flatten().to_numpy()
        order = np.lexsort((terms, np.repeat(np.arange(len(lengths)), lengths)))
        terms, counts = terms[order], counts[order]
        starts = np.cumsum(lengths) - lengths
        ways = [terms[start:start + length].astype(">u4").tobytes() for start, length in zip(starts, lengths)]
        order = np.array(sorted(range(len(ways)), key=ways.__getitem__), np.int64)
        places = _spread(starts[order], lengths[order])
        self.terms, self.counts, self.lengths = terms[places], counts[places], lengths[order]
        self.ends = np.cumsum(self.lengths)
        self.ids, self.norms = batch.column("doc_id").to_numpy()[order], batch.column("norm").to_numpy()[order]
        # How many terms each document shares with the one before it, from the top.
        self.shared = np.array([0] + [self._common(i) for i in range(1, len(order))], np.int64)

    def _common(self, doc: int) -> int:
        size = min(self.lengths[doc - 1], self.lengths[doc])
        before, here = self.ends[doc - 1] - self.lengths[doc - 1], self.ends[doc - 1]
        differ = self.terms[before:before + size] != self.terms[here:here + size]
        return int(differ.argmax()) if differ.any() else int(size)

    def _branches(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """The subtrees of a stretch that parts where its documents share least; small neighbours stay together."""
        inner = self.shared[start + 1:end]
        borders = np.append(np.flatnonzero(inner == inner.min()) + start + 1, end)
        while start < end:
            # The last border within reach, or else the next one.
            reach = np.searchsorted(borders, start + LEAF_DOCUMENTS, "right") - 1
            border = int(borders[max(reach, np.searchsorted(borders, start, "right"))])
            yield start, border
            start = border

    def bounds(self, index: ItemIndex, start: int, end: int) -> np.ndarray:
        """For each item a score that no document of the stretch exceeds."""
        entries = slice(self.ends[start] - self.lengths[start], self.ends[end - 1])
        order = np.argsort(self.terms[entries], kind="stable")
        terms = self.terms[entries][order]
        heads = np.flatnonzero(np.diff(terms, prepend=-1))
        largest = np.maximum.reduceat(self.counts[entries][order], heads)
        return index.scores(np.zeros(len(heads), np.int64), terms[heads], largest, self.norms[start:end].min(), 1)[0]

    def search(self, index: ItemIndex, best: Best) -> None:
        """Offer every document that could be among the best of an item."""
        ahead = [(0, len(self.ids))] if len(self.ids) else []
        while ahead:
            start, end = ahead.pop()
            if (self.bounds(index, start, end) < best.least).all():
                continue
            if end - start > LEAF_DOCUMENTS:
                ahead += reversed(list(self._branches(start, end)))
                continue
            rows = np.repeat(np.arange(end - start), self.lengths[start:end])
            entries = slice(self.ends[start] - self.lengths[start], self.ends[end - 1])
            scores = index.scores(rows, self.terms[entries], self.counts[entries], self.norms[start:end][rows], end - start)
            best.offer(self.ids[start:end], scores)
