"""Finds benchmark items in documents, even where some of their words were changed.

Comparing every stretch of text with every item by edit distance is out of reach,
so both are first embedded by a random walk (CGK): a pointer starts at the first
word, and at each step the word it stands on is written down and says by a random
bit whether the pointer moves on. Sequences a few edits apart soon walk in step
again, so they differ in few of the written places (Hamming distance). A table of
the embedding samples a few places; a stretch that agrees with an item in all
places of one table is a candidate, and enough tables reach the wanted recall.
Candidates are verified by their exact edit distance in words.

A stretch starts at every word of a text. Items are grouped by length, and each
group has its own tables, with places spread over a walk through half an item. So
one walk from each word serves stretches of every length, and a stretch can also
meet an item at any word of its first half: changes near the start do no harm.

A walk would leave items of few words and run on into the text around them. These
are cut into one piece more than words may be changed, so that each copy holds a
piece unchanged, and stretches that begin with the words of a piece are candidates.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, texts_of

# An item counts as found at this share of changed words or less.
MAX_CHANGED = 0.2
TABLES, SAMPLED_PLACES, SEED = 8, 4, 7
# Items with fewer words than the shortest walk are found by their pieces.
SHORTEST_WALK, LONGEST_WALK = 16, 128
# Items that are sent to the workers at once; more are searched for in several passes.
ITEMS_PER_PASS = 50_000
WORDS_AT_ONCE = 1 << 15

_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall
# Scripts without spaces between words (Thai to Tibetan, Burmese, Khmer, Japanese, Chinese), and punctuation beyond ASCII.
_unspaced = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])|[\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")


def word_codes(text: str) -> np.ndarray:
    """A random-looking 64-bit code for each word; case and punctuation don't count.

    In scripts without spaces between words, each character is a word.
    """
    if not text.isascii():
        text = _unspaced.sub(r" \1 ", text)
    words = _words(text.lower().encode("utf-8", "replace"))
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(SEED)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        codes = (codes ^ (codes >> np.uint64(shift)) ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(factor)
    return codes ^ (codes >> np.uint64(31))


def _walk_length(words: int) -> int:
    """Steps of the walk for a group of items: it moves half a word a step on average."""
    return min(LONGEST_WALK, 1 << (words.bit_length() - 1))


def _pieces(words: int) -> list[tuple[int, int]]:
    """First word and length of the pieces of a short item; a copy with few enough changes has one of them unchanged."""
    count = int(MAX_CHANGED * words) + 1
    cuts = [words * number // count for number in range(count + 1)]
    return [(first, end - first) for first, end in zip(cuts, cuts[1:])]


class Sampler:
    """Which places of the walk each table samples, for each walk length in use; then a table for each length of pieces."""

    def __init__(self, walks: set[int], pieces: set[int]):
        random = np.random.default_rng(SEED)
        self.tables: list[int] = []
        self.at_step: dict[int, list[int]] = {}
        for walk in sorted(walks):
            for _ in range(TABLES):
                # One place from each part of the walk, as neighbouring places often show the same word.
                part = walk // SAMPLED_PLACES
                for step in random.integers(part, size=SAMPLED_PLACES) + part * np.arange(SAMPLED_PLACES):
                    self.at_step.setdefault(int(step), []).append(len(self.tables))
                self.tables.append(walk)
        self.pieces = {length: len(self.tables) + number for number, length in enumerate(sorted(pieces))}

    def keys(self, codes: np.ndarray, starts: int) -> np.ndarray:
        """A key per table and stretch, for stretches from each of the first ``starts`` words on.

        ``codes`` must reach LONGEST_WALK words further.
        """
        keys = np.zeros((len(self.tables) + len(self.pieces), starts), np.uint64)
        pointer = np.arange(starts)
        for step in range(max(self.at_step, default=-1) + 1):
            written = codes[pointer]
            for table in self.at_step.get(step, ()):
                keys[table] += written
            pointer += ((written >> np.uint64(step % 64)) & np.uint64(1)).view(np.int64)
        piece = np.zeros(starts, np.uint64)
        for length in range(1, max(self.pieces, default=0) + 1):
            piece = piece * np.uint64(0x9E3779B97F4A7C15) + codes[length - 1:length - 1 + starts]
            if length in self.pieces:
                keys[self.pieces[length]] = piece
        return keys


def changed_words(item: np.ndarray, text: np.ndarray, most: int) -> int:
    """Edit distance in words between an item and the nearest stretch of ``text``; over ``most``: most + 1."""
    words, text = item.tolist(), text.tolist()
    row = [0] * (len(text) + 1)
    for i, word in enumerate(words, 1):
        left = diagonal = row[0]
        row[0] = left = i
        for j, other in enumerate(text, 1):
            above = row[j]
            left = row[j] = diagonal if word == other else 1 + min(diagonal, above, left)
            diagonal = above
        if min(row) > most:
            return most + 1
    return min(row)


@dataclass
class ItemIndex:
    """Items by the keys of their embeddings."""

    items: list[tuple[int, str]]
    codes: list[np.ndarray] = field(init=False)

    def __post_init__(self):
        self.codes = [word_codes(text) for _, text in self.items]
        lengths = {len(codes) for codes in self.codes}
        self.sampler = Sampler({_walk_length(words) for words in lengths if words >= SHORTEST_WALK},
                               {length for words in lengths if words < SHORTEST_WALK for _, length in _pieces(words)})
        tables = [[] for _ in range(len(self.sampler.tables) + len(self.sampler.pieces))]
        for place, codes in enumerate(self.codes):
            padded = np.concatenate([codes, np.zeros(LONGEST_WALK, np.uint64)])
            if len(codes) < SHORTEST_WALK:
                keys = self.sampler.keys(padded, len(codes))
                for entry, length in _pieces(len(codes)):
                    table = self.sampler.pieces[length]
                    tables[table].append((int(keys[table, entry]), (place, entry)))
                continue
            walk = _walk_length(len(codes))
            keys = self.sampler.keys(padded, max(1, len(codes) - walk // 2 + 1))
            for table, row in enumerate(keys[:len(self.sampler.tables)].tolist()):
                if self.sampler.tables[table] == walk:
                    tables[table].extend((key, (place, entry)) for entry, key in enumerate(row))
        self.by_key: list[dict[int, list[tuple[int, int]]]] = []
        self.marked = np.zeros((len(tables), 1 << 16), bool)
        for table, entries in enumerate(tables):
            self.by_key.append({})
            for key, place in entries:
                self.by_key[table].setdefault(key, []).append(place)
                self.marked[table, key >> 48] = True

    def candidates(self, codes: np.ndarray) -> set[tuple[int, int]]:
        """Items and the words where they would begin, for all that agree in one table or more."""
        padded = np.concatenate([codes, np.zeros(LONGEST_WALK, np.uint64)])
        found = set()
        for first in range(0, len(codes), WORDS_AT_ONCE):
            starts = min(WORDS_AT_ONCE, len(codes) - first)
            keys = self.sampler.keys(padded[first:first + starts + LONGEST_WALK], starts)
            for table, row in enumerate(keys):
                for start in np.flatnonzero(self.marked[table][row >> np.uint64(48)]).tolist():
                    found.update((place, first + start - entry)
                                 for place, entry in self.by_key[table].get(int(row[start]), ()))
        return found

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """Text number, item id, first word and changed words of the best match of each item in each text."""
        coded = [word_codes(text) for text in texts]
        ends = np.cumsum([len(codes) for codes in coded])
        if not texts:
            return []
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for place, start in sorted(self.candidates(np.concatenate(coded))):
            item = self.codes[place]
            text = int(np.searchsorted(ends, min(max(start, 0) + len(item) // 2, ends[-1] - 1), "right"))
            start -= int(ends[text]) - len(coded[text])
            known = best.get((text, place))
            most = int(MAX_CHANGED * len(item)) if known is None else known[0] - 1
            if most < 0:
                continue
            around = coded[text][max(0, start - most):max(0, start + len(item) + most)]
            if (changed := changed_words(item, around, most)) <= most:
                best[text, place] = changed, max(0, start)
        return [(text, self.items[place][0], start, changed) for (text, place), (changed, start) in best.items()]


def _indexes(benchmark: DataFrame) -> list:
    """The items' indexes, one for each pass, as broadcasts of bounded size."""
    items = benchmark.selectExpr("CAST(item_id AS BIGINT) AS item_id", "CAST(text AS STRING) AS text").where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    context = benchmark.sparkSession.sparkContext
    found = []
    for number in range(passes):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id, text), {passes}) = {number}")).collect()
        usable = sorted((row.item_id, row.text) for row in rows if len(word_codes(row.text)))
        found.append(context.broadcast(ItemIndex(usable)))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item it holds, wholly or with up to a fifth of its words changed.

    ``first_word`` tells where in the document's words the item begins, about, and
    ``changed_words`` the exact edit distance of its best copy. Missing and empty
    texts hold nothing; items without a word are not searched for. Copies of items
    under SHORTEST_WALK words, and unchanged copies of all others, are always found.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, first_word long, changed_words long"

    def search(index) -> DataFrame:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = index.value.find(texts_of(batch))
            columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(4)]
            return pa.record_batch([batch.column("doc_id").take(columns[0]), *columns[1:]],
                                   ["doc_id", "item_id", "first_word", "changed_words"])
        return map_slices(rows, work, schema)

    first, *others = map(search, _indexes(benchmark))
    for other in others:
        first = first.union(other)
    return first


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in _indexes(benchmark):
        def keep(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            leaking = {row[0] for row in index.value.find(texts_of(batch))}
            return batch.filter(pa.array([number not in leaking for number in range(batch.num_rows)], pa.bool_()))
        docs = map_slices(docs, keep, docs.schema)
    return docs
