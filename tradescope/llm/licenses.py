"""Finds license notices and texts by templates with optional and replaceable regions.

A template's mandatory wording must stand in a text word for word. Templates are
compiled into automata over words: an optional region adds a way around it, and a
replaceable region accepts a bounded number of words of any kind. The names that
licenses are commonly mentioned by are templates without such regions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, texts_of

NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
TEMPLATES = Path(__file__).with_name("license_templates.txt")

_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall
_in_word = np.zeros(256, bool)
_in_word[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _lower(text: str) -> bytes:
    """UTF-8 with A-Z, and nothing else, lower-cased."""
    return text.encode("utf-8", "replace").lower()


def count_words(lowered: bytes) -> int:
    inside = _in_word[np.frombuffer(lowered, np.uint8)]
    return int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum())


@dataclass
class Automaton:
    """States are numbers, the last one accepts. A step reads a word; ways around optional parts read none."""

    label: str
    markup: str
    on_word: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    on_any: dict[int, int] = field(default_factory=dict)
    around: dict[int, set[int]] = field(default_factory=dict)

    def __post_init__(self):
        opened: list[int] = []
        required: list[bytes] = []
        for mark, plain in re.findall(r"<<(.*?)>>|([^<]+)", self.markup):
            if mark == "optional":
                opened.append(len(self.on_word) - 1)
            elif mark == "end":
                self._skip(opened.pop(), len(self.on_word) - 1)
            elif mark:
                first, most = len(self.on_word) - 1, int(mark.removeprefix("any "))
                for state in range(first, first + most):
                    self.on_any[state] = self._new_state()
                    self._skip(state, first + most)
            for word in _words(_lower(plain)):
                self.on_word[-1][word] = len(self.on_word)
                self._new_state()
                if not opened:
                    required.append(word)
        # A word that every accepted text holds, to pass over other texts quickly.
        self.needed = max(required, key=len)
        self.start = self._reach({0})
        self.firsts = {word for state in self.start for word in self.on_word[state]}

    def _new_state(self) -> int:
        self.on_word.append({})
        return len(self.on_word) - 1

    def _skip(self, start: int, end: int) -> None:
        self.around.setdefault(start, set()).add(end)

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.around.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def accepts_from(self, words: list[bytes], place: int) -> bool:
        """True if the template matches words from ``place`` on, whatever follows."""
        states, accepting = self.start, len(self.on_word) - 1
        while accepting not in states:
            if not states or place == len(words):
                return False
            word = words[place]
            moved = {self.on_word[state][word] for state in states if word in self.on_word[state]}
            moved.update(self.on_any[state] for state in states if state in self.on_any)
            states, place = self._reach(moved), place + 1
        return True

    def places(self, words: list[bytes]) -> list[int]:
        return [place for place, word in enumerate(words) if word in self.firsts and self.accepts_from(words, place)]


@lru_cache(maxsize=4)
def compile_templates(text: str) -> tuple[list[Automaton], list[Automaton]]:
    """Automata of the license names, and of the templates in ``text``."""
    lines = [line for line in text.split("\n") if not line.startswith("#")]
    parts = "\n".join(lines).split("\n== ")[1:]
    return [Automaton(label, name) for name, label in NAMES.items()], [Automaton(*part.split("\n", 1)) for part in parts]


def scan(text: str, templates: str) -> tuple:
    """Words; places of license names, first and last of them; labels by name; labels by name or template; score."""
    names, notices = compile_templates(templates)
    lowered = _lower(text)
    names = [automaton for automaton in names if automaton.needed in lowered]
    notices = [automaton for automaton in notices if automaton.needed in lowered]
    if not names and not notices:
        return count_words(lowered), 0, None, None, "", "", 0.0
    words = _words(lowered)
    places = {automaton.label: automaton.places(words) for automaton in names}
    named = {label for label, found in places.items() if found}
    noticed = {automaton.label for automaton in notices if automaton.places(words)}
    every = [place for found in places.values() for place in found]
    return (len(words), len(every), min(every, default=None), max(every, default=None), ",".join(sorted(named)),
            ",".join(sorted(named | noticed)), 1.0 if noticed else 0.5 if named else 0.0)


def scan_documents(docs: DataFrame) -> DataFrame:
    """What each document says about its license, from its whole text; missing texts count as empty.

    ``n_base``, ``first_word`` and ``last_word`` count and place the license names,
    ``base_labels`` lists them, and ``labels`` adds the templates that match.
    ``score`` is 1 if a notice or license text matches, 0.5 if a license is only
    named, else 0.
    """
    templates = TEMPLATES.read_text(encoding="utf-8")
    columns = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
               ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = list(zip(*(scan(text, templates) for text in texts_of(batch)))) or [()] * len(columns)
        return pa.record_batch([batch.column("doc_id"), *(pa.array(values, kind) for values, (_, kind) in zip(found, columns))],
                               ["doc_id", *(name for name, _ in columns)])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(rows, work, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double")
