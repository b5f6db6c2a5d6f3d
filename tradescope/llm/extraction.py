"""Main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks: stretches of text between
block-level tags. Each block is described by its ancestors' tags and names, and by
its text. The field scores every block as main text or not together with its
neighbours, is trained on hand-labelled layouts, and is decoded by Viterbi.
"""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, texts_of

LAYOUTS = Path(__file__).with_name("page_layouts.html")
COPIES_OF_LAYOUT, TRAINING_STEPS, PENALTY = 10, 400, 0.002

# Elements whose content is never text of the page.
HIDDEN = "script|style|title|template|noscript|textarea|select|svg|iframe|object"
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
# Opening one of these ends an open one of the same row.
ENDS_ITSELF = [{"p"}, {"li"}, {"dd", "dt"}, {"td", "th"}, {"tr"}, {"option"}]
ENDED_BY = {tag: row | ({"td", "th"} if tag == "tr" else set()) for row in ENDS_ITSELF for tag in row}
VOID = frozenset({"hr"})

_parts = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^<>]*/>|<(?P<hidden>{HIDDEN})\b.*?(?:</(?P=hidden)\s*>|\Z)|<[!?][^<>]*>"
    # Quoted values may hold a >; where quotes don't pair up, the next > ends the tag.
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*+)(?P<more>(?:[^"'<>]|"[^"<]*"|'[^'<]*')*+|[^<>]*)>|(?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE)
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_letters = re.compile(r"[a-z]+")
_telling = re.compile(r"©|copyright|rights reserved|cookie|subscribe|advert|sponsor|log ?in|sign up|comment|share|privacy|submit|accept",
                      re.IGNORECASE)


@dataclass
class Block:
    text: str
    features: list[str]


def blocks_of(page: str) -> list[Block]:
    """The page's leaf blocks in order; character references are decoded, white space is one space."""
    found: list[Block] = []
    open_: list[tuple[str, list[str]]] = []
    texts: list[str] = []
    linked = link_depth = 0

    def finish() -> None:
        nonlocal linked, texts
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            found.append(Block(text, _features(text, open_, linked / max(1, sum(map(len, texts))))))
        texts, linked = [], 0

    for part in _parts.finditer(page):
        if (text := part["text"]) is not None:
            texts.append(text)
            linked += len(text) * (link_depth > 0)
            continue
        if part["tag"] is None:
            continue
        tag, ends = part["tag"].lower(), bool(part["end"])
        if tag == "a":
            link_depth = 0 if ends else 1
        if tag == "br":
            texts.append(" ")
        if tag not in BLOCKS:
            continue
        finish()
        link_depth = 0
        if not ends:
            if tag in ENDED_BY:
                _close(open_, ENDED_BY[tag])
            if tag not in VOID:
                values = " ".join("".join(groups) for groups in _names.findall(part["more"])).lower()
                open_.append((tag, _letters.findall(values)))
        elif any(tag == other for other, _ in open_):
            while open_.pop()[0] != tag:
                pass
    finish()
    return found


def _close(open_: list, tags: set[str]) -> None:
    """End the innermost open element if one of ``tags`` is open within the same list, table or section."""
    for depth in range(len(open_) - 1, -1, -1):
        if open_[depth][0] in tags:
            del open_[depth:]
            return
        if open_[depth][0] not in ("td", "th", "p"):
            return


def _features(text: str, ancestors: list[tuple[str, list[str]]], linked: float) -> list[str]:
    words = text.count(" ") + 1
    found = {"any", f"words:{min(words.bit_length(), 6)}", f"linked:{round(2 * linked)}"}
    found.update(f"tag:{tag}" for tag, _ in ancestors)
    found.update(f"name:{name}" for _, names in ancestors for name in names)
    if ancestors:
        found.add(f"in:{ancestors[-1][0]}")
    if text[-1] in ".!?:;\"”":
        found.add("sentence")
    if words < 30 and _telling.search(text):
        found.add("telling")
    return sorted(found)


def labelled_pages() -> list[tuple[list[Block], list[int]]]:
    """Training pages: the labelled layouts, filled with made-up words of varying number."""
    chance = random.Random(1)
    sizes = {"w": (1, 2), "s": (1, 18), "p": (4, 120)}

    def prose(match: re.Match) -> str:
        words = ["".join(chance.choices("aeiounrstl", k=chance.randint(2, 9))) for _ in range(chance.randint(*sizes[match[1]]))]
        return " ".join(words) + ("." if match[1] != "w" and chance.random() < 0.8 else "")

    pages = []
    for layout in re.split(r"\n-+\n", LAYOUTS.read_text(encoding="utf-8")):
        for _ in range(COPIES_OF_LAYOUT):
            blocks = blocks_of(re.sub(r"\{(\w)\}", prose, layout))
            labels = [int(block.text.startswith("+")) for block in blocks]
            for block, label in zip(blocks, labels):
                # The mark is no part of the text; rebuilding the features isn't needed, as none looks at it.
                block.text = block.text[label:]
            pages.append((blocks, labels))
    return pages


@dataclass
class Extractor:
    """Weights of the field: of each feature for main text, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    pairs: np.ndarray

    def main_text(self, page: str) -> str:
        """The blocks of main text, one a line."""
        blocks = blocks_of(page)
        if not blocks:
            return ""
        scores = [sum(self.weights.get(name, 0.0) for name in block.features) for block in blocks]
        return "\n".join(block.text for block, label in zip(blocks, self._viterbi(scores)) if label)

    def _viterbi(self, scores: list[float]) -> list[int]:
        (stay, enter), (leave, go_on) = self.pairs.tolist()
        other, main = 0.0, scores[0]
        before: list[tuple[int, int]] = []
        for score in scores[1:]:
            before.append((int(main + leave > other + stay), int(main + go_on > other + enter)))
            other, main = max(other + stay, main + leave), score + max(other + enter, main + go_on)
        labels = [int(main > other)]
        for choice in reversed(before):
            labels.append(choice[labels[-1]])
        return labels[::-1]


@lru_cache(maxsize=1)
def train() -> Extractor:
    """Maximum likelihood by gradient steps, all training pages side by side."""
    pages = labelled_pages()
    names = sorted({name for blocks, _ in pages for block in blocks for name in block.features})
    number = {name: place for place, name in enumerate(names)}
    longest = max(len(labels) for _, labels in pages)
    present = np.zeros((len(pages), longest, len(names)), np.float32)
    labels = np.zeros((len(pages), longest), int)
    real = np.zeros((len(pages), longest), bool)
    for row, (blocks, wanted) in enumerate(pages):
        real[row, :len(blocks)], labels[row, :len(blocks)] = True, wanted
        for place, block in enumerate(blocks):
            present[row, place, [number[name] for name in block.features]] = 1
    joined = real[:, 1:]
    seen_pairs = np.array([[((labels[:, :-1] == a) & (labels[:, 1:] == b) & joined).sum() for b in (0, 1)] for a in (0, 1)])
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    weight_size, pair_size = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(TRAINING_STEPS):
        alone, together = _expected(present @ weights, pairs, real)
        slope = np.einsum("ptf,pt->f", present, (labels - alone) * real) - PENALTY * len(pages) * weights
        pair_slope = seen_pairs - together - PENALTY * len(pages) * pairs
        weight_size += slope ** 2
        pair_size += pair_slope ** 2
        weights += 0.3 * slope / np.sqrt(weight_size)
        pairs += 0.3 * pair_slope / np.sqrt(pair_size)
    return Extractor(dict(zip(names, weights.tolist())), pairs)


def _expected(scores: np.ndarray, pairs: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's probability of being main text, and the expected number of each pair of labels (forward-backward)."""
    pages, length = scores.shape
    own = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead, behind = np.zeros((pages, length, 2)), np.zeros((pages, length, 2))
    ahead[:, 0] = own[:, 0]
    for t in range(1, length):
        reached = np.logaddexp.reduce(ahead[:, t - 1, :, None] + pairs, axis=1) + own[:, t]
        ahead[:, t] = np.where(real[:, t, None], reached, ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        following = np.logaddexp.reduce(pairs + (own[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        behind[:, t] = np.where(real[:, t + 1, None], following, 0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    alone = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * real
    joint = np.exp(ahead[:, :-1, :, None] + pairs + (own + behind)[:, 1:, None, :] - total[:, None, None, None])
    return alone, (joint * real[:, 1:, None, None]).sum(axis=(0, 1))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; missing or empty pages give an empty text."""
    sent = pages.sparkSession.sparkContext.broadcast(train())

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [sent.value.main_text(page) for page in texts_of(batch, "html")]
        return pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return map_slices(rows, work, "page_id long, url string, text string, n_chars long")
