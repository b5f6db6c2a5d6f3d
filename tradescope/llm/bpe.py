"""Byte-level BPE: exact encoding in linear time by backtracking, and decoding.

Merging pairs by rank is slow on long pieces. Here tokens are laid from the left
instead: at each place the longest vocabulary entry that fits is tried, as found
by an Aho-Corasick automaton, and it may follow the previous token only if no
merge would have crossed their border. When nothing fits, the previous token is
taken back and shortened. A place that led nowhere is never tried again. The one
chain of tokens without a crossing merge is what merging by rank gives.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, texts_of

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level BPE cuts a text before merging: English contractions, then words,
# numbers and other signs with at most one leading space, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BEYOND_PLAIN = re.compile("[\U00010000-\U0010ffff]").search
# Encoded pieces that a worker remembers before it starts anew.
REMEMBERED_PIECES = 500_000
NEVER = float("inf")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in the vocabulary file:
    visible Latin-1 signs stand for themselves, the rest count up from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _splitters() -> tuple:
    """Two functions that cut a text into pieces: for texts within the basic
    plane the standard library's engine, which is four times as fast but has to be
    told the letters, numbers and spaces one by one, and the general one."""
    signs = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    classes = {name: "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{name}+", signs))
               for name in (r"\p{L}", r"\p{N}", r"\s")}
    spaces = classes[r"\s"]
    plain = PIECES.replace(r"\S", f"[^{spaces}]").replace(r"[^\s", f"[^{spaces}").replace(r"\s+", f"[{spaces}]+")
    for name in (r"\p{L}", r"\p{N}"):
        plain = plain.replace(f" ?{name}+", f" ?[{classes[name]}]+").replace(name, classes[name])
    return re.compile(plain).findall, regex.compile(PIECES).findall


class BytePairTokenizer:
    """A byte-level BPE vocabulary with merge ranks, read from a tokenizer JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        signs = _byte_signs()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(signs[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank = dict.fromkeys(self.bytes_of, -1)
        # Pairs are keyed by one number, left * pair_base + right.
        self.pair_base = max(vocab.values()) + 1
        self.merge_rank: dict[int, int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merge_rank[a * self.pair_base + b] = rank
            if whole not in self.halves:
                self.halves[whole], self.rank[whole] = (a, b), rank
        self.length_of = {token: len(raw) for token, raw in self.bytes_of.items()}
        self.matcher = ahocorasick.Automaton()
        for token, raw in self.bytes_of.items():
            self.matcher.add_word(raw.decode("latin-1"), (len(raw), token))
        self.matcher.make_automaton()
        self.shorter = {t: self._longest_start(raw) for t, raw in self.bytes_of.items()}
        self.fits: dict[int, bool] = {}
        self.split_plain, self.split_any = _splitters()
        marked = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.cut_special = regex.compile(f"({marked})").split if marked else None
        self.known = _Pieces(self)
        self._make_offsets()

    def _longest_start(self, raw: bytes) -> int | None:
        """The next shorter token that a token starts with."""
        text = raw.decode("latin-1")
        for end in range(len(text) - 1, 0, -1):
            if (found := self.matcher.get(text[:end], None)) is not None:
                return found[1]
        return None

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens at one edge while ``token`` is being merged, from its byte up, each with the rank that ends it."""
        chain, end = [], NEVER
        while True:
            chain.append((token, end))
            if token not in self.halves:
                return chain[::-1]
            end, token = self.rank[token], self.halves[token][side]

    def may_follow(self, left: int, right: int) -> bool:
        """True if no merge would cross the border between two tokens. Of equal ranks, the leftmost merge comes first."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = ends[i], starts[j]
            crossing = self.merge_rank.get(a * self.pair_base + b, NEVER)
            if crossing < a_end and crossing <= b_end and crossing != NEVER:
                fits = False
                break
            if a_end == b_end == NEVER:
                fits = True
                break
            if a_end <= b_end:
                i += 1
            else:
                j += 1
        if len(self.fits) > 2 * REMEMBERED_PIECES:
            self.fits.clear()
        self.fits[left * self.pair_base + right] = fits
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece by longest matches with backtracking."""
        raw = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if (whole := self.matcher.get(raw, None)) is not None:
            return [whole[1]]
        size, fits, length_of, base = len(raw), self.fits, self.length_of, self.pair_base
        longest: list[int | None] = [None] * (size + 1)
        for last, (length, token) in self.matcher.iter(raw):
            longest[last - length + 1] = token
        tokens: list[int] = []
        dead = bytearray(size + 1)
        place, token = 0, longest[0]
        while place < size:
            before = tokens[-1] if tokens else None
            while token is not None:
                end = place + length_of[token]
                if not dead[end]:
                    if before is None:
                        break
                    fit = fits.get(before * base + token)
                    if fit or fit is None and self.may_follow(before, token):
                        break
                token = self.shorter[token]
            if token is not None:
                tokens.append(token)
                place, token = end, longest[end]
            else:
                dead[place] = 1
                token = tokens.pop()
                place -= length_of[token]
        return tokens

    def split(self, text: str) -> list[str]:
        return (self.split_any if BEYOND_PLAIN(text) else self.split_plain)(text)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers; strings of special tokens give their ids."""
        if self.cut_special is None or not any(mark in text for mark in self.special):
            return b"".join(map(self.known.__getitem__, self.split(text)))
        return b"".join(_packed([self.special[part]]) if part in self.special
                        else b"".join(map(self.known.__getitem__, self.split(part)))
                        for part in self.cut_special(text))

    def _make_offsets(self) -> None:
        """All tokens' bytes in one row, and where each begins."""
        strings = {i: t.encode() for t, i in self.special.items()} | self.bytes_of
        rows = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        self.row = np.frombuffer(b"".join(rows), np.uint8)

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become the replacement character."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens + 1] - starts
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self.row[places].tobytes().decode("utf-8", "replace")


class _Pieces(dict):
    """Packed ids of pieces seen before."""

    def __init__(self, tokenizer: BytePairTokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        packed = _packed(self.tokenizer.encode_piece(piece))
        if len(piece) <= 64:
            self[piece] = packed
        return packed


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> BytePairTokenizer:
    """One tokenizer per worker process and vocabulary."""
    return BytePairTokenizer(definition)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` of every document.

    ``token_ids`` are packed as little-endian unsigned 32-bit integers, and
    ``decoded`` is their text again. Missing texts count as empty: no ids, empty
    text. Only ``doc_id`` and ``text`` are read. ``path`` names the vocabulary
    file (1.5 MB), which is read here and sent to the workers.
    """
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = load_tokenizer(definition.value)
        ids = [tokenizer.encode(text) for text in texts_of(batch)]
        decoded = [tokenizer.decode(packed) for packed in ids]
        return pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                               ["doc_id", "token_ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(rows, work, "doc_id long, token_ids binary, decoded string")
