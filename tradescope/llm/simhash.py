"""Near-duplicate groups by SimHash fingerprints and anchor points.

A text's fingerprint has a bit for each of 64 positions, set when more than
half of its word shingles' hashes have it. Texts whose fingerprints differ in
few bits are near copies, and linked texts form groups.

Links are found through anchors. The codewords of the Hamming code of length 31
cover all 31-bit words: each word lies within one bit of exactly one codeword.
Two fingerprints that differ in at most three bits differ in at most one bit in
one of their halves. There, the codeword nearest to the first lies at most two
bits from the second. So each fingerprint goes to its nearest anchor in each half
once, and as a candidate to every anchor within two bits, and is compared only
with those it meets at an anchor.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradescope.llm.batches import map_slices, texts_of
from tradescope.llm.components import connected_components
from tradescope.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
COVER_RADIUS = 1
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, as a signed integer; no words: zero.

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer
    words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join(map(partial(xxhash.xxh64_digest, seed=HASH_SEED), shingles))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; other columns are not read."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(text, shingle_words) for text in texts_of(batch)]
        return pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])
    return map_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                      work, "doc_id long, fingerprint long")


def _nearest_anchor(word: str) -> str:
    """SQL: the codeword within one bit of a 31-bit word. The parities over the
    positions whose number has bit 0, 1, ... spell the position that is off."""
    return f"IF({word}_off = 0, {word}, {word} ^ shiftleft(1L, {word}_off - 1))"


def _anchors_around(word: str) -> str:
    """SQL: all codewords within two bits, the cover radius and the one bit that halves may differ in."""
    return (f"concat(array({_nearest_anchor(word)}), transform(filter(sequence(1, 31), i -> (i ^ {word}_off) > i), "
            f"i -> {word} ^ shiftleft(1L, i - 1) ^ shiftleft(1L, (i ^ {word}_off) - 1)))")


def _position_off(word: str) -> str:
    masks = [sum(1 << (position - 1) for position in range(1, 32) if position >> digit & 1) for digit in range(5)]
    return " + ".join(f"{1 << digit} * (bit_count({word} & {mask}L) % 2)" for digit, mask in enumerate(masks))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``x`` < ``y`` of distinct fingerprints that differ in at most three bits.

    ``prints`` holds each fingerprint once, in the column ``fingerprint``.
    """
    halves = prints.selectExpr("fingerprint", "fingerprint & 2147483647L AS low",
                               "shiftrightunsigned(fingerprint, 32) & 2147483647L AS high")
    halves = halves.selectExpr("*", f"{_position_off('low')} AS low_off", f"{_position_off('high')} AS high_off")
    # The high half's anchors are moved past those of the low half.
    side = "shiftleft(1L, 31)"
    homes = halves.selectExpr("fingerprint AS x", f"explode(array({_nearest_anchor('low')}, "
                              f"{side} + {_nearest_anchor('high')})) AS anchor")
    visits = halves.selectExpr("fingerprint AS y", f"explode(concat({_anchors_around('low')}, "
                               f"transform({_anchors_around('high')}, a -> {side} + a))) AS anchor")
    return (homes.join(visits, "anchor").where(f"x < y AND bit_count(x ^ y) <= {MAX_BITS}")
            .select("x", "y").distinct())


def _groups(prints: DataFrame) -> DataFrame:
    """For every ``fingerprint`` its ``group_print``, the same for all that a chain of links reaches, and the group's smallest ``doc_id``."""
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_fingerprints(firsts.select("fingerprint")).toDF("a", "b"))
    groups = firsts.join(linked, F.col("fingerprint") == F.col("node"), "left").selectExpr(
        "fingerprint", "first_id", "coalesce(component, fingerprint) AS group_print")
    smallest = groups.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    return groups.join(smallest, "group_print").select("fingerprint", "group_print", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches.
    Empty and missing texts have fingerprint zero and link like any other. Copies
    share a fingerprint and are compared once. A row without a ``doc_id`` is kept and
    gets its group's component; rows with one ``doc_id`` are documents of their own.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    return prints.join(_groups(prints), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest ``doc_id`` stays.

    All columns are kept; rows without a ``doc_id`` stay as they are. Of a group whose
    smallest ``doc_id`` stands on several rows, exactly one of these stays.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    groups = materialize(_groups(prints))
    repeated = materialize(prints.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    copies = prints.join(groups, "fingerprint").where("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies.union(repeated), "doc_id", "left_anti").select(docs.columns)

    # Rows that share an id are told apart by their own fingerprints.
    def with_print(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("_print", pa.array([fingerprint(text, shingle_words) for text in texts_of(batch)], pa.int64()))

    several = docs.join(repeated, "doc_id", "left_semi").select(docs.columns)
    several = map_slices(several, with_print, StructType([*docs.schema.fields, StructField("_print", LongType())]))
    own = groups.toDF("_print", "_group", "_first").where("_first IS NOT NULL")
    several = several.join(own, "_print").where("doc_id = _first").selectExpr(
        "*", "row_number() OVER (PARTITION BY _group ORDER BY _print, text) AS _place").where("_place = 1")
    return kept.union(several.select(docs.columns))
