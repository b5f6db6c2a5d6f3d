"""Rebuilds conversations from messages that quote what they answer.

Quoted lines begin with one > for each level. With one level taken off, a quoted
block is what its author saw: the answered message's own words, below some of what
that message quoted. Mail programs cut quotes off at different levels, so hashes of
the words down to each level are compared. Common messages have many copies, of
which the nearest earlier one in the same context is taken. Following the links to
their start gives the conversations.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import map_slices, texts_of
from tradescope.session import materialize

_marks = re.compile(r"[ \t]{0,3}(?:>[ \t]?)+")
_introduces_quote = re.compile(r"^\s*(On|Am|Le|El) .{3,200}(wrote|schrieb|écrit|escribió).{0,80}:\s*$")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """The lines of a message with their quote level; lines that only introduce a quote are left out."""
    lines = []
    for line in text.split("\n"):
        marks = _marks.match(line)
        lines.append((marks[0].count(">"), line[marks.end():]) if marks else (0, line))
    return [line for line, after in zip(lines, lines[1:] + [(0, "")])
            if not (after[0] > line[0] and _introduces_quote.match(line[1]))]


def context_keys(lines: list[tuple[int, str]]) -> list[bytes | None]:
    """Hashes of the words at level 0, and of these with ever more of the levels quoted above them.

    Case, white space and line breaks don't count. The first is None without words
    at level 0. The second is of level 0 with nothing above it if nothing is quoted.
    """
    levels: dict[int, list[str]] = {}
    for level, line in lines:
        if words := line.lower().split():
            levels.setdefault(level, []).extend(words)
    if not levels:
        return []

    def digest(level: int, below: bytes) -> bytes:
        return xxhash.xxh3_128_digest(below + f">{level} {' '.join(levels.get(level, ()))}".encode("utf-8", "replace"))

    own = digest(0, b"")
    keys = [own if 0 in levels else None]
    for level in sorted(levels.keys() - {0}) or [1]:
        keys.append(digest(level, keys[-1] or own))
    return keys


def parse(text: str) -> tuple[str, list[bytes | None], list[bytes | None]]:
    """A message's own words, its keys for those who quote it, and the keys of what it quotes."""
    lines = quote_levels(text)
    return ("\n".join(line for level, line in lines if level == 0).strip(), context_keys(lines),
            context_keys([(level - 1, line) for level, line in lines if level]))


def _nearest_earlier(keys: DataFrame) -> DataFrame:
    """For each row with a ``rank``, as ``earlier``, the last ``message_id`` before its own that has its ``key`` without a rank.

    A common key may have any number of rows, so each key's rows are dealt in order
    over several parts. What a part's first key had before comes from the parts before.
    """
    keys = materialize(keys.repartitionByRange("key", "message_id").withColumn("part", F.spark_partition_id()))
    ends = keys.groupBy("part").agg(F.max(F.expr("IF(rank IS NULL, struct(key, message_id), NULL)")).alias("last")).collect()
    carried, last = [], None
    for end in sorted(ends, key=lambda end: end.part):
        if last:
            carried.append((end.part, bytes(last.key), last.message_id))
        last = end.last or last
    before = keys.sparkSession.createDataFrame(carried, "part int, key binary, carried long")
    within = keys.selectExpr("*", """max(IF(rank IS NULL, message_id, NULL)) OVER (
        PARTITION BY part, key ORDER BY message_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS within""")
    return (within.where("rank IS NOT NULL").join(F.broadcast(before), ["part", "key"], "left")
            .selectExpr("message_id", "rank", "coalesce(within, carried) AS earlier").where("earlier IS NOT NULL"))


def link_replies(messages: DataFrame) -> DataFrame:
    """``message_id``, ``reply_to`` and ``text`` without quotes of every message.

    ``message_id`` grows with time. A message answers an earlier one whose own words
    it quotes: one that also agrees in the most levels quoted above them, and of
    several such the nearest. Where nothing is quoted above, one that quotes nothing
    comes first. Otherwise ``reply_to`` is null. Rows that repeat a ``message_id``
    count once, those without one not at all. Missing texts count as empty.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parsed = list(zip(*map(parse, texts_of(batch)))) or [()] * 3
        return pa.record_batch([batch.column("message_id"), pa.array(parsed[0], pa.string()),
                                *(pa.array(keys, pa.list_(pa.binary())) for keys in parsed[1:])],
                               ["message_id", "text", "keys", "quoted"])

    rows = messages.selectExpr("CAST(message_id AS BIGINT) AS message_id", "CAST(text AS STRING) AS text")
    parsed = materialize(map_slices(rows.where("message_id IS NOT NULL"), work,
                                    "message_id long, text string, keys array<binary>, quoted array<binary>"
                                    ).dropDuplicates(["message_id"]))
    keys = parsed.selectExpr("message_id", "CAST(NULL AS INT) AS rank", "explode(keys) AS key").union(
        parsed.selectExpr("message_id", "posexplode(quoted) AS (rank, key)")).where("key IS NOT NULL")
    answered = _nearest_earlier(keys).groupBy("message_id").agg(F.max_by("earlier", "rank").alias("reply_to"))
    return parsed.join(answered, "message_id", "left").select("message_id", "reply_to", "text")


def conversations(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, in its conversation.

    ``conversation_id`` is the message that began it and ``depth`` the number of
    replies from there; ordered by both and ``message_id``, each message comes
    after the one it answers. ``reply_to`` is null for the first one.
    """
    linked = materialize(link_replies(messages))
    # Each pass doubles how far back a message has looked; those that have found the first one are done.
    seen = linked.selectExpr("message_id", "coalesce(reply_to, message_id) AS top", "IF(reply_to IS NULL, 0L, 1L) AS depth",
                             "reply_to IS NOT NULL AS looking")
    while seen.filter("looking").limit(1).count():
        above = seen.selectExpr("message_id AS top", "top AS higher", "depth AS more", "looking AS further")
        moved = seen.filter("looking").join(above, "top").selectExpr(
            "message_id", "higher AS top", "depth + more AS depth", "further AS looking")
        seen = materialize(moved.unionByName(seen.filter("NOT looking")))
    return linked.join(seen, "message_id").selectExpr("top AS conversation_id", "depth", "message_id", "reply_to", "text")
