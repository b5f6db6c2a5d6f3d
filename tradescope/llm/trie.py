"""Trie of the beginnings that conversations share, from vertical bitmaps.

A node is a sequence of turns with which at least one conversation begins. In each
shard of conversations an index gives, for every (position, turn), the set of
conversations that have this turn there, as a bitmap. Going down from a node, the
intersection of its bitmap with the next position's entries yields its children, their
numbers of conversations and those that end there. The shards' nodes are then added up.

Conversations are cut into segments of ``SEGMENT`` turns, which different shards may
hold. A node is known by the exclusive or of hashes of its (position, turn) pairs, so a
segment can start from the node that the turns before it lead to.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.batches import send_package, slices
from tradescope.session import materialize

SEGMENT = 64
# Segments that one index holds; with SEGMENT it bounds a task's memory.
SHARD = 2048
# Turn numbers, node depths and conversation ids that are ordered in one group.
BLOCK = 4096

NODE = ["a", "b"]
SHARD_ROWS = ("a long, b long, parent_a long, parent_b long, depth long, chars long, n_convs long, conv_id long, "
              "members array<bigint>, ended array<bigint>")


def numbered(turns: DataFrame) -> DataFrame:
    """The turns of each conversation numbered from 1 in ``place``, with hashes ``a`` and ``b`` and the length ``chars`` of the text.

    Turns run by ``turn``, a missing one first, then by role and text; equal rows count
    as turns each. Missing roles and texts are empty. Rows without ``conv_id`` belong
    to no conversation and are left out; other columns are ignored.
    """
    rows = turns.where("conv_id IS NOT NULL").selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id", "CAST(turn AS BIGINT) AS turn", "coalesce(CAST(role AS STRING), '') AS role",
        "coalesce(CAST(text AS STRING), '') AS text", f"coalesce(CAST(turn AS BIGINT) div {BLOCK}, -9223372036854775808) AS block")
    counts = rows.groupBy("conv_id", "block").count().selectExpr("conv_id", "block", """coalesce(sum(count) OVER (
        PARTITION BY conv_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier""")
    within = rows.selectExpr(
        "conv_id", "block", "row_number() OVER (PARTITION BY conv_id, block ORDER BY turn NULLS FIRST, role, text) AS place",
        "xxhash64(role, text) AS a", "xxhash64(text, 'turn', role) AS b", "CAST(length(text) AS BIGINT) AS chars")
    return within.join(counts, ["conv_id", "block"]).selectExpr("conv_id", "earlier + place AS place", "a", "b", "chars")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``turns``, as made by ``numbered``; places run from 1 without gaps.

    ``conversations`` lists every ``conv_id`` once, also those without turns (default: those of ``turns``). A node is
    named by its smallest conversation ``conv_id`` and its ``depth`` in turns; the root has depth 0. Returned are also
    its parent's ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below it, or itself),
    ``saved_tokens`` (code points that conversations beyond the first repeat in its subtree) and ``ends_sha256``, a
    digest of the sorted ids of the conversations that end there. No conversations give no nodes.
    """
    if conversations is None:
        conversations = turns.where("place = 1").select("conv_id")
    found = materialize(_shard_nodes(_segments(turns, conversations)))
    nodes = materialize(found.groupBy(*NODE).agg(
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), F.min("depth").alias("depth"),
        F.min("chars").alias("chars"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    children = nodes.groupBy("parent_a", "parent_b").agg(F.count("*").alias("n_children")).toDF("a", "b", "n_children")
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = _sums_below(nodes, found).join(_end_digests(found), NODE, "left")
    parents = nodes.selectExpr("a AS parent_a", "b AS parent_b", "conv_id AS parent_conv_id")
    return nodes.join(parents, ["parent_a", "parent_b"], "left").selectExpr(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256")


def _segments(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and segment: its turns in order, the node before it, and whether the conversation ends in it."""
    # Place 0 is the root, where every conversation begins.
    start = conversations.selectExpr("CAST(conv_id AS BIGINT) AS conv_id", "0L AS place", "0L AS a", "0L AS b", "0L AS chars")
    rows = turns.select(start.columns).union(start).selectExpr(
        "conv_id", f"place div {SEGMENT} AS segment", "struct(place, xxhash64(place, a) AS a, xxhash64(place, b) AS b, chars) AS turn")
    segments = rows.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.expr("bit_xor(turn.a)").alias("all_a"), F.expr("bit_xor(turn.b)").alias("all_b"))
    earlier = "OVER (PARTITION BY conv_id ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    places = segments.selectExpr(
        "conv_id", "segment", f"coalesce(bit_xor(all_a) {earlier}, 0) AS from_a", f"coalesce(bit_xor(all_b) {earlier}, 0) AS from_b",
        "lead(segment) OVER (PARTITION BY conv_id ORDER BY segment) IS NULL AS ends")
    return segments.join(places, ["conv_id", "segment"]).selectExpr(
        "segment", "conv_id", "from_a", "from_b", "ends", "turns.a AS a", "turns.b AS b", "turns.chars AS chars")


def _shard_nodes(segments: DataFrame) -> DataFrame:
    """The nodes of every shard; a shard is a stretch of sorted segments with one number."""
    send_package(segments.sparkSession.sparkContext)

    def work(batches):
        for shard in _shards(batches):
            rows = list(walk(shard))
            for start in range(0, len(rows), 10_000):
                columns = zip(*rows[start:start + 10_000])
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    names = [part.split()[0] for part in SHARD_ROWS.split(", ")]
    kinds = [pa.int64()] * 8 + [pa.list_(pa.int64())] * 2
    return segments.sortWithinPartitions("segment", "conv_id").mapInArrow(work, SHARD_ROWS)


def _shards(batches) -> Iterator[list[tuple]]:
    shard = []
    for batch in slices(batches):
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if shard and (len(shard) == SHARD or row[0] != shard[0][0]):
                yield shard
                shard = []
            shard.append(row)
    if shard:
        yield shard


def _members(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def walk(shard: list[tuple]) -> Iterator[tuple]:
    """Nodes of one shard, depth first. Rows are (segment, conv_id, node before, ends, hashes a, hashes b, lengths), by ``conv_id``."""
    first = shard[0][0] * SEGMENT
    convs = [row[1] for row in shard]
    index, starts, last = defaultdict(int), defaultdict(int), defaultdict(int)
    for number, (_, _, from_a, from_b, ends, turns_a, turns_b, _) in enumerate(shard):
        bit = 1 << number
        starts[from_a, from_b] |= bit
        for turn in zip(turns_a, turns_b):
            index[turn] |= bit
        last[len(turns_a) - 1] |= bit
    over = sum(1 << number for number, row in enumerate(shard) if row[4])
    ahead = [(bitmap, 0, a, b) for (a, b), bitmap in starts.items()]
    while ahead:
        left, place, a, b = ahead.pop()
        while left:
            one = (left & -left).bit_length() - 1
            turn = shard[one][5][place], shard[one][6][place]
            bitmap = left & index[turn]
            left ^= bitmap
            node_a, node_b = a ^ turn[0], b ^ turn[1]
            members = [convs[number] for number in _members(bitmap)]
            stopping = bitmap & last[place]
            yield (node_a, node_b, a, b, first + place, shard[one][7][place], len(members), convs[one], members,
                   [convs[number] for number in _members(stopping & over)])
            if bitmap != stopping:
                ahead.append((bitmap ^ stopping, place + 1, node_a, node_b))


def _sums_below(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens``.

    Each node belongs to its smallest conversation, which it shares with the rest of that conversation's way down.
    So a subtree's sum is what belongs to the node's conversations, less what its own conversation has above it.
    """
    own = nodes.selectExpr("*", "(n_convs - 1) * chars AS saved", f"depth div {BLOCK} AS block")
    earlier = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    blocks = own.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved")).selectExpr(
        "conv_id", "block", f"coalesce(sum(saved) OVER (PARTITION BY conv_id ORDER BY block {earlier}), 0) AS above_block")
    own = own.selectExpr("*", f"coalesce(sum(saved) OVER (PARTITION BY conv_id, block ORDER BY depth {earlier}), 0) AS above")
    totals = nodes.groupBy("conv_id").agg(F.expr("sum((n_convs - 1) * chars)").alias("all_saved"),
                                          F.expr("count_if(n_children = 0)").alias("leaves"))
    sums = (found.select(*NODE, F.explode("members").alias("conv_id")).join(totals, "conv_id")
            .groupBy(*NODE).agg(F.sum("all_saved").alias("all_saved"), F.sum("leaves").alias("n_leaves")))
    return own.join(blocks, ["conv_id", "block"]).join(sums, NODE).selectExpr(
        *nodes.columns, "n_leaves", "all_saved - above - above_block AS saved_tokens")


def _end_digests(found: DataFrame) -> DataFrame:
    """For nodes at which conversations end, ``ends_sha256`` of their sorted, comma-joined ids.

    The ids of a range are joined in one row; a node's rows run through the digest one after the other.
    """
    ranges = (found.select(*NODE, F.explode("ended").alias("conv_id"))
              .groupBy(*NODE, F.expr(f"floor(conv_id / {BLOCK}D)").alias("block"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .selectExpr(*NODE, "block", "array_join(CAST(ids AS ARRAY<STRING>), ',') AS ids"))

    def digest(batches):
        current, state, done = None, None, []
        for batch in batches:
            for a, b, _, ids in zip(*[column.to_pylist() for column in batch.columns]):
                if (a, b) == current:
                    state.update(b"," + ids.encode())
                    continue
                if current:
                    done.append((*current, state.hexdigest()))
                current, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield _digest_rows(done)
                done = []
        if current:
            yield _digest_rows([(*current, state.hexdigest())])

    return (ranges.repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column) for column in zip(*rows)], ["a", "b", "ends_sha256"])
