import hashlib
from collections import defaultdict

from tradescope.llm import trie

TURNS = "conv_id long, turn long, role string, text string, place string, a int"


def turns_of(spark, rows):
    return spark.createDataFrame([(*row, "x", None) for row in rows], TURNS)


def plain_trie(rows, turnless=()):
    """The same nodes from all beginnings of all conversations."""
    talks = defaultdict(list, {conv: [] for conv in turnless})
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            talks[conv].append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
            if depth:
                children[tuple(talk[:depth - 1])].add(tuple(talk[:depth]))
    nodes = {}
    for way, convs in members.items():
        below = [other for other in members if other[:len(way)] == way]
        ends = ",".join(str(conv) for conv in sorted(convs) if len(talks[conv]) == len(way))
        nodes[min(convs), len(way)] = (
            min(members[way[:-1]]) if way else None, len(convs), len(children[way]), sum(not children[o] for o in below),
            sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def found(rows):
    result = {(row[0], row[1]): tuple(row[2:]) for row in rows}
    assert len(result) == len(rows)
    return result


def test_equals_all_beginnings_of_all_conversations(spark):
    # Made-up turns; many conversations share beginnings, and conversation 7 is long.
    rows = [(conv, turn, "user" if turn % 2 else "assistant", "ab€" * (conv % 3 if turn < conv % 7 else conv))
            for conv in range(-3, 60) for turn in range(conv % 9 + 1)]
    rows += [(7, turn, "user", "go on") for turn in range(100, 350)] + [(8, turn, "user", "go on") for turn in range(100, 300)]
    rows += [(90, None, None, None), (90, None, None, None), (90, 1, "user", ""), (91, 5, "", ""), (91, 5, "", ""), (None, 1, "user", "x")]
    numbered = trie.numbered(turns_of(spark, rows))
    assert found(trie.prefix_trie(numbered).collect()) == plain_trie(rows)
    ids = spark.createDataFrame([(conv,) for conv in {row[0] for row in rows if row[0] is not None} | {1000}], "conv_id long")
    assert found(trie.prefix_trie(numbered, ids).collect()) == plain_trie(rows, [1000])


def test_no_conversations_give_no_nodes(spark):
    assert trie.prefix_trie(trie.numbered(turns_of(spark, []))).count() == 0


def test_turns_are_numbered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK", 10)
    rows = [(1, turn, "user", str(turn)) for turn in range(-15, 45, 2)] + [(1, None, "user", "first")]
    places = trie.numbered(turns_of(spark, rows)).orderBy("place").collect()
    assert [row.place for row in places] == list(range(1, 32))
    assert [row.chars for row in places] == [5] + [len(str(turn)) for turn in range(-15, 45, 2)]
    assert found(trie.prefix_trie(trie.numbered(turns_of(spark, rows))).collect()) == plain_trie(rows)
