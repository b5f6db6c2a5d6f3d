import random

import xxhash

from tests.llm.rows import documents, prose
from tradescope.llm import simhash
from tradescope.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\r\x0b\x0c" else c
                                for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            if (smallest[a], smallest[b]) != (low, low):
                smallest[a] = smallest[b] = low
                changed = True
    return smallest


def test_groups_match_all_pairs(spark):
    texts = {i: prose(i, 60) for i in range(60)}
    for i in range(60, 160):
        words = texts[i % 60].split()
        words[i % 50] = "changed"
        texts[i] = " ".join(words).upper() if i % 3 else texts[i % 60]
    texts |= {200: None, 201: "", 202: " \n ", 203: "one", 204: "one two", 205: prose(9, 20_000), 206: "É x y z"}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint % 2 ** 64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == smallest_reachable(texts, linked)


def test_every_pair_within_three_bits_is_found(spark):
    chance = random.Random(1)
    prints = {chance.getrandbits(64) for _ in range(40)} | {0, 2 ** 64 - 1}
    for value in list(prints):
        for bits in (1, 2, 3, 3, 4):
            prints.add(value ^ sum(1 << b for b in chance.sample(range(64), bits)))
    signed = sorted(p - 2 ** 64 if p >= 2 ** 63 else p for p in prints)
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 3}
    assert {(r.x, r.y) for r in found} == wanted and len(found) == len(wanted)


def test_components_of_random_links(spark):
    chance = random.Random(2)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    rows = connected_components(spark.createDataFrame([*links, (None, 3), (5, None)], "a long, b long")).collect()
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert {r.node: r.component for r in rows} == {n: c for n, c in expected.items() if any(n in l and l[0] != l[1] for l in links)}
    assert len(rows) == len({r.node for r in rows})


def test_first_copies_stay_with_all_columns(spark):
    docs = documents(spark, [(3, prose(1, 40)), (7, prose(1, 40)), (8, prose(2, 40)), (None, prose(1, 40))])
    kept = simhash.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 8]
    assert simhash.keep_first_copies(documents(spark, {})).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, a), (1, a), (1, a), (5, b), (5, a), (6, c), (7, c), (7, b), (None, b), (9, None), (9, "")]
    kept = simhash.keep_first_copies(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(found, key=repr) == sorted([(1, a), (5, b), (6, c), (None, b), (9, None)], key=repr)
