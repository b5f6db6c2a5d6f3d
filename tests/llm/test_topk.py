import math
import random

import pytest

from tradescope.llm.topk import top_products

SCHEMA = "vec_id long, embedding array<float>, score int, rank string"


def brute_force(rows, every, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for query in (i for i in usable if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[query], v)), i) for i, v in usable.items() if i != query)
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("size", [0, 3, 700])
def test_matches_brute_force_with_ties_and_unusable_vectors(spark, size):
    chance = random.Random(size)
    f32 = lambda x: x / 64
    rows = [(i, [f32(chance.randint(-90, 90)) for _ in range(6)], 1, "x") for i in range(size)]
    rows += [(1000 + i, [0.5] * 6, 1, "x") for i in range(size // 2)]
    if size > 3:
        rows += [(2000, None, 1, "x"), (2010, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (2020, [float("nan")] * 6, 1, "x"),
                 (2030, [float("inf")] * 6, 1, "x"), (2040, [0.0] * 6, 1, "x")]
    found = top_products(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", 5).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 10, 5)
    assert len(found) == len({tuple(r) for r in found})


def test_large_components_are_exact(spark):
    chance = random.Random(4)
    rows = [(i, [chance.choice([2_000_000.0, -1_900_000.5, 0.25, chance.uniform(-1, 1)]) for _ in range(6)], 1, "x") for i in range(300)]
    table = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    assert {tuple(r) for r in top_products(table, "vec_id % 10 = 0", 5).collect()} == brute_force(rows, 10, 5)
