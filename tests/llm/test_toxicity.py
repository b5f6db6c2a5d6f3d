import random

from tests.llm.rows import documents, prose
from tradescope.llm import toxicity

# Stand-ins for insults, made up for the test.
SLURS = ["gribnakko", "fuldrazzi", "wexomptu"]


def labelled(seed, toxic):
    words = prose(seed, 80).split()
    chance = random.Random(seed)
    for _ in range(3 * toxic):
        words.insert(chance.randrange(80), chance.choice(SLURS))
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    texts = {i: labelled(i, i % 5 == 0) for i in range(600)}
    labels = spark.createDataFrame([(i, int(i % 5 == 0), "x") for i in range(400)] + [(None, 1, "x"), (401, None, "x")],
                                   "doc_id long, toxic int, text string")
    odd = {1000: None, 1001: "", 1002: " ".join(SLURS) * 5000}
    docs = documents(spark, texts | odd)
    model = toxicity.train_on_table(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert scores.keys() == (texts | odd).keys() and all(0 <= s <= 1 for s in scores.values())
    held_out = range(400, 600)
    assert sum((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in held_out) >= 190
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < toxicity.THRESHOLD}


def test_without_examples_all_texts_score_alike(spark):
    docs = documents(spark, {1: "a b", 2: None})
    model = toxicity.train_on_table(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.score for r in toxicity.score_documents(docs, model).collect()}) == 1
    assert toxicity.drop_toxic(docs, model).count() == 2
    assert toxicity.score_documents(docs.limit(0), model).count() == 0
