import numpy as np

from tests.llm.rows import documents, prose
from tradescope.llm import quality


def text_of(number):
    """Made-up prose; every fourth text is junk with signs behind its words or one word over and over."""
    words = prose(number, 60).split()
    if number % 8 == 0:
        return " ".join(word + "$$$" for word in words)
    return " ".join(words[:1] * 60 if number % 8 == 4 else words)


def test_held_out_texts_are_told_apart(spark):
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, prose(1, 60_000)), (1003, prose(1, 60_000)), (None, "x")]
    docs = documents(spark, [(i, text_of(i)) for i in range(500)] + odd)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), "x") for i in range(350)] + [(None, 1, "x"), (351, None, "x"), (7, 1, "x")],
                                   "doc_id long, quality int, text string")
    model = quality.train_on_table(docs, labels)
    rows = quality.score_documents(docs, model).collect()
    assert len(rows) == 506 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id == 1003}) == 1
    assert len({r.score for r in rows if r.doc_id in (1000, 1001, 1002)}) == 1
    assert sum((r.score >= quality.THRESHOLD) == (r.doc_id % 4 > 0) for r in rows if 350 <= (r.doc_id or 0) < 500) >= 145


def test_without_examples_all_texts_score_alike(spark):
    docs = documents(spark, {1: "a b", 2: None})
    model = quality.train_on_table(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert len({r.score for r in quality.score_documents(docs, model).collect()}) == 1
    assert quality.score_documents(docs.limit(0), quality.train_on_table(docs.limit(0), docs.selectExpr("doc_id", "rank AS quality"))).count() == 0


def test_words_are_found_wherever_texts_are_cut():
    words = quality.Words()
    texts = [b"the cat, the hat", None, b"", b"cat " * 100_000, b"\xc3\xa9t\xc3\xa9", b"z" * 300_000]
    found = {number: [] for number in range(len(texts))}
    for buckets, firsts, owners in words(texts):
        for owner, start, end in zip(owners, firsts, np.append(firsts[1:], len(buckets))):
            found[owner] += buckets[start:end].tolist()
    the, cat = found[0][:2]
    assert found[0][3] == the and len(found[0]) == 5
    assert found[3] == [cat] * 100_000
    assert (found[1], found[2], len(found[4])) == ([], [], 1)


def test_word_vectors_add_up_over_partitions(spark):
    docs = documents(spark, {i: prose(i, 50) for i in range(40)})
    assert np.allclose(quality.word_vectors(docs.repartition(5)), quality.word_vectors(docs.coalesce(1)))
