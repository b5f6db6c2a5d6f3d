import math
import re
from collections import Counter

from tests.llm.rows import documents, prose
from tradescope.llm import ranking

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(text):
    return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(LOWER)))


def plain_ranking(docs, items, k):
    """Every document scored for every item."""
    terms = [(doc_id, counted(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    frequency = Counter(term for _, c in terms for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in terms:
            m = 75 + 25 * c.total() * n_docs // n_terms if n_terms else 1
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1)))
                        * (10 ** 9 * c[term] // (1000 * c[term] + 12 * m)) for term, times in counted(text).items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_equals_scoring_every_document(spark, monkeypatch):
    texts = [(i, prose(i % 230, 5 + i % 60, "aeionst").replace(" a", " Été Straße É")) for i in range(300)]
    texts += [(5, texts[5][1]), (900, texts[5][1]), (None, texts[6][1]), (901, None), (902, ""), (903, "?!"),
              (904, prose(4, 300_000, "aeionst")), (905, "ab c 12_ab")]
    items = [(i, " ".join(prose(i, 20, "aeionst").split() * (1 + i % 2)).upper()) for i in range(30)]
    items += [(50, ""), (51, None), (52, "nowhereinthetexts"), (53, "ab c AB 12"), (None, "ab")]
    table = spark.createDataFrame([(*item, 1, "x") for item in items], "item_id long, text string, rank int, doc_id string")
    wanted = plain_ranking(texts, [item for item in items if item[0] is not None], 7)
    assert sorted(tuple(r) for r in ranking.top_documents(documents(spark, texts), table, 7).collect()) == wanted
    monkeypatch.setattr(ranking, "PASS_BYTES", 1500)
    monkeypatch.setattr(ranking, "LEAF_DOCUMENTS", 2)
    assert sorted(tuple(r) for r in ranking.top_documents(documents(spark, texts), table, 7).collect()) == wanted


def test_empty_tables_give_no_rows(spark):
    docs, items = documents(spark, {1: "a b"}), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.top_documents(docs.limit(0), items).count() == 0
    assert ranking.top_documents(docs, items.limit(0)).count() == 0
