from tests.llm.rows import prose
from tradescope.llm import language

# Two made-up languages by their letters.
LETTERS = {"xa": "aeioulnr", "xb": "aeiouzkt"}


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_unseen_texts_are_identified(spark):
    known = [(i, prose(i, 50, LETTERS[lang]), lang, "") for i in range(60) for lang in [("xa", "xb")[i % 2]]]
    new = [(i, prose(i, 30, LETTERS[lang]), None, "") for i in range(100, 160) for lang in [("xa", "xb")[i % 2]]]
    odd = [(200, None, "xa", ""), (201, "", None, ""), (202, "12 %% 3", None, ""), (203, prose(5, 50_000, LETTERS["xb"]), None, "")]
    docs = table(spark, known + new + odd)
    found = {r.doc_id: r for r in language.identify(docs, language.train_on_table(docs)).collect()}
    assert all(found[i].lang_pred == ("xa", "xb")[i % 2] for i in range(100, 160))
    assert [(found[i].lang_pred, found[i].score) for i in (200, 201, 202)] == [("und", 0.0)] * 3
    assert found[203].lang_pred == "xb" and all(0 <= r.score <= 1 for r in found.values())


def test_known_words_come_before_their_parts():
    model = language.LanguageModel(["aba aba cdc", "abx aby abz cdc"], ["xa", "xb"])
    assert model.predict("aba")[0] == "xa"
    assert model.predict("abw")[0] == "xb"
    assert model.predict("qqq") == ("xa", 0.5)


def test_without_labels_nothing_is_determined(spark):
    docs = table(spark, [(1, "some text", None, "")])
    model = language.train_on_table(docs)
    assert [r.lang_pred for r in language.identify(docs, model).collect()] == ["und"]
    assert language.identify(docs.limit(0), model).count() == 0


def test_long_texts_teach_their_language_and_signs_are_no_letters(spark):
    rows = [(i, prose(i, 30, "abcde"), "one") for i in range(20)] + [(i, prose(i, 10_000, "vwxyz"), "two") for i in range(20, 24)]
    docs = spark.createDataFrame(rows + [(23, "vwxyz", "two")], "doc_id long, text string, lang string")
    model = language.train_on_table(docs)
    assert model.languages == ["one", "two"] and model.predict("xyz vwx")[0] == "two"
    assert [model.predict(text)[0] for text in ("½ ¾", "①", "²", "a²")] == ["und", "und", "und", "one"]
