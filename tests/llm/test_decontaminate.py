import random

from tests.llm.rows import documents, prose
from tradescope.llm import decontaminate


def changed(text, edits, chance):
    words = text.split()
    for place in sorted(chance.sample(range(len(words)), edits), reverse=True):
        words[place:place + 1] = chance.choice([[], ["new"], [words[place], "more"]])
    return " ".join(words)


def test_items_with_up_to_a_fifth_of_their_words_changed_are_found(spark):
    chance = random.Random(4)
    items = {i: prose(i, chance.randint(14, 70)) for i in range(60)}
    texts = {i: f"{prose(1000 + i, chance.randint(0, 300))} {changed(item, len(item.split()) * (i % 5) // 20, chance)} "
                f"{prose(2000 + i, 50)}" for i, item in items.items()}
    clean = {i: prose(i, 400) for i in range(500, 560)} | {600: None, 601: "", 602: "word " * 30_000}
    docs = documents(spark, texts | clean)
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "word word"), (None, "x")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.changed_words for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found.pop((602, 92)) == 0
    assert all(a == b for a, b in found) and len(found) >= 58
    assert all(found[i, i] == 0 for i in range(0, 60, 5))
    kept = decontaminate.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == (texts | clean).keys() - {doc for doc, _ in found} - {602}


def test_case_and_punctuation_do_not_count_and_empty_tables_work(spark):
    item = prose(1, 20)
    docs = documents(spark, {1: "Intro. " + item.upper().replace(" ", ",\n"), 2: item[: len(item) // 2]})
    benchmark = spark.createDataFrame([(1, item), (1, item)], "item_id long, text string")
    assert [(r.doc_id, r.changed_words) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(1, 0)]
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0


def test_edit_distance_of_the_nearest_stretch():
    chance = random.Random(5)

    def nearest(item, text):
        rows = [[0] * (len(text) + 1)] + [[i] + [0] * len(text) for i in range(1, len(item) + 1)]
        for i, word in enumerate(item, 1):
            for j, other in enumerate(text, 1):
                rows[i][j] = min(rows[i - 1][j - 1] + (word != other), rows[i - 1][j] + 1, rows[i][j - 1] + 1)
        return min(rows[-1])

    codes = {letter: decontaminate.word_codes(letter) for letter in "abc"}
    for _ in range(200):
        item, text = (chance.choices("abc", k=chance.randint(1, 9)) for _ in range(2))
        pack = [decontaminate.np.concatenate([codes[c] for c in side]) for side in (item, text)]
        assert decontaminate.changed_words(*pack, most=3) == min(nearest(item, text), 4)


def test_every_copy_of_a_short_item_is_found():
    chance = random.Random(6)
    items = [(i, f"item{i} {prose(i, i % 15)}") for i in range(300)]
    for edits in (0, 1):
        texts = [f"{prose(1000 + i, i % 4)} {changed(text, edits * (len(text.split()) // 5), chance)} {prose(2000 + i, i % 3)}"
                 for i, text in items]
        found = {(text, item): changes for text, item, _, changes in decontaminate.ItemIndex(items).find(texts)}
        assert all((number, i) in found for number, (i, _) in enumerate(items))
        assert edits or all(found[number, i] == 0 for number, (i, _) in enumerate(items))


def test_items_in_scripts_without_spaces_are_found(spark):
    # Sentences made up for the test.
    docs = documents(spark, {1: "请问，中国的首都是哪里？是北京。", 2: "今天天气很好。", 3: "問題「日本で一番高い山は」富士山"})
    benchmark = spark.createDataFrame([(1, "中国的首都是哪里"), (2, "日本で一番高い山は？")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.changed_words) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(1, 1, 0), (3, 2, 0)}
    assert [r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()] == [2]
