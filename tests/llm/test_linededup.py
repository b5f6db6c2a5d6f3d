import random

import pytest

from tests.llm.rows import documents, prose
from tradescope.llm.linededup import drop_repeated_lines


def without_later_copies(texts, min_words):
    """By definition: a line goes if a long enough run through it stood before, and ended before the line."""
    lines = [(i, n, line.strip(" ")) for i, text in texts.items() if text
             for n, line in enumerate(text.split("\n")) if line.strip(" ")]
    removed = set()
    for later in range(len(lines)):
        for earlier in range(later):
            size = words = 0
            while (later + size < len(lines) and lines[later + size][0] == lines[later][0]
                   and lines[earlier + size][0] == lines[earlier][0] and lines[later + size][2] == lines[earlier + size][2]):
                words += lines[later + size][2].count(" ") + 1
                size += 1
                if words >= min_words:
                    removed |= {line[:2] for line in lines[max(later, earlier + size):later + size]}
    return {i: text and "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in removed)
            for i, text in texts.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_lines_match_the_definition(spark, seed):
    chance = random.Random(seed)
    stock = [prose(chance.random(), chance.choice([1, 2, 3, 9])) for _ in range(12)] + ["", " "]
    texts = {i: "\n".join(chance.choices(stock, k=chance.randint(0, 14))) for i in range(30)} | {40: None, 41: ""}
    rows = drop_repeated_lines(documents(spark, texts), min_words=6).collect()
    assert {r.doc_id: r.text for r in rows} == without_later_copies(texts, 6)


def test_long_passages_go_and_short_common_lines_stay(spark):
    passage, common = "\n".join(prose(i, 20) for i in range(3)), "Read more here."
    texts = {1: f"{common}\n{passage}\n{prose(7, 30)}", 2: f"{prose(8, 30)}\n{passage}\n{common}", 3: common, 4: passage}
    rows = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {1: texts[1], 2: f"{prose(8, 30)}\n{common}", 3: common, 4: ""}


def test_the_first_of_overlapping_copies_stays_whole(spark):
    line, verse = prose(1, 10), "\n".join(prose(i, 10) for i in range(2, 5))
    texts = {1: "\n".join([line] * 10), 2: "\n".join([verse] * 4), 3: "\n".join([line] * 4)}
    rows = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows == {1: "\n".join([line] * 5), 2: "\n".join(f"{verse}\n{verse}".split("\n")[:5]), 3: texts[3]}


def test_repeated_rows_missing_ids_and_lengths(spark):
    passage = prose(5, 60)
    docs = spark.createDataFrame([(1, passage, 60), (1, passage, 60), (None, passage, 1), (2, passage + "\nend", 9)],
                                 "doc_id int, text string, n_chars int")
    rows = drop_repeated_lines(docs)
    assert rows.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in rows.collect()) == [
        (0, passage, 1), (1, passage, 60), (1, passage, 60), (2, "end", 3)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_words_are_counted_whatever_separates_them(spark):
    table = "\n".join("\t".join(prose(10 * row + cell, 1) for cell in range(6)) for row in range(10))
    # A sentence made up for the test: 17 characters a line.
    chinese = "\n".join(f"第{n}章说的是山上的老人和他的小船" for n in "一二三四")
    texts = {1: table, 2: f"{prose(1, 9)}\n" + table.replace("\n", "\t\r\n") + "\r", 3: chinese, 4: f"　{chinese}\nend", 5: "\t\n　\nend"}
    rows = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows == texts | {2: prose(1, 9), 4: "end"}
