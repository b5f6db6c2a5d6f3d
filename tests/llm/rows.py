"""Small tables that the tests of the corpus operators build; all texts are made up."""

import random

DOCUMENTS = "doc_id long, text string, lang string, score double, rank int, removed string"


def documents(spark, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]):
    """Documents with extra columns whose names operators also use."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, 0.5, None, "x") for i, t in pairs], DOCUMENTS)


def prose(seed: int, words: int, letters: str = "aeioulnrst") -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 9))) for _ in range(words))
