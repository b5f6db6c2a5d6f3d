import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, prose
from tradescope.llm import bpe


@pytest.fixture(scope="module")
def both():
    path = bpe.tokenizer_path()
    with open(path, encoding="utf-8") as file:
        return bpe.BytePairTokenizer(file.read()), Tokenizer.from_file(path)


def assert_same(both, text):
    own, reference = both
    ids = reference.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text[:80]
    assert own.decode(own.encode(text)) == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("text", [
    "", " ", "a", "aaaa" * 500, " " * 3000, "\n\n  \n x", "it's we'll THEY'RE", "naïve ☃ 日本語 🎉🎉", "１２ ٣ Ⅷ",
    "x<|endoftext|> y<|endoftext|><|endof", "\x1c\x85​  a", "é"])
def test_odd_texts_encode_as_the_reference_library_does(both, text):
    assert_same(both, text)


def test_random_texts_encode_as_the_reference_library_does(both):
    chance = random.Random(3)
    tokens = [raw.decode("utf-8", "ignore") for raw in chance.sample(list(both[0].bytes_of.values()), 2000)]
    for _ in range(3000):
        assert_same(both, "".join(chance.choice(tokens) if chance.random() < 0.6 else chance.choice("aabeht  '\n.é")
                                  for _ in range(chance.randint(1, 25))))


def test_documents_round_trip_with_missing_and_long_texts(spark):
    texts = {1: "One text.", 2: None, 3: "", 4: prose(1, 40_000), 5: "One text."}
    rows = {r.doc_id: r for r in bpe.encode_and_decode(documents(spark, texts), bpe.tokenizer_path()).collect()}
    assert {i: r.decoded for i, r in rows.items()} == {i: t or "" for i, t in texts.items()}
    assert bytes(rows[2].token_ids) == b"" and rows[1].token_ids == rows[5].token_ids
    assert hashlib.sha256(rows[4].decoded.encode()).digest() == hashlib.sha256(texts[4].encode()).digest()


def test_empty_table(spark):
    assert bpe.encode_and_decode(documents(spark, {}), bpe.tokenizer_path()).count() == 0
