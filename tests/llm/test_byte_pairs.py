"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from parcelflow.llm import byte_pairs
from parcelflow.llm.byte_pairs import BytePairs, token_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    rng = random.Random(11)
    letters = "aaabbcdeeehiilnoprsttuw  '\n\t.,!?#$12390éèßñ中文字🙂🙃 　‍Å"
    texts = ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(400)]
    texts += ["aaaaaaaaaaaaaaaaaaaa", "the the  the\n\n  the ", "a<|endoftext|>b <|endoftext|>", "I'll we've 'S", "x" * 3000, "\x00\x7f", " ", "word " * 20000]
    return [*texts, "", None]


def test_same_as_library(spark, path):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, decoded string").repartition(3)
    library = Tokenizer.from_file(path)
    for row in token_documents(docs, path).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.tokens == want, texts[row.doc_id]
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_forgetting_words_changes_nothing(monkeypatch, path):
    monkeypatch.setattr(byte_pairs, "_CACHED_WORDS", 10)
    model = BytePairs(path)
    few, library = byte_pairs._Encoder(model), Tokenizer.from_file(path)
    for text in made_up_texts()[:50]:
        assert few.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, path):
    assert token_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
