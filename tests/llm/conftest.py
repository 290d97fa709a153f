import os
import random

import pytest

#: Columns whose names clash with those that operators add.
CLASHING = "n_words long, row long, id long, ids string, tokens string"


@pytest.fixture
def corpus(spark):
    """Make a documents table from (doc_id, text) rows, with extra columns of clashing names."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, 7, None, "x", None) for i, t in rows], f"doc_id long, text string, {CLASHING}")

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts for the tests: null, empty, blank, one word, repeats, other scripts, and a very long one."""
    say = random.Random(3)
    words = ["the", "of", "Harbour", "ship,", "naïve", "東京", "42", "a", "sail.", "мост", "|", "wind"]
    prose = lambda n: " ".join(say.choice(words) for _ in range(n))
    shared = prose(120)
    return [
        (1, None), (2, ""), (3, " \t\n\v "), (4, "word"), (5, prose(60)), (5, prose(30)), (6, shared), (7, shared), (8, shared + " end"),
        (9, prose(40) + "\n" + shared + "\n" + prose(10)), (10, "x" * 5000), (11, "line one of it\n" * 40), (None, prose(25)), (12, prose(20000)), (12, None),
        (13, "<|endoftext|> </s>[INST] \\ <\\| 'll \U0001f600 \x00 é"),
    ]


@pytest.fixture(scope="session")
def tokenizer_json():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
            return f.read()

    return read
