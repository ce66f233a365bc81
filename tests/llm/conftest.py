"""Document tables that every operator is tested on."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, Copies string, ids int, row string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def made_rows() -> list[tuple]:
    """Odd documents made up for the tests, with further columns named like those that operators add."""
    rng = random.Random(5)
    words = ["alpha", "Beta,", "gamma.", "δέλτα", "日本", "e", "of", "the", "🙂", "x" * 300]
    long_text = " ".join(rng.choices(words, k=40_000))
    passage = " ".join(rng.choices(words, k=60))
    other = " ".join(rng.choices(words[:9], k=200))
    texts = {
        1: None,
        2: "",
        3: " \n\t ",
        4: "one",
        5: "one two",
        6: other,
        7: other,
        8: other + " end",
        9: "start " + passage + " middle　of it",
        10: passage.upper() + " " + passage,
        11: long_text,
        12: "Mail a.b+c@x-y.example.org or call +1 (555) 010-9999, card 4111 1111 1111 1111 at 10.0.0.255.",
        13: "A" * 5_000 + "@" + "9" * 5_000,
        14: "the the the " * 300,
        -15: passage + "\x1f\x85\xa0 tail",
    }
    rows = [(i, text, "en", f"s{i % 3}" if i > 2 else None, len(text or "")) for i, text in texts.items()]
    rows += [rows[5], rows[5], (6, "another text with the id of an earlier row", None, None, None), (None, other, None, "s1", 3)]
    rows += [(None, None, None, None, None)]
    return [(*row, "own", 7, "own") for row in rows]


@pytest.fixture(scope="session")
def made_documents(spark):
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))


@pytest.fixture(params=["made_documents", "odd_documents", "no_documents"])
def documents(request):
    return request.getfixturevalue(request.param)


def pairs(docs) -> list[tuple]:
    """``(doc_id, text)`` of every row."""
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]
