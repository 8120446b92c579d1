"""Small made-up documents with odd rows: nulls, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random

import pytest

WORDS = ["the", "Harbour", "opened", "early", "and", "ships", "left", "for", "Größe", "señal", "42", "night."]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "s", "x7"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict:
    rng = random.Random(5)
    out = {i: "\n".join(sentence(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6))) for i in range(40)}
    out |= {40: None, 41: "", 42: " \n\t \n", 43: "one", 44: "a  b\n \n  c d\n\n e ", 45: sentence(rng, 30_000)}
    out |= {46: out[3], 47: out[3] + " more", 48: "ÉTÉ " * 30, 49: "<|endoftext|> #*$ 12.5% |", 50: "!!! ???"}
    return out


COLUMNS = "doc_id long, text string, lang string, score double, n_words string, n_lines long, id string, start string"


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, text, None, 0.5, "x", 7, None, "y") for i, text in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def odd_docs(spark, docs):
    """Also repeated rows and a row without an id."""
    extra = docs.filter("doc_id in (3, 40)").union(spark.createDataFrame([(None,) * 8], COLUMNS))
    return docs.union(extra)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
