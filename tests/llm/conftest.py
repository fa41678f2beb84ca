"""Lets Python workers import the library, and names the tokenizer file."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

TEXT = "doc_id long, text string"


@pytest.fixture(autouse=True)
def importable(spark):
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).resolve().parents[2])


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty and long texts, repeated rows, and columns named like inner ones."""
    words = " ".join(f"word{k}" for k in range(40))
    rows = [
        (1, words),
        (1, words),
        (2, "intro here " + words + " tail"),
        (3, None),
        (4, ""),
        (5, "  \n\n \t"),
        (6, "A Line That Repeats\nshort\nother text here"),
        (7, "a line that repeats \nshort\nA LINE that repeats"),
        (8, " ".join(f"é{k % 977}" for k in range(30_000))),
        (None, words),
        (None, None),
    ]
    docs = spark.createDataFrame(rows, TEXT)
    return docs.selectExpr("doc_id", "text", "'x' as id", "1 as hashes", "2 as row", "3 as positions", "cast(null as string) as kept")
