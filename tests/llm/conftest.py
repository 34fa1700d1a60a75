"""Small made-up corpora for the corpus operations."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, size string"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: plain ones, copies with few edits, and odd ones."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abdeiklmnorstu", k=pick.randint(2, 8))) for _ in range(900)]
    plain = [" ".join(pick.choices(words, k=pick.randint(3, 120))) for _ in range(60)]
    near = []
    for text in plain[:20]:
        changed = text.split()
        changed[pick.randrange(len(changed))] = "changed"
        near.append(" ".join(changed).upper())
    odd = [None, "", "   \n\t ", "one", "one", "a b c d", "A b C d", "a b c d e", "Über 日本語 \U0001f600", "x" * 30_000, " ".join(words * 20), "a  b   c\n\n d\t e "]
    return [*plain, *near, *plain[:5], *odd]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, with columns whose names clash with those that operations add."""
    sources = ["s1", "s2", "s3", None]
    rows = [(i, t, "xx" if i % 9 else None, sources[min(i % 7, 3)], len(t or ""), "p", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
