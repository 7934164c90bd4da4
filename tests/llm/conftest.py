from __future__ import annotations

import random

import pytest

SYLLABLES = ["an", "be", "co", "du", "er", "fi", "go", "ha", "in", "jo", "ka", "le", "mi", "no", "pu", "ra"]


@pytest.fixture
def make_text():
    """Random prose of invented words."""
    rng = random.Random(5)

    def make(n_words: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words))

    return make


@pytest.fixture
def documents(spark):
    """A table of documents from texts, or from (id, text) pairs, with columns that operators must leave alone."""

    def table(rows):
        rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        return spark.createDataFrame([(i, t, None, i) for i, t in rows],
                                     "doc_id long, text string, source string, doc long")

    return table
