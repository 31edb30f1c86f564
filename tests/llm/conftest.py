"""Small corpora that the tests build themselves."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words for the tests, without digits or symbols."""
    draw = random.Random(seed)
    return ["".join(draw.choice(["ba", "lo", "mi", "ter", "sun", "ka", "ré", "ol"]) for _ in range(draw.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns named like intermediate results."""
    long_text = " ".join(prose(1, 60_000))
    rows = [
        (1, "one two three four five six", "en", "a", 27),
        (1, "one two three four five six", "en", "a", 27),
        (2, None, "en", "a", None),
        (3, "", None, None, 0),
        (4, " \t\n \r\n", "en", "b", 6),
        (None, "one two three four five six", None, "b", 27),
        (None, None, None, None, None),
        (5, long_text, "en", "b", len(long_text)),
        (6, "\U0001f600 é ß " * 3, "de", "c", 18),
        (7, "x" * 200_000, "en", "c", 200_000),
        (8, "1.1." * 30_000 + "a@" * 30_000 + "1-" * 30_000, "en", "c", None),
    ]
    docs = spark.createDataFrame(rows, COLUMNS)
    for name in ("row", "key", "copy", "score", "matches", "spans", "n_words", "order", "taken", "a.b"):
        docs = docs.selectExpr("*", f"'extra' as `{name}`")
    return docs


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
