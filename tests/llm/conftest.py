"""Small document tables with the odd rows every corpus operator must take."""

from __future__ import annotations

import random

import pytest

ALPHABET = "abcdefghijklmnop"


def prose(seed: int, words: int) -> str:
    """Made-up text: random words, repeatable by seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ALPHABET, k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs, empty and blank texts, ties, repeated rows and a clashing column."""
    long = prose(1, 20_000)
    rows = [(1, prose(2, 120)), (2, None), (3, ""), (4, " \n\t "), (5, "word"), (6, "one two three"), (7, long), (8, prose(2, 120)),
            (9, prose(2, 120).upper()), (10, prose(2, 119) + " edited"), (11, prose(3, 300)), (11, prose(3, 300)), (None, prose(4, 80)),
            (12, "é ß ü " * 30), (13, "12345 67890 !!!")]
    return spark.createDataFrame([(i, t, "en", 0, True) for i, t in rows], "doc_id long, text string, lang string, n_words int, kept boolean")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
