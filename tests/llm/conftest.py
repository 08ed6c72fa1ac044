import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        full = [(i, t, "en", (more or ["web"])[0], len(t or "")) for i, t, *more in rows]
        return spark.createDataFrame(full, DOCS)

    return make


@pytest.fixture(scope="session")
def invented():
    """Texts of made-up words, the same for the same seed."""

    def words(n, seed, vocabulary=400):
        chosen = random.Random(seed)
        return " ".join(f"w{chosen.randrange(vocabulary)}" for _ in range(n))

    return words


@pytest.fixture(scope="session")
def odd_docs(make_docs, invented):
    """Nulls, an empty and a very long text, a repeated row, an id on two texts, and other scripts."""
    return make_docs(
        [
            (1, None), (2, ""), (3, " \n\t "), (4, invented(60_000, 4)), (5, "one two three four five six"),
            (5, "one two three four five six"), (6, "first text of six"), (6, "second text of six"),
            (None, "a text without an id"), (None, None), (7, "Straße ΟΔΟΣ 漢字 ﬁne", None), (8, "x" * 5000),
        ]
    )
