"""Small documents for the corpus operators; every text is made up here."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, `a.b` int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with two columns more, one named like a result column."""

    def make(texts, lang="en", source="web", first_id=1):
        rows = [(first_id + k, t, lang, source, len(t or ""), "own", k) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, an empty, a blank and a very long text, ties
    and a repeated row."""
    long = " ".join(f"word{k % 7919}" for k in range(30_000))
    return spark.createDataFrame([
        (1, None, None, None, None, None, None), (2, "", "en", "web", 0, "own", 1),
        (3, " \n\t", "en", None, 3, "own", 2), (4, long, None, "web", len(long), "own", 3),
        (5, "one two", "en", "web", 7, "own", 4), (5, "one two", "en", "web", 7, "own", 4),
        (None, "one two", "de", "", 7, "own", 5), (7, "漢字 ▁ é😀", "ja", "web", 8, None, 6)],
        SCHEMA)
