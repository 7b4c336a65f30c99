"""Small made-up documents for the text operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    """``n`` invented words."""
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, source="s"):
        rows = [(i, t, "en", source if isinstance(source, str) else source[i], len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and blank texts, repeated rows, one very long text, and extra
    columns whose names operators use themselves."""
    rng = random.Random(5)
    long_text = "\n".join(sentence(rng, 40) + "." for _ in range(300))
    rows = [(1, "a b c", "en", "s", 5), (1, "a b c", "en", "s", 5), (None, "a b c", None, None, None), (2, None, "en", "s", 0),
            (3, "", "en", "s", 0), (4, " \n\t ", "en", "t", 4), (5, long_text, "en", "t", len(long_text)), (None, None, None, None, None)]
    return spark.createDataFrame([(*r, 7, "x", 1) for r in rows], DOCUMENTS + ", _size long, shard string, text_key long")
