"""License and rights notices in texts, exact phrases and notices with typing errors.

Texts are reduced to lower-case words.  Known phrases are found as they stand.  Longer notices
may differ by a few characters: a notice with at most k errors, cut into k+1 pieces, keeps at
least one piece unchanged, so exact search for the pieces finds every place worth a look, and
bounded-error matching there counts the edits and gives the span.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.words import bound_batches, read_table

#: Phrases that are looked for word by word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that may contain errors, as lower-case words, with their labels.
NOTICES = {
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}
#: One error is allowed for every so many characters of a notice.
CHARS_PER_ERROR = 12
#: Short names that tell one license from another; they must stand as they are.
NAMES = frozenset("cc by nc sa nd mit gnu".split())

# Words are runs of digits, letters and non-ASCII characters; A-Z counts as a-z.
_WORDS = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256))
_SPAN = "struct<label string, first_word int, last_word int, edits int, similarity double>"


def normal_words(text: str | None) -> str:
    """The words of a text in lower case, each with a space before it, and one at the end.  Text
    is kept as one character per UTF-8 byte."""
    words = (text or "").encode("utf-8", "replace").lower().translate(_WORDS).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else " "


def seeds(notice: str, errors: int) -> list[tuple[str, int]]:
    """``errors + 1`` pieces of a notice with their offsets; one of them is free of errors."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(notice[a:b], a) for a, b in zip(cuts, cuts[1:])]


class WordPlaces:
    """Number of the word at a position of :func:`normal_words`, from 0."""

    def __init__(self, words: str):
        self.words = words
        self.spaces: np.ndarray | None = None

    def __getitem__(self, at: int) -> int:
        if self.spaces is None:
            self.spaces = np.flatnonzero(np.frombuffer(self.words.encode("latin-1"), np.uint8) == 32)
        return int(np.searchsorted(self.spaces, at))


@lru_cache(maxsize=4)
def _compiled(notices: tuple[tuple[str, str], ...]) -> list[tuple]:
    rules = []
    for notice, label in notices:
        errors = len(notice) // CHARS_PER_ERROR
        pattern = regex.compile(rf"(?b)(?<= )(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}(?= )")
        rules.append((notice, label, errors, seeds(notice, errors), pattern))
    return rules


def exact_places(words: str, phrases: dict[str, str]) -> list[tuple[str, int, int, int, float]]:
    """(label, first word, last word, 0 edits, 1.0) of every place of every phrase."""
    found, places = [], WordPlaces(words)
    for phrase, label in phrases.items():
        at = words.find(f" {phrase} ")
        while at >= 0:
            first = places[at]
            found.append((label, first, first + phrase.count(" "), 0, 1.0))
            at = words.find(f" {phrase} ", at + 1)
    return found


def near_places(words: str, notices: dict[str, str]) -> list[tuple[str, int, int, int, float]]:
    """The same for notices with at most their allowed number of edits, but at least one edit or a
    notice that is no phrase."""
    found, numbers = set(), WordPlaces(words)
    for notice, label, errors, pieces, pattern in _compiled(tuple(notices.items())):
        looked, names = -1, NAMES.intersection(notice.split())
        places = set()
        for piece, offset in pieces:
            at = words.find(piece)
            while at >= 0:
                places.add(at - offset)
                at = words.find(piece, at + 1)
        for place in sorted(places):
            if place <= looked:
                continue
            start, end = max(0, place - errors - 1), place + len(notice) + errors + 1
            match = pattern.search(words, start, min(len(words), end))
            if match and names.issubset(match.group().split()):
                edits = sum(match.fuzzy_counts)
                first = numbers[match.start()] - 1
                found.add((label, first, first + match.group().count(" "), edits, 1 - edits / len(notice)))
                looked = match.end() - len(notice) // 2
    return sorted(found)


def with_notices(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES,
                 notices: dict[str, str] = NOTICES) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``notices``: the spans found, in words from 0.

    Null and empty texts have no words and no spans.
    """
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = normal_words(text)
            spans = [[dict(zip(("label", "first_word", "last_word", "edits", "similarity"), span)) for span in found]
                     for found in (exact_places(words, phrases), near_places(words, notices))]
            rows.append((words.count(" ") - 1, *spans))
        return pd.DataFrame(rows, columns=["n_words", "phrases", "notices"])

    bound_batches(docs.sparkSession)
    found = F.pandas_udf(search, f"n_words long, phrases array<{_SPAN}>, notices array<{_SPAN}>")
    return docs.withColumn("_found", found(F.col(text))).select(
        *[c for c in docs.columns if c not in ("n_words", "phrases", "notices")], "_found.*")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Notices in every document: ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` of the exact phrases; ``labels`` with those of notices found despite errors;
    ``score``, the similarity of the best match."""
    docs = with_notices(read_table(spark, tables, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return docs.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").cast("long").alias("first_word"),
        F.array_max("phrases.first_word").cast("long").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.similarity", "notices.similarity")), F.lit(0.0)).alias("score"))
