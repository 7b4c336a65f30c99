"""Fill-in-the-middle examples from documents.

A text is cut at two random word or character borders; its parts are written in another order, so
that a model learns to produce the middle from what stands around it.  Cuts are found in the UTF-8
bytes.  Between bytes and code points the positions differ only behind multibyte characters, so an
index of just those, with the bytes they take beyond one, converts either way; in ASCII text
positions are the same numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.words import bound_batches, read_table


@dataclass(frozen=True)
class MiddleFormat:
    """Marks before the parts, percent of texts that stay plain, percent of the others written
    with the suffix first, and the seed of all draws."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain: int = 10
    suffix_first: int = 20
    seed: int = 1


class MultibyteIndex:
    """Positions of a UTF-8 text's multibyte characters with the excess bytes up to each."""

    def __init__(self, text: np.ndarray):
        self.at_bytes = np.flatnonzero(text >= 0xC0)
        lead = text[self.at_bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.at_chars = self.at_bytes - self.excess[:-1]

    def chars(self, cuts: np.ndarray) -> np.ndarray:
        """Code points before each byte position (which must be a character's border)."""
        return cuts - self.excess[np.searchsorted(self.at_bytes, cuts)]

    def bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each code point position."""
        return cuts + self.excess[np.searchsorted(self.at_chars, cuts)]


def unit_starts(text: np.ndarray) -> np.ndarray:
    """Byte positions at which the units of a UTF-8 text begin: runs of ASCII letters and single
    other characters."""
    letter = ((text | 32) - np.uint8(97)) < 26
    begins = (text & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def _cut(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    rows = np.zeros((len(texts), 5), np.int64)
    for row, text, draws in zip(rows, texts, zip(first, second)):
        if not text:
            continue
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        starts = unit_starts(data)
        borders = sorted(draw % (len(starts) + 1) for draw in draws)
        cuts = np.array([starts[b] if b < len(starts) else len(data) for b in borders])
        row[:] = len(starts), *cuts, *MultibyteIndex(data).chars(cuts)
    return pd.DataFrame(rows, columns=["n", "cut1", "cut2", "char1", "char2"])


def with_middle(docs: DataFrame, form: MiddleFormat = MiddleFormat(), id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_units``, ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars``,
    ``middle_chars`` (null where plain) and ``example``, the text to train on.

    Null texts count as empty; empty texts and texts that hold a mark stay plain.  The draws depend
    on the seed and the id only, so reruns agree and repeated rows are cut alike; null ids draw as
    the id ``null``.  Columns of these names are replaced.
    """
    bound_batches(docs.sparkSession)
    value = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{form.seed}:"), F.coalesce(F.col(id).cast("string"), F.lit("null"))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    marked = F.lit(False)
    for mark in (form.prefix, form.suffix, form.middle):
        marked |= F.contains(value, F.lit(mark))
    kind = (F.when((value == "") | marked | (draw(2) % 100 >= 100 - form.plain), "plain")
            .when(draw(3) % 100 < form.suffix_first, "spm").otherwise("psm"))
    raw = F.encode(value, "UTF-8")
    part = lambda start, end=None: F.decode(
        F.substring(raw, start + 1, F.length(raw) if end is None else end - start), "UTF-8")
    cuts = F.pandas_udf(_cut, "n long, cut1 int, cut2 int, char1 long, char2 long")
    rows = docs.withColumn("_cuts", cuts(F.col(text), draw(0), draw(1))).withColumn("_form", kind)
    first, second = F.col("_cuts.cut1"), F.col("_cuts.cut2")
    before, between, after = (F.concat(F.lit(mark), piece) for mark, piece in (
        (form.prefix, part(F.lit(0), first)), (form.middle, part(first, second)), (form.suffix, part(second))))
    example = (F.when(F.col("_form") == "plain", value).when(F.col("_form") == "psm", F.concat(before, after, between))
               .otherwise(F.concat(after, before, between)))
    cut = F.col("_form") != "plain"
    made = {"n_units": F.col("_cuts.n"), "form": F.col("_form"), "prefix_chars": F.when(cut, F.col("_cuts.char1")),
            "middle_chars": F.when(cut, F.col("_cuts.char2") - F.col("_cuts.char1")), "example": example}
    return rows.select(*[c for c in docs.columns if c.lower() not in made], *[c.alias(name) for name, c in made.items()])


def restored_text(example: Column, kind: Column, form: MiddleFormat = MiddleFormat()) -> Column:
    """The text that an example was made from."""
    parts = F.split(example, "|".join(rf"\Q{mark}\E" for mark in (form.prefix, form.suffix, form.middle)))
    return (F.when(kind == "plain", example).when(kind == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def middle_examples(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is cut, with digests of the example and of the text rebuilt from it."""
    rows = with_middle(read_table(spark, tables, "documents").select("doc_id", "text"))
    digest = lambda value: F.sha2(value, 256)
    return rows.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       digest(F.col("example")).alias("output_sha256"),
                       digest(restored_text(F.col("example"), F.col("form"))).alias("restored_sha256"))
