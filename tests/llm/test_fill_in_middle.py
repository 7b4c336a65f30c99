"""Fill-in-the-middle examples against a plain version and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from maskloop.llm.fill_in_middle import MultibyteIndex, middle_examples, restored_text, unit_starts, with_middle


def _plain_version(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        form, output, sizes = "plain", text, (None, None)
    else:
        form = "spm" if h[3] % 100 < 20 else "psm"
        start = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
        output, sizes = f"{start}<M>{middle}", (len(prefix), len(middle))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (len(units), form, *sizes, sha(output), sha(text))


def test_examples_equal_a_plain_version(spark, tmp_path):
    rng = random.Random(2)
    # Made-up texts of every UTF-8 length, with marks and parts of marks.
    stock = ["word", "ab", " ", "\n", "é", "漢", "😀", "<", "P>", "<S", "7", "", "\\E", "$1", "\x00"]
    texts = ["".join(rng.choices(stock, k=rng.randint(0, 40))) for _ in range(400)] + [None, "", "<M>", "a", "é" * 5000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in middle_examples(spark, str(tmp_path)).collect()}
    assert found == {i: _plain_version(i, text) for i, text in enumerate(texts)}
    assert {row[1] for row in found.values()} == {"plain", "psm", "spm"}


def test_positions_convert_both_ways():
    text = "aé漢😀b" * 3 + "plain" + "😀é"
    data = np.frombuffer(text.encode(), np.uint8)
    index, chars = MultibyteIndex(data), np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in chars])
    assert index.bytes(chars).tolist() == places.tolist() and index.chars(places).tolist() == chars.tolist()
    assert len(unit_starts(data)) == len(re.findall("[A-Za-z]+|[^A-Za-z]", text))


def test_odd_rows_keep_their_columns(odd_docs):
    odd = odd_docs.withColumn("Form", F.lit("x"))
    rows = with_middle(odd)
    assert rows.columns == odd_docs.columns + ["n_units", "form", "prefix_chars", "middle_chars", "example"]
    assert rows.where(restored_text(F.col("example"), F.col("form")) == F.coalesce("text", F.lit(""))).count() == odd.count()
    assert with_middle(odd.limit(0)).count() == 0
