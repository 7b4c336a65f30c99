"""Token alignment against tokenizing whole texts and comparing byte ranges directly."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from maskloop.llm import token_alignment as alignment
from maskloop.llm.token_alignment import ByteTokens, PieceTokens, aligned_documents, token_alignment, token_links
from maskloop.session import LARGE_ROWS, stage

from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def _texts():
    rng = random.Random(3)
    # Made-up texts: white space of all kinds, special tokens as text, and characters outside the vocabulary.
    odd = ["  two  spaces ", " ", "\n\n a\t \nb  ", "<|endoftext|> <s> it's 12345", "漢字 é😀▁x", " x   y", "a\x1c \x1db", "",
           None, "word", "word word", "the end.\nThe start, isn't it?", "x" * 300, "<0x41> ▁"]
    return odd + [sentence(rng, rng.randint(1, 60)).replace("a ", rng.choice(["a ", "a\n", "a  ", "A'll "])) for _ in range(80)]


def test_documents_equal_whole_texts_compared_directly(paths, make_docs):
    texts = _texts()
    sides = [kind(path) for kind, path in zip((ByteTokens, PieceTokens), paths)]
    rows, counts = {}, Counter()
    for i, text in enumerate(texts):
        ids = [side.encode([text])[0] if text else [] for side in sides]
        if any(b"".join(side.bytes[t] for t in found) != (" " + (text or "")).encode() for side, found in zip(sides, ids)):
            ids = [[], []]
        ends = [np.cumsum([len(side.bytes[t]) for t in found]).tolist() for side, found in zip(sides, ids)]
        links = [(a, b) for a, end in zip(ids[0], ends[0]) for b, other in zip(ids[1], ends[1]) if end == other]
        common, groups, start = sorted(set(ends[0]) & set(ends[1])), [], 0
        for end in common:
            groups.append("|".join(",".join(str(t) for t, e in zip(found, own) if start < e <= end) for found, own in zip(ids, ends)))
            start = end
        rows[i] = ids, links, sha256(";".join(groups).encode()).hexdigest() if groups else ""
        counts.update(links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {i: (len(ids[0]), len(ids[1]), len(links), digest, sum(counts[l] == most[l[1]] for l in links), sum(counts[l] for l in links))
            for i, (ids, links, digest) in rows.items()}
    assert {r.id: tuple(r)[1:] for r in aligned_documents(make_docs(texts), *paths).collect()} == want
    assert sum(n[0] == 0 for n in want.values()) == 4


def test_links_equal_direct_comparison():
    rng = np.random.default_rng(4)
    for _ in range(30):
        size = int(rng.integers(1, 40))
        a, b = (np.unique(np.append(rng.integers(1, size + 1, 9), size)) for _ in range(2))
        spans = [list(zip([0, *ends[:-1]], ends)) for ends in (a, b)]
        shared = {(i, j): min(x[1], y[1]) - max(x[0], y[0]) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1])}
        found = lambda kind: {(i, j): n for i, j, n in zip(*(v.tolist() for v in token_links(a, b, kind)))}
        assert found("overlap") == {pair: n for pair, n in shared.items() if n > 0}
        assert set(found("end")) == {(i, j) for i, j in shared if a[i] == b[j]}
        group = [[sum(e < end for e in set(a) & set(b)) for end in ends] for ends in (a, b)]
        assert set(found("group")) == {(i, j) for i, j in shared if group[0][i] == group[1][j]}


def test_odd_and_empty_tables(paths, odd_docs, tmp_path, spark):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = token_alignment(spark, str(tmp_path))
    assert found.count() == odd_docs.count() and found.where("n_a = 0 and groups_sha256 = ''").count() == 3
    assert aligned_documents(odd_docs.limit(0), *paths).count() == 0


def test_pieces_are_aligned_in_bounded_parts(paths, monkeypatch):
    both, texts, sizes = alignment.vocabulary(*paths), [text for text in _texts() if text], []
    whole = alignment.align_pieces(texts, both)
    part = alignment._align_pieces
    monkeypatch.setattr(alignment, "PIECES", 7)
    monkeypatch.setattr(alignment, "_align_pieces", lambda some, both: sizes.append(len(some)) or part(some, both))
    parts = alignment.align_pieces(texts, both)
    assert max(sizes) == 7 and sum(sizes) == len(texts) and parts.groups == whole.groups
    for name in ("valid", "tokens", "links", "pairs"):
        assert np.array_equal(np.array(getattr(parts, name)), np.array(getattr(whole, name)))


def test_large_rows_are_written_in_small_groups(spark):
    rows = spark.range(0, 40, 1, 1).selectExpr("id", "transform(sequence(1, 500000), i -> xxhash64(id, i)) AS numbers")
    (file,) = stage(spark, rows, "large_rows", LARGE_ROWS).inputFiles()
    groups = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert groups.num_rows == 40
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) <= 40 << 20
