"""Near-duplicate classes against all pairs compared directly."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from maskloop.llm import near_duplicates
from maskloop.llm.components import connected_components
from maskloop.llm.near_duplicates import (aligned_similarity, keep_one_per_class, near_duplicate_classes,
                                          rising_chain, shingle_hashes)

from tests.llm.conftest import sentence


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(99))
    return " ".join(words)


def test_classes_equal_all_pairs_comparison(spark, make_docs):
    rng = random.Random(1)
    texts = []
    for _ in range(40):
        base = sentence(rng, rng.randint(30, 200))
        texts += [base, *(_edited(rng, base, rng.randint(1, 6)) for _ in range(rng.randint(0, 3)))]
    texts += [texts[0], texts[3] + " tail", sentence(rng, 3)]
    shingles = [shingle_hashes(t, 5) for t in texts]
    parent = list(range(len(texts)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            a, b = set(shingles[i].tolist()), set(shingles[j].tolist())
            if len(a & b) / len(a | b) >= 0.8:
                high, low = sorted((find(i), find(j)), reverse=True)
                parent[high] = low
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(make_docs(texts)).collect()}
    assert got == {i: find(i) for i in range(len(texts))}


def test_copies_among_pages_of_one_template_are_found(spark, make_docs):
    rng = random.Random(21)
    # Made-up pages: 255 shingles of a template and 45 words of their own, each page with one near copy.
    template, texts = sentence(rng, 259), []
    for _ in range(100):
        own = sentence(rng, 45).split()
        texts += [" ".join([template, *own]), " ".join([template, *own[:20], *sentence(rng, 25).split()])]
    shingles = [set(shingle_hashes(t, 5).tolist()) for t in texts[:4]]
    assert len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1]) > 0.8 > len(shingles[0] & shingles[2]) / len(shingles[0] | shingles[2])
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicate_classes(make_docs(texts)).collect()}
    assert got == {i: (i - i % 2, 2) for i in range(len(texts))}


def test_loosely_alike_pages_are_not_all_aligned(make_docs, monkeypatch):
    rng = random.Random(22)
    # Made-up pages around one template, below the least similarity; only the last is a near copy, of the first.
    template = sentence(rng, 200)
    texts = [f"{template} {sentence(rng, 50)}" for _ in range(150)]
    texts.append(texts[0] + " tail")
    compare, compared = near_duplicates._compared, []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return compare(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_compared", counted)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(make_docs(texts)).collect()}
    assert got == {**{i: i for i in range(150)}, 150: 0}
    assert sum(compared) < len(texts)


def test_leaders_are_paired_only_with_texts_that_may_be_similar(make_docs):
    rng = random.Random(24)
    # Made-up pages around one template, below the least similarity; only the last is a near copy, of the first.
    template = sentence(rng, 200)
    texts = [f"{template} {sentence(rng, 50)}" for _ in range(150)]
    texts.append(texts[0] + " tail")
    sketched = near_duplicates.sketch_documents(make_docs(texts), near_duplicates.Similarity())
    contents = sketched.select("text_key", "different", *(
        F.get("parity", F.lit(i)).alias(name) for i, name in enumerate(near_duplicates.CONTENT[1:])))
    placed = near_duplicates.shared_sketches(sketched).withColumn("root", F.col("text_key"))
    found = near_duplicates.leader_pairs(placed, contents, 0.8, *range(8))
    assert near_duplicates.leader_pairs(placed, contents, 0.0, *range(8)).count() > 5 * len(texts)
    ends = {r.key for r in make_docs([texts[0], texts[-1]]).select(near_duplicates.text_key().alias("key")).collect()}
    assert [{r.a, r.b} for r in found.collect()] == [ends]


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(23)
    for size in (0, 1, 50, 5000):
        stock = rng.integers(0, 2**64, 2 * size + 2, dtype=np.uint64)
        a, b = np.unique(stock[:size]), np.unique(stock[size // 4:size + size // 4])
        bits = near_duplicates.parity_bits(a) ^ near_duplicates.parity_bits(b)
        assert sum(int(word).bit_count() for word in bits.view(np.uint64)) <= len(np.setxor1d(a, b))


def test_different_texts_under_one_id_both_stay(spark):
    rows = [(1, sentence(random.Random(i), 50)) for i in range(2)] + [(None, sentence(random.Random(i), 50)) for i in range(2, 4)]
    assert keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).count() == 4


def test_order_counts_in_alignment():
    first, second = sentence(random.Random(2), 60), sentence(random.Random(3), 60)
    a, b = shingle_hashes(f"{first} {second}", 5), shingle_hashes(f"{second} {first}", 5)
    assert aligned_similarity(a, a, 0.8) == 1
    assert aligned_similarity(a, b, 0.8) < 0.6


def test_rising_chain_is_longest():
    import numpy as np
    assert rising_chain(np.array([5, 1, 6, 2, 7, 3, 4])).tolist() == [1, 3, 5, 6]


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, 100: 100, 101: 100, 102: 100}


def test_odd_rows(odd_docs):
    kept = keep_one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    # Both null texts stay; the three equal texts, the empty and the blank one leave one each.
    assert sorted((r.doc_id or 0, (r.text or "none")[:5]) for r in kept.collect())[:2] == [(0, "a b c"), (0, "none")]
    assert kept.count() == 6
    assert keep_one_per_class(odd_docs.limit(0)).count() == 0
