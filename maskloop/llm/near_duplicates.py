"""Near-duplicate documents by order-preserving MinHash and banded alignment.

A text becomes the sequence of its five-word shingles, each labelled with its occurrence number
so that repeats stay distinct.  A sketch takes, under one random order of all shingles, the few
smallest shingles of the text and hashes them *in text order*; two texts share a sketch with a
probability that rises with their edit similarity, not only with their common vocabulary.  Texts
that share a sketch are a bucket.  First all meet a few leaders of their bucket, which joins most copies into
classes.  Then every text meets all texts of other classes in its buckets.  A bucket that holds too many
of them, such as pages around one template, is split by further sketches until its parts are small.
Two texts whose shingle sets surely differ too much, by a bound from their parity bits, need no further look.
A banded alignment of the labelled shingles decides on every other pair, and verified links are joined into classes.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.components import connected_components
from maskloop.llm.membership import may_be_in
from maskloop.llm.words import bound_batches, hash_words, mix, read_table, split_words, window_hashes
from maskloop.session import stage


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words, least similarity of a link, and the sketches of a text.

    ``minima`` shingles make one sketch.  Where more than ``strays`` texts of a bucket are outside
    its largest class, it is split in ``splits`` ways, each by three further sketches together, at most ``depth`` times;
    what is left is compared in full.
    """

    words: int = 5
    least: float = 0.8
    sketches: int = 20
    minima: int = 3
    strays: int = 4096
    splits: int = 8
    depth: int = 4


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Hashes of all runs of ``words`` words in text order."""
    return window_hashes(hash_words(split_words(text)), words)


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """The same sequence with hashes of their own for the second, third ... occurrence of a
    shingle, so that no value repeats."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.ones(len(ranked), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    if first.all():
        return shingles
    at = np.arange(len(ranked))
    occurrence = at - np.maximum.accumulate(np.where(first, at, 0))
    labelled = np.empty_like(shingles)
    labelled[order] = np.where(occurrence, mix(ranked + occurrence.astype(np.uint64)), ranked)
    return labelled


@lru_cache(maxsize=8)
def _orders(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def order_sketches(shingles: np.ndarray, count: int, minima: int, seed: int) -> np.ndarray:
    """``count`` sketches: each hashes the ``minima`` smallest shingles of one random order in the
    order in which they stand in the text."""
    take = min(minima, len(shingles))
    found = []
    # A few orders at a time keep the work array small for very long texts.
    per_step = max(1, min(count, 500_000 // len(shingles)))
    multipliers = _orders(count, seed)
    for start in range(0, count, per_step):
        keys = multipliers[start:start + per_step, None] * shingles[None, :]
        places = np.argpartition(keys, take - 1, axis=1)[:, :take] if take < len(shingles) else (
            np.broadcast_to(np.arange(take), (len(keys), take)).copy())
        places.sort(axis=1)
        found.append(shingles[places])
    picked = np.concatenate(found)
    total = np.zeros(count, np.uint64)
    for column in range(take):
        total = mix(total + picked[:, column])
    return mix(total + multipliers)


#: Words of 64 parity bits that a text gets.
PARITY_WORDS = 16


def parity_bits(different: np.ndarray) -> np.ndarray:
    """For each of 1,024 groups of all shingles, whether a text has an odd number of them.

    Every bit in which two texts differ stands for at least one shingle that only one of them has, so
    the number of such bits never exceeds the number of such shingles.
    """
    groups = (different >> np.uint64(32)) % np.uint64(64 * PARITY_WORDS)
    odd = np.bincount(groups.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


#: What a comparison needs to know of a text: its number of different shingles and its parity bits.  Plain columns
#: keep the test of a pair cheap inside a join.
CONTENT = ["different", *(f"parity_{i}" for i in range(PARITY_WORDS))]


def content_of(contents: DataFrame, key: str) -> DataFrame:
    """``contents`` (text_key and ``CONTENT``) with the key renamed and put before the name of each other column."""
    return contents.select(F.col("text_key").alias(key), *(F.col(name).alias(f"{key}_{name}") for name in CONTENT))


def may_be_similar(one: list[F.Column], other: list[F.Column], least: float) -> F.Column:
    """Condition on the ``CONTENT`` of two texts: false only if their similarity is surely below ``least``."""
    apart = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(one[1:], other[1:])), F.lit(0))
    # A little slack keeps rounding from deciding.
    return apart <= (one[0] + other[0]) * F.lit((1 - least) / (1 + least)) + F.lit(1e-6)


def rising_chain(values: np.ndarray) -> np.ndarray:
    """Places of a longest strictly rising subsequence."""
    if (values[1:] > values[:-1]).all():
        return np.arange(len(values))
    ends: list[int] = []
    last: list[int] = []
    before = np.full(len(values), -1)
    for place, value in enumerate(values.tolist()):
        depth = bisect_left(ends, value)
        ends[depth:depth + 1] = [value]
        last[depth:depth + 1] = [place]
        before[place] = last[depth - 1] if depth else -1
    chain = []
    place = last[-1]
    while place >= 0:
        chain.append(place)
        place = before[place]
    return np.array(chain[::-1])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Different shingles on the best common alignment of two shingle sequences, divided by the
    different shingles of either text: their Jaccard similarity, counting only shared shingles
    that stand in the same order.

    The alignment looks inside a band: shared shingles of similar texts shift by no more than
    the number of shingles without a partner.  Occurrence labels make the best alignment the
    longest rising chain of matched positions.  Pairs whose sets already differ too much are not
    aligned; they get the similarity of the sets.
    """
    different_a, different_b = np.unique(a), np.unique(b)
    different = len(different_a) + len(different_b)
    shared = len(np.intersect1d(different_a, different_b, assume_unique=True))
    if not shared or shared / (different - shared) < least:
        return shared / max(1, different - shared)
    _, at_a, at_b = np.intersect1d(label_occurrences(a), label_occurrences(b), assume_unique=True, return_indices=True)
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    everything = len(a) + len(b)
    band = everything - 2 * len(at_a) + everything * (1 - least) / (1 + least) + 1
    near = np.abs(at_a - at_b) <= band
    at_a, at_b = at_a[near], at_b[near]
    shared = len(np.unique(a[at_a[rising_chain(at_b)]])) if len(at_a) else 0
    return shared / (different - shared)


def text_key(text: str = "text") -> F.Column:
    """64-bit identity of a text; null for a null text."""
    return F.when(F.col(text).isNotNull(), F.xxhash64(text))


def _sketch(settings: Similarity, count: int, seed: int):
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sizes, parities, keys = [], [], []
        for text in texts:
            shingles = shingle_hashes(text, settings.words)
            different = np.unique(shingles)
            sizes.append(len(different))
            parities.append(parity_bits(different))
            keys.append(order_sketches(label_occurrences(shingles), count, settings.minima, seed).view(np.int64)
                        if len(shingles) else np.zeros(0, np.int64))
        return pd.DataFrame({"different": sizes, "parity": parities, "sketches": keys})

    return F.pandas_udf(sketch, "different int, parity array<bigint>, sketches array<bigint>")


def _verify(settings: Similarity):
    def verify(leaders: pd.Series, members: pd.Series) -> pd.Series:
        shingles = lru_cache(maxsize=32)(lambda text: shingle_hashes(text, settings.words))
        return pd.Series([aligned_similarity(shingles(a), shingle_hashes(b, settings.words), settings.least)
                          for a, b in zip(leaders, members)], dtype="float64")

    return F.pandas_udf(verify, "double")


def shared_sketches(sketched: DataFrame) -> DataFrame:
    """(bucket, text_key) of all sketches that at least two different texts have."""
    rows = sketched.select("text_key", F.explode("sketches").alias("bucket"))
    shared = (rows.groupBy("bucket").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
              .where(F.col("low") < F.col("high")).select("bucket"))
    return rows.join(shared, "bucket").distinct()


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct pairs (a, b) of the two columns, the smaller key first."""
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).where("a < b").distinct()


def leader_pairs(placed: DataFrame, contents: DataFrame, least: float, *draws: int) -> DataFrame:
    """Pairs of each text of ``placed`` (bucket, text_key, root) with the leaders of its buckets that are in other classes
    and may be similar to it by their ``contents``.

    Each draw ranks all texts by a hash and elects the first and the last of a bucket.  A text ranks alike
    everywhere, so texts that share many buckets meet the same few leaders.  A text looks at its leaders where it
    stands: only pairs that are worth a comparison become rows.
    """
    text = F.struct("root", "text_key")
    elected = [choose(text, F.xxhash64("text_key", F.lit(draw))) for draw in draws for choose in (F.min_by, F.max_by)]
    leaders = (placed.groupBy("bucket").agg(F.array_distinct(F.array(*elected)).alias("leaders"))
               .select("bucket", F.inline("leaders")).join(contents, "text_key")
               .groupBy("bucket").agg(F.collect_list(F.struct("root", "text_key", *CONTENT)).alias("leaders")))
    own = [F.col(name) for name in CONTENT]
    others = F.filter("leaders", lambda leader: (leader["root"] != F.col("root")) & may_be_similar(
        own, [leader[name] for name in CONTENT], least))
    return _pairs(placed.join(contents, "text_key").join(leaders, "bucket")
                  .select("text_key", F.explode(F.transform(others, lambda leader: leader["text_key"])).alias("leader")),
                  "text_key", "leader")


def with_roots(shared: DataFrame, links: DataFrame) -> DataFrame:
    """``shared`` (bucket, text_key) with ``root``, the class that ``links`` (a, b) give each text."""
    roots = connected_components(links)
    return stage(shared.sparkSession, shared.join(roots, F.col("node") == F.col("text_key"), "left").select(
        "bucket", "text_key", F.coalesce("root", "text_key").alias("root")), "near_duplicate_placed")


def mixed_buckets(placed: DataFrame) -> DataFrame:
    """Buckets of ``placed`` (bucket, text_key, root) with several classes: ``common``, the root of the
    largest, and ``strays``, the number of texts outside it."""
    sizes = placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    return (sizes.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("common"),
                                        (F.sum("n") - F.max("n")).alias("strays")).where("strays > 0"))


def stray_pairs(placed: DataFrame, buckets: DataFrame, contents: DataFrame, least: float) -> DataFrame:
    """All pairs of texts in different classes that share one of ``buckets`` and may be similar by their ``contents``:
    those outside the largest class with everyone else, so a large class costs its size and not its square."""
    within = placed.join(buckets, "bucket")
    members = within.withColumnRenamed("text_key", "member").join(content_of(contents, "member"), "member")
    strays = (within.where(F.col("root") != F.col("common")).select("bucket", F.col("text_key").alias("stray"), F.col("root").alias("stray_root"))
              .join(content_of(contents, "stray"), "stray"))
    member, stray = ([F.col(f"{side}_{name}") for name in CONTENT] for side in ("member", "stray"))
    return _pairs(members.join(strays, "bucket").where(
        (F.col("root") != F.col("stray_root")) & may_be_similar(member, stray, least)), "member", "stray")


def _shared_texts(docs: DataFrame, shared: DataFrame, text: str) -> DataFrame:
    """``text_key`` and ``text`` of every text in a shared bucket, once."""
    keys = stage(docs.sparkSession, shared.select("text_key").distinct(), "near_duplicate_keys")
    texts = docs.select(text_key(text).alias("text_key"), F.col(text).alias("text")).where(may_be_in(keys, "text_key"))
    return stage(docs.sparkSession, texts.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"]),
                 "near_duplicate_texts")


def _compared(pairs: DataFrame, texts: DataFrame, settings: Similarity) -> DataFrame:
    """``pairs`` with the similarity of their texts."""
    spark = pairs.sparkSession
    sides = [texts.select(F.col("text_key").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    both = stage(spark, pairs, "near_duplicate_pairs").join(sides[0], "a").join(sides[1], "b")
    return stage(spark, both.select("a", "b", _verify(settings)("text_a", "text_b").alias("similarity")), "near_duplicate_compared")


def _split(large: DataFrame, texts: DataFrame, settings: Similarity, seed: int) -> DataFrame:
    """``large`` (bucket, text_key) with each bucket split by further sketches of its texts.  Every bucket
    draws its own among many, so a pair that one split parts stays together in others."""
    sketch = _sketch(settings, settings.sketches, seed)
    again = texts.join(large.select("text_key").distinct(), "text_key", "left_semi").select("text_key", sketch("text")["sketches"].alias("sketches"))
    pick = lambda *draw: F.get("sketches", F.pmod(F.xxhash64("bucket", *map(F.lit, draw)), F.lit(settings.sketches)).cast("int"))
    drawn = F.array(*[F.xxhash64("bucket", pick(draw, 1), pick(draw, 2), pick(draw, 3)) for draw in range(settings.splits)])
    return shared_sketches(large.join(stage(large.sparkSession, again, "near_duplicate_sketches"), "text_key")
                           .select("text_key", drawn.alias("sketches")))


def near_duplicate_links(docs: DataFrame, sketched: DataFrame, settings: Similarity, text: str = "text") -> DataFrame:
    """Verified links (a, b, similarity) between the 64-bit keys of different texts."""
    spark = docs.sparkSession
    shared = stage(spark, shared_sketches(sketched), "near_duplicate_buckets")
    texts = _shared_texts(docs, shared, text)
    contents = stage(spark, sketched.join(texts.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])
                     .select("text_key", "different", *(F.get("parity", F.lit(i)).alias(f"parity_{i}") for i in range(PARITY_WORDS))),
                     "near_duplicate_contents")
    similar = F.col("similarity") >= settings.least
    first = leader_pairs(shared.withColumn("root", F.col("text_key")), contents, settings.least, 1)
    compared = _compared(first, texts, settings)
    more = leader_pairs(with_roots(shared, compared.where(similar).select("a", "b")), contents, settings.least, 2, 3, 4, 5)
    compared = compared.union(_compared(more.join(compared, ["a", "b"], "left_anti"), texts, settings))
    for level in range(settings.depth + 1):
        placed = with_roots(shared, compared.where(similar).select("a", "b"))
        mixed = stage(spark, mixed_buckets(placed), "near_duplicate_mixed")
        small = F.col("strays") <= settings.strays if level < settings.depth else F.lit(True)
        pairs = stray_pairs(placed, mixed.where(small), contents, settings.least).join(compared, ["a", "b"], "left_anti")
        compared = compared.union(_compared(pairs, texts, settings))
        if mixed.where(~small).isEmpty():
            return compared.where(similar)
        large = placed.join(mixed.where(~small), "bucket", "left_semi").select("bucket", "text_key")
        shared = stage(spark, _split(large, texts, settings, level + 2), "near_duplicate_buckets")


def sketch_documents(docs: DataFrame, settings: Similarity, text: str = "text", *keep: str) -> DataFrame:
    """``text_key``, number of different shingles, parity bits and sketches of every row, with the columns ``keep``."""
    bound_batches(docs.sparkSession)
    sketch = docs.select(*keep, text_key(text).alias("text_key"), _sketch(settings, settings.sketches, 1)(F.col(text)).alias("s"))
    return stage(docs.sparkSession, sketch.select(*keep, "text_key", "s.*"), "near_duplicate_sketches")


def near_duplicate_classes(docs: DataFrame, settings: Similarity = Similarity(), id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the ``text_key``, ``class_id`` and ``class_size``.

    ``root`` is the smallest text key of the class, null for a null text.  Documents with equal texts, or linked by a similarity of at least ``settings.least`` directly
    or through others, form a class; its id is the smallest document id in it.  A null text is
    never a duplicate: the row is a class of its own.  Texts of fewer words than a shingle are
    alike only if their words are equal.  An empty text is a copy of other empty texts.
    """
    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    sketched = sketch_documents(rows, settings, "text", "doc_id")
    links = near_duplicate_links(rows, sketched, settings)
    roots = connected_components(links.select("a", "b"))
    placed = (sketched.select("doc_id", "text_key")
              .join(roots.select(F.col("node").alias("text_key"), "root"), "text_key", "left")
              .withColumn("root", F.coalesce("root", "text_key")))
    classes = placed.where("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return (placed.join(classes, "root", "left")
            .select("doc_id", "text_key", "root",
                    F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("class_size", F.lit(1).cast("long")).alias("class_size")))


def keep_one_per_class(docs: DataFrame, settings: Similarity = Similarity(), id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest id (then the
    smallest text key).  Rows without a text all stay."""
    classes = near_duplicate_classes(docs, settings, id, text)
    chosen = (classes.where("text_key is not null").groupBy("root")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("_kept")).select("_kept"))
    doc = docs.select(F.struct("*").alias("doc"))
    keyed = doc.withColumn("_kept", F.struct(F.col(f"doc.{id}").alias("doc_id"), text_key(f"doc.{text}").alias("text_key")))
    kept = (keyed.where(F.col(f"doc.{text}").isNotNull()).join(chosen, "_kept", "left_semi")
            .dropDuplicates(["_kept"]))
    return kept.select("doc.*").unionByName(docs.where(F.col(text).isNull()))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id``, ``class_id``, ``class_size``."""
    return near_duplicate_classes(read_table(spark, tables, "documents")).drop("text_key", "root")
