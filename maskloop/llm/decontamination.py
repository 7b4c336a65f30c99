"""Benchmark passages in training documents, also when their numbers or names were changed.

Words are canonicalised into a template: numbers, names and units become typed placeholders,
everything else its lower-case form without outer punctuation.  Windows of the template are
hash-joined between documents and benchmark items.  Where the same item matches along one
alignment, the values behind the placeholders are compared: a copy keeps them, a re-parameterised
question replaces each value by the same other value wherever it stands.  Where an alignment does
neither, only its verbatim windows count.  Windows of the lower-case words themselves are joined as well, so
that verbatim copies are found whatever their words look like.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.membership import bitmap, may_hold
from maskloop.llm.words import bound_batches, hash_words, read_table, split_words, window_hashes
from maskloop.session import stage


@dataclass(frozen=True)
class Leak:
    """Template window in words (items that are shorter are compared as a whole; those under ``shortest``
    words only word by word, and one or two words only with whole texts), least share of a window that must be plain words, and least share of an item's
    windows that a document must have."""

    window: int = 8
    shortest: int = 4
    plain: float = 0.5
    coverage: float = 0.5


#: Items of fewer words are found only where they are the whole text.
SHORT_PHRASE = 3
#: Number words and units of measure that become placeholders (units only behind a number).
NUMBER_WORDS = """one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
half third quarter dozen first second""".split()
UNIT_WORDS = """% mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms pound
pounds lb lbs oz ounce ounces ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute
minutes h hour hours day days week weeks month months year years ms km/h mph m/s hz khz mhz ghz w kw kwh v a j n pa
°c °f c f k cent cents dollar dollars euro euros usd eur percent degrees meter meters metre metres""".split()

_EDGES = b".,;:!?()[]{}\"'`*_"
_NUMBER = re.compile(rb"[-+$\xc2\xa3\xe2\x82\xac]*\d[\d.,:/]*(?:e-?\d+)?(%|[a-z]{0,3})", re.IGNORECASE)
_IS_NUMBER, _IS_CAPITAL, _ENDS_SENTENCE, _IS_UNIT = 1, 2, 4, 8
#: For names, numbers and units.  No word holds a blank, so these are the hashes of no word.
_PLACEHOLDERS = hash_words([b"a name", b"a number", b"a unit"])
_NUMBERS = frozenset(w.encode() for w in NUMBER_WORDS)
_UNITS = frozenset(w.encode() for w in UNIT_WORDS)
#: Characters of the texts that are searched together, and words whose forms are worked out together.
_TEXT_STEP, _WORD_STEP = 1 << 20, 1 << 18


def _is_capital(core: bytes) -> bool:
    first = core[:1]
    return first.isupper() or first > b"\x7f" and core[:2].decode("utf-8", "ignore")[:1].isupper()


def _word_forms(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the plain forms of words, and flags that tell what each word can be.  Words that come
    again are looked at once."""
    known = pa.array(words, pa.binary()).dictionary_encode()
    different = known.dictionary.to_numpy(zero_copy_only=False).tolist()
    cores = [word.strip(_EDGES) for word in different]
    plain = [core.lower() for core in cores]
    flags = np.zeros(len(different), np.uint8)
    flags[[form in _NUMBERS or not form.isalpha() and _NUMBER.fullmatch(form) is not None for form in plain]] |= _IS_NUMBER
    flags[[_is_capital(core) for core in cores]] |= _IS_CAPITAL
    flags[[word.endswith((b".", b"!", b"?", b":")) for word in different]] |= _ENDS_SENTENCE
    flags[[form in _UNITS for form in plain]] |= _IS_UNIT
    places = known.indices.to_numpy()
    return hash_words(plain)[places], flags[places]


def template(words: list[bytes], begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the template of a text, which of its places are placeholders, and hashes of the
    lower-case words.

    A name is a capitalised word that does not begin a sentence.  For the words of several texts,
    ``begins`` tells at which places a text begins.
    """
    steps = [_word_forms(words[i:i + _WORD_STEP]) for i in range(0, max(1, len(words)), _WORD_STEP)]
    hashes, flags = (np.concatenate(parts) for parts in zip(*steps))
    first = np.zeros(len(words), bool)
    first[slice(1) if begins is None else begins] = True
    number = (flags & _IS_NUMBER) > 0
    unit = np.roll(number, 1) & ~first & ((flags & _IS_UNIT) > 0)
    name = ((flags & _IS_CAPITAL) > 0) & ~np.roll((flags & _ENDS_SENTENCE) > 0, 1) & ~first
    typed = hashes.copy()
    for slot, placeholder in zip((name, number, unit), _PLACEHOLDERS):
        typed[slot] = placeholder
    return typed, number | unit | name, hashes


def _windows(typed: np.ndarray, slots: np.ndarray, plain: np.ndarray, size: int,
             rule: Leak, any_first: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of the windows of a text, and whether they are windows of its template.

    Template windows need enough plain words; with ``any_first`` their first word counts as one,
    since it may only look like a name.  Windows of the lower-case words are added where
    there are placeholders; elsewhere they are the same.
    """
    if size < rule.shortest:
        hashes = window_hashes(plain, size)
        return np.arange(len(hashes)), hashes, np.zeros(len(hashes), bool)
    filled = np.concatenate([[0], np.cumsum(slots)])
    inside = filled[size:] - filled[:-size]
    counted = inside - slots[:len(inside)] if any_first else inside
    by_type, by_word = np.flatnonzero(counted <= size * (1 - rule.plain)), np.flatnonzero(inside)
    return (np.concatenate([by_type, by_word]),
            np.concatenate([window_hashes(typed, size)[by_type], window_hashes(plain, size)[by_word]]),
            np.arange(len(by_type) + len(by_word)) < len(by_type))


def _rows(words: list[bytes], starts: np.ndarray, hashes: np.ndarray, typed: np.ndarray, slots: np.ndarray,
          size: int) -> list[dict]:
    rows = []
    for start, value, has_slots in zip(starts.tolist(), hashes.view(np.int64).tolist(), typed.tolist()):
        places = (np.flatnonzero(slots[start:start + size]) + start).tolist() if has_slots else []
        rows.append({"size": size, "start": start, "hash": value,
                     "slots": [words[p].strip(_EDGES).lower().decode("utf-8", "replace") for p in places]})
    return rows


_WINDOW = "size int, start int, hash bigint, slots array<string>"


def _item_rows(words: list[bytes], rule: Leak) -> list[dict]:
    """The windows of a benchmark item.  ``typed`` tells whether the template has a window there,
    ``same_first`` whether the first placeholder must have the same value in a document."""
    size = min(len(words), rule.window)
    if not size:
        return []
    hashes, slots, plain = template(words)
    starts, values, typed = _windows(hashes, slots, plain, size, rule, any_first=False)
    of_template = set(starts[typed].tolist())
    rows = [row | {"typed": row["start"] in of_template, "same_first": False}
            for row in _rows(words, starts, values, typed, slots, size)]
    if not slots[0] and size >= rule.shortest:
        # Behind a heading or a number, a document's capitalised first word looks like a name.
        hashes, slots = hashes[:size].copy(), slots[:size].copy()
        hashes[0], slots[0] = _PLACEHOLDERS[0], True
        starts, values, typed = (found[:1] for found in _windows(hashes, slots, plain[:size], size, rule))
        if typed[0]:
            rows += [row | {"typed": True, "same_first": True} for row in _rows(words, starts, values, typed, slots, size)]
    return rows


def benchmark_windows(benchmark: DataFrame, rule: Leak, id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per window of an item, with ``item_id``, ``item_windows`` (at how many places the
    item has a window) and ``typed_windows`` (at how many its template has one)."""

    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([_item_rows(split_words(text), rule) for text in texts], dtype=object)

    cut_windows = F.pandas_udf(cut, f"array<struct<{_WINDOW}, typed boolean, same_first boolean>>")
    items = benchmark.select(F.col(id).alias("item_id"), cut_windows(F.col(text)).alias("w"))
    places = lambda windows: F.size(F.array_distinct(F.transform(windows, lambda w: w["start"])))
    return items.select("item_id", places(F.col("w")).alias("item_windows"),
                        places(F.filter("w", lambda w: w["typed"])).alias("typed_windows"),
                        F.explode("w").alias("w")).select("item_id", "item_windows", "typed_windows", "w.*")


def matching_windows(docs: DataFrame, windows: DataFrame, rule: Leak, text: str, *keep) -> DataFrame:
    """The columns ``keep`` and the windows of documents that may be in ``windows``.

    A fixed-size bitmap of benchmark hashes drops nearly all others where they are made.
    """
    sizes = [row[0] for row in windows.select("size").distinct().orderBy("size").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(windows.select("hash")))

    def search(texts: pd.Series) -> list[list[dict]]:
        split = [split_words(text) for text in texts]
        lengths = np.array([len(words) for words in split])
        ends = np.cumsum(lengths)
        words = list(chain.from_iterable(split))
        found = [[] for _ in split]
        hashes, slots, plain = template(words, (ends - lengths)[lengths > 0])
        for size in sizes:
            if len(words) < size:
                continue
            starts, values, typed = _windows(hashes, slots, plain, size, rule)
            hit = np.flatnonzero(may_hold(shared.value, values))
            owner = np.searchsorted(ends, starts[hit], "right")
            within = starts[hit] + size <= ends[owner]
            if size < SHORT_PHRASE:
                within &= lengths[owner] == size
            hit, owner = hit[within], owner[within]
            for i, row in zip(owner.tolist(), _rows(words, starts[hit], values[hit], typed[hit], slots, size)):
                found[i].append(row | {"start": row["start"] - int(ends[i] - lengths[i])})
        return found

    def match(texts: pd.Series) -> pd.Series:
        # Short texts are searched together, long ones by themselves.
        step = np.cumsum([len(text or "") for text in texts]) // _TEXT_STEP
        return pd.Series([rows for _, some in texts.groupby(step) for rows in search(some)], dtype=object)

    matches = F.pandas_udf(match, f"array<struct<{_WINDOW}>>")(F.col(text))
    return docs.select(*keep, F.explode(matches).alias("w")).select("*", "w.*").drop("w")


def leaked_items(docs: DataFrame, benchmark: DataFrame, rule: Leak = Leak(), id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id``, ``text_key``,
    ``item_id``, ``coverage`` (share of the item's windows, or of its template's
    windows if that is more), ``slots`` and ``changed_slots``
    (placeholder values of the item, and how many of them the document replaces).

    Null texts and items without words match nothing; equal rows are reported once.
    """
    bound_batches(docs.sparkSession)
    windows = stage(docs.sparkSession, benchmark_windows(benchmark.distinct(), rule), "benchmark_windows")
    found = stage(docs.sparkSession, matching_windows(
        docs, windows, rule, text, F.col(id).alias("doc_id"), F.xxhash64(text).alias("text_key")), "benchmark_matches")
    pairs = found.join(windows.withColumnRenamed("start", "item_start").withColumnRenamed("slots", "item_slots"),
                       ["size", "hash"]).where(~F.col("same_first") | (F.get("slots", F.lit(0)) == F.get("item_slots", F.lit(0))))
    item = ["doc_id", "text_key", "item_id", "item_windows", "typed_windows"]
    same = F.col("slots") == F.col("item_slots")
    alignments = (pairs.groupBy(*item, F.expr("start - item_start").alias("shift"))
                  .agg(F.collect_set("item_start").alias("starts"),
                       F.collect_set(F.when(same, F.col("item_start"))).alias("same_starts"),
                       F.collect_set(F.when(F.col("typed"), F.col("item_start"))).alias("typed_starts"),
                       F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("values"))
                  .withColumn("names", F.array_distinct("values.item_slots"))
                  .withColumn("fits", F.size("names") == F.size("values"))
                  .withColumn("starts", F.when(F.col("fits"), F.col("starts")).otherwise(F.col("same_starts")))
                  .withColumn("typed_starts", F.when(F.col("fits"), F.col("typed_starts")).otherwise(F.array_intersect("typed_starts", "same_starts"))))
    changed = F.size(F.filter("values", lambda v: v["item_slots"] != v["slots"]))
    matched = lambda starts: F.size(F.array_distinct(F.flatten(F.collect_list(starts))))
    return (alignments.groupBy(*item)
            .agg(matched("starts").alias("matched"), matched("typed_starts").alias("typed_matched"),
                 F.max(F.size("names")).alias("slots"), F.max(changed).alias("changed_slots"))
            .withColumn("coverage", F.greatest(
                F.col("matched") / F.col("item_windows"), F.try_divide("typed_matched", "typed_windows")))
            .where(F.col("coverage") >= rule.coverage)
            .select("doc_id", "text_key", "item_id", "coverage", "slots", "changed_slots"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, rule: Leak = Leak(), id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    leaks = leaked_items(docs, benchmark, rule, id, text).select("doc_id", "text_key").distinct()
    leaks = stage(docs.sparkSession, leaks, "benchmark_leaks")
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col(f"doc.{id}").eqNullSafe(F.col("doc_id")) & (F.xxhash64(f"doc.{text}") == F.col("text_key"))
    return rows.join(leaks, same, "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how they differ."""
    return leaked_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")).drop("text_key")
