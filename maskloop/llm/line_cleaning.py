"""Line-first cleaning with DataFrame functions only.

Each line is judged by itself: navigation bars, symbol clutter, shouting, fragments without
punctuation and known boilerplate go, sentences stay.  A document that loses too much of its text this way is
rejected, as is one that fails the length or repetition rules for whole texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.words import WORD, read_table

#: Length in words of the windows whose repetition counts, least words of a document, and most
#: words (in percent) that repeated windows may cover.
WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 30
#: Least share of the words that must be left after cleaning.
LEAST_LEFT = 0.5
#: Phrases of site furniture; a line of at most ``BOILERPLATE_WORDS`` words with one of them goes.
BOILERPLATE = ("accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service", "click here",
               "sign in", "log in", "subscribe now", "enable javascript", "skip to content", "back to top", "read more",
               "share this", "all rights reserved")
BOILERPLATE_WORDS = 20
#: Shorter lines must end with punctuation, of any script.
FRAGMENT_WORDS = 5
CLOSED = r"[\p{Po}\p{Pe}\p{Pf}\"&&[^,#%&*/@\\]][\x20\x09-\x0D]*$"
#: A word with two capitals or more and no small letter.
CAPITALS = r"(?<!\S)[^\s\p{Ll}\p{Lu}]*+\p{Lu}[^\s\p{Ll}\p{Lu}]*+\p{Lu}[^\s\p{Ll}]*+(?!\S)"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur more than once in ``words``."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.size(words) - window)
    runs = _bind(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + at) for at in range(window)])))

    def covered(runs: Column) -> Column:
        ranked = F.array_sort(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))

        def count(ranked: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(ranked, i)["run"] == F.get(ranked, j)["run"], F.lit(False))
            again = F.filter(F.transform(ranked, lambda r, i: F.when(same(i, i - 1) | same(i, i + 1), r["at"])),
                             lambda at: at.isNotNull())
            return _bind(F.array_sort(again), lambda places: F.aggregate(
                F.transform(places, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - at, F.lit(window)))),
                F.lit(0), lambda total, more: total + more))

        return _bind(ranked, count)

    some = _bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r)))
    return F.when(F.size(words) > window, some).otherwise(F.lit(0))


def line_fault(line: Column, n: Column) -> Column:
    """Why a line of ``n`` words goes: ``navigation`` (separators between most items), ``symbols``,
    ``shouting`` (most words in capitals), ``fragment`` (a few words without closing punctuation) or
    ``boilerplate``; null for a line that stays."""
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    cluttered = (F.when((n >= 2) & (count(r"[|»›•]") * 5 >= n), "navigation")
                 .when(count(r"[#*$%&<>{}=~^_\\]") > n, "symbols"))
    return F.coalesce(
        F.when(line.rlike(r"[|»›•#*$%&<>{}=~^_\\]"), cluttered),
        F.when((n >= 3) & line.rlike(r"\p{Lu}{2}") & (2 * count(CAPITALS) > n), "shouting"),
        F.when((n < FRAGMENT_WORDS) & ~line.rlike(CLOSED), "fragment"),
        F.when((n <= BOILERPLATE_WORDS) & F.lower(line).rlike(rf"\b({'|'.join(BOILERPLATE)})\b"), "boilerplate"))


def with_line_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``lines`` (those with a word: ``line``, ``n``, its number of words,
    and ``fault``) and ``clean_text``, the lines without a fault.  A null text has no lines and an empty clean text."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda l: l.rlike(WORD))
    counted = F.transform(lines, lambda l: F.struct(l.alias("line"), F.regexp_count(l, F.lit(WORD)).alias("n")))
    judged = F.transform(counted, lambda l: F.struct(l["line"], l["n"], line_fault(l["line"], l["n"]).alias("fault")))
    rows = docs.withColumn("lines", judged)
    kept = F.filter("lines", lambda l: l["fault"].isNull())
    return rows.withColumn("clean_text", F.array_join(F.transform(kept, lambda l: l["line"]), "\n"))


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Statistics and verdict of every document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an
    earlier one), ``n_repeat_words`` (words in repeated eight-word runs), ``base_failed`` (too
    short or too repetitive), ``kept``, and the words that line cleaning leaves.
    """
    text = F.coalesce("text", F.lit(""))
    total = lambda lines: F.aggregate(lines, F.lit(0), lambda sum, line: sum + line["n"])
    docs = with_line_rules(read_table(spark, tables, "documents").select("doc_id", "text"))
    docs = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines.line"))).cast("long").alias("n_dup_lines"),
        total(F.filter("lines", lambda l: l["fault"].isNull())).cast("long").alias("clean_words"),
        _bind(_words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w")).select("*", "w.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"),
                       (~failed & (F.col("clean_words") >= LEAST_LEFT * F.col("n_words"))).alias("kept"), "clean_words")
