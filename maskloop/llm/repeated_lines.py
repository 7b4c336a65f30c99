"""Removal of passages that stand in several documents, with DataFrame functions only.

A passage is a run of whole lines with at least a certain number of characters.  Texts are cut at places
that depend on their content alone: a hash rolls over the hashes of neighbouring lines, and every stretch of the
least length is cut where this hash is smallest.  A passage is therefore cut alike wherever it stands, and none
is too short to hold a cut.  Where a cut is found again, it is extended over the lines around it to the shortest runs
of the least length, from every line on and back from every line.  A longer passage is covered by such runs without a gap.
Runs with equal hashes are compared as text, and all but the first occurrence of a repeated run are
removed; a removed line therefore always stays at an earlier place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.words import read_table
from maskloop.session import stage

#: Characters of the shortest passage that is removed, with its inner line breaks.
LEAST = 150


def shortest_runs(text: Column, least: int = LEAST) -> Column:
    """For each line of a text, the shortest run of lines from it on with ``least`` characters.
    The last lines, which have less than that behind them, are left out."""
    return F.regexp_extract_all(text, F.lit(rf"(?=((?s:.{{{least}}})[^\n]*))[^\n]*\n?"), F.lit(1))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def rolling_hashes(run: Column) -> Column:
    """A hash that rolls over the line hashes of a run, two lines at a time; that of the line itself for a single one."""
    def roll(lines: Column) -> Column:
        turned = lambda line: F.shiftleft(line, 1).bitwiseOR(F.shiftrightunsigned(line, 63))
        return F.when(F.size(lines) == 1, lines).otherwise(F.zip_with(
            F.slice(lines, 1, F.size(lines) - 1), F.slice(lines, 2, F.size(lines)), lambda one, two: turned(one).bitwiseXOR(two)))

    return _bound(F.transform(F.split(run, "\n"), lambda line: F.xxhash64(line)), roll)


def _cut_runs(text: Column, least: int) -> Column:
    """The shortest runs in both directions: first and last line, hash, and the hash and place of the cut in each."""
    breaks = lambda run: F.length(run) - F.length(F.replace(run, F.lit("\n"), F.lit("")))
    cut = lambda run: _bound(rolling_hashes(run), lambda rolled: F.struct(
        F.array_min(rolled).alias("hash"), F.array_position(rolled, F.array_min(rolled)).cast("int").alias("at")))

    def placed(run: Column, first: Column, last: Column, line: Callable[[Column], Column]) -> Column:
        return _bound(cut(run), lambda cut: F.struct(first.alias("first"), last.alias("last"), F.xxhash64(run).alias("hash"),
                                                     cut["hash"].alias("cut"), line(cut["at"]).alias("cut_at")))

    onward = F.transform(shortest_runs(text, least), lambda run, at: placed(run, at, at + breaks(run), lambda n: at + n))
    # Read backwards, the text has its last line first.  Runs of one line are known already.
    end = F.size(F.split(text, "\n")) - 1
    back = _bound(end, lambda end: F.transform(shortest_runs(F.reverse(text), least), lambda run, at: F.when(
        F.contains(run, F.lit("\n")), placed(run, end - at - breaks(run), end - at, lambda n: end - at - n))))
    return F.concat(onward, F.filter(back, lambda run: run.isNotNull()))


def _found_again(rows: DataFrame, key: str, at: str) -> DataFrame:
    """``rows`` whose ``key`` stands at two places at least."""
    place = F.struct("doc_id", "text_key", at)
    again = (rows.groupBy(key).agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
             .where(~F.col("kept").eqNullSafe(F.col("latest"))).select(key))
    # Merge joins keep memory bounded however many passages repeat.
    return rows.join(again.hint("merge"), key, "left_semi")


def _run_texts(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` (doc_id, text_key, first, last) with the text of their lines, ``run``."""
    places = runs.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("first", "last")).alias("runs"))
    texts = _bound(F.split("text", "\n"), lambda lines: F.transform("runs", lambda run: F.struct(
        run["first"].alias("first"), run["last"].alias("last"),
        F.array_join(F.slice(lines, run["first"] + 1, run["last"] - run["first"] + 1), "\n").alias("run"))))
    return (rows.dropDuplicates(["doc_id", "text_key"])
            .join(places.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
            .select("doc_id", "text_key", F.inline(texts)))


def repeated_passages(docs: DataFrame, least: int = LEAST, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that lose something: ``doc_id``, ``text_key``, ``clean_text``,
    ``removed_chunks`` (runs of removed lines) and ``removed_chars``.

    The first occurrence of a passage, by document id, text key and place, stays.  Equal rows (id
    and text) are treated alike and are one row here.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    runs = stage(spark, rows.select("doc_id", "text_key", F.inline(_cut_runs(F.col("text"), least))), "passage_hashes")
    extended = stage(spark, _found_again(runs, "cut", "cut_at").drop("cut", "cut_at"), "passage_runs")
    alike = stage(spark, _run_texts(rows, _found_again(extended, "hash", "first")), "passage_texts")
    place = F.struct("doc_id", "text_key", "first")
    kept = alike.groupBy("run").agg(F.min(place).alias("kept"))
    removed = (alike.join(kept.hint("merge"), "run").where(~place.eqNullSafe(F.col("kept")))
               .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
               .agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    gone = F.array_distinct(F.flatten(F.transform("runs", lambda run: F.sequence(run["first"], run["last"]))))
    removed = stage(spark, removed.select("_id", "_key", gone.alias("gone")), "passage_lines")
    pick = lambda places: F.transform(places, lambda at: F.get("lines", at))
    chars = F.aggregate(pick(F.col("gone")), F.lit(0), lambda n, line: n + F.length(line))
    passages = F.size(F.array_except("gone", F.transform("gone", lambda at: at + 1)))
    return (rows.join(removed.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
            .dropDuplicates(["doc_id", "text_key"])
            .select("doc_id", "text_key", "gone", F.split("text", "\n").alias("lines"))
            .select("doc_id", "text_key",
                    F.array_join(pick(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")), "\n").alias("clean_text"),
                    passages.alias("removed_chunks"), (chars + F.size("gone") - passages).alias("removed_chars")))


def without_repeated_passages(docs: DataFrame, least: int = LEAST, id: str = "doc_id",
                              text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``.  Null texts stay null."""
    cut = repeated_passages(docs, least, id, text).withColumnRenamed("doc_id", "_id")
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col(f"doc.{id}").eqNullSafe(F.col("_id")) & (F.xxhash64(f"doc.{text}") == F.col("text_key"))
    return (rows.join(cut, same, "left")
            .select(F.col("doc").withField(text, F.coalesce("clean_text", f"doc.{text}")).alias("doc")).select("doc.*"))


def documents_with_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat passages of others, with the text that is left."""
    return repeated_passages(read_table(spark, tables, "documents")).drop("text_key")
