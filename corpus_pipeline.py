"""From raw documents to a sharded training mix.

Toxic documents go, one document of each near-duplicate class stays, documents with benchmark
passages go, sources are mixed to their target weights, and the result is dealt into shards.
Each stage is written as Parquet and read again by the next one.

    spark-submit --py-files maskloop.zip corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.decontamination import without_leaks
from maskloop.llm.near_duplicates import keep_one_per_class
from maskloop.llm.shards import sharded_documents
from maskloop.llm.source_mix import mixed_documents
from maskloop.llm.toxicity import fit_toxicity, without_toxic
from maskloop.llm.words import read_table
from maskloop.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score is below one half, learnt from the table ``labels``."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, tables, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without an item of the table ``benchmark``."""
    return without_leaks(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix takes them; the last one of a source can be cut short."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharded_documents(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
    ("deal into shards", deal_into_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, tables), name.replace(" ", "_"))
    return docs


if __name__ == "__main__":
    from maskloop.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
