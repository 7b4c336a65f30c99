"""Preparation of text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and the query that applies it to a
folder of Parquet tables.  The whole corpus is always processed; intermediate results that are
used more than once are written under ``spark.checkpoint.dir``.
"""
