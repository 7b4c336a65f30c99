"""Toxicity scores learnt from confirmed examples and unlabelled text.

Only toxic documents are known for certain; the rest of the corpus is unlabelled and itself holds
some toxic text.  A linear model over word pieces is trained with the non-negative
positive-unlabelled risk: the loss of the unlabelled documents as clean ones, less what the toxic
share of them contributes, which is estimated from the confirmed examples and the class prior and
kept from falling below zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.folds import held_out, known_labels
from maskloop.llm.words import bound_batches, read_table
from maskloop.session import stage


@dataclass(frozen=True)
class Learning:
    """Documents to learn from (a random sample of at most ``confirmed`` toxic and ``unlabelled``
    ones), most word pieces kept, in all and for each confirmed example, and the training schedule."""

    confirmed: int = 8_000
    unlabelled: int = 16_000
    pieces: int = 4_096
    pieces_per_example: float = 2.0
    steps: int = 400
    rate: float = 0.1
    decay: float = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word piece (by its hash) and the score of a text with none of them."""

    weights: dict[int, float]
    bias: float


#: Word pieces are hashed to this many values.
PIECE_BITS = 20
_PIECES = (1 << PIECE_BITS) - 1
_EDGES = ".,;:!?()[]{}\"'`*_|"

#: A CRC is the exclusive or of what each byte adds to it, which depends only on how many bytes follow.  So the
#: hashes of all pieces of a text are looked up here byte by byte, by bytes that follow and value.
_ADDED = np.array([[crc32(bytes([value]) + bytes(behind)) ^ crc32(bytes(1 + behind)) for value in range(256)]
                   for behind in range(5)], np.int64) & _PIECES
#: Bytes that are cut into pieces at a time, since single texts can be very long.
_STEP = 16_384


def word_pieces(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the lower-case words of a text and of their runs of three to five bytes, with marks at
    the ends of words.  Each comes once, in order; ``wanted`` tells for each hash whether to look for it.
    """
    if wanted is None:
        wanted = np.ones(1 << PIECE_BITS, bool)
    words = set((text or "").lower().split())
    if not words:
        return np.zeros(0, np.int64)
    marked = f"^{'$ ^'.join([word.strip(_EDGES) for word in words])}$".encode()
    whole = np.fromiter(map(crc32, marked.split(b" ")), np.int64) & _PIECES
    found = whole[wanted[whole]]
    for start in range(0, len(marked), _STEP):
        part = np.frombuffer(marked, np.uint8)[start:start + _STEP + 4].astype(np.int64)
        in_word = part != ord(" ")
        hashes, inside, hits = _ADDED[0][part], in_word, [found]
        for size in range(2, 6):
            # One more byte on the left of every run.
            hashes = hashes[1:] ^ _ADDED[size - 1][part[:1 - size]]
            inside = inside[1:] & in_word[:1 - size]
            if size >= 3:
                pieces = hashes ^ (crc32(bytes(size)) & _PIECES)
                hits.append(pieces[wanted[pieces] & inside])
        found = np.unique(np.concatenate(hits))
    return found


def _marked(pieces) -> np.ndarray:
    """For each possible hash, whether it is among ``pieces``."""
    wanted = np.zeros(1 << PIECE_BITS, bool)
    wanted[list(pieces)] = True
    return wanted


def _count_pieces(batches):
    """Per task: in how many confirmed and unlabelled documents each piece stands."""
    counts = np.zeros((2, 1 << PIECE_BITS), np.int32)
    every = np.ones(1 << PIECE_BITS, bool)
    for batch in batches:
        for text, confirmed in zip(batch["text"], batch["confirmed"]):
            counts[int(confirmed), word_pieces(text, every)] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"piece": used, "unlabelled": counts[0, used], "confirmed": counts[1, used]})


def learn_from_unlabelled(rows: list[np.ndarray], confirmed: np.ndarray, size: int, prior: float,
                          how: Learning) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled logistic risk.

    ``rows`` holds the features (0 ... size-1) present in each document.
    """
    lengths = np.array([len(r) for r in rows])
    columns = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), lengths)
    n_confirmed, n_unlabelled = max(1, confirmed.sum()), max(1, (~confirmed).sum())
    values = np.zeros(size + 1)
    values[-1] = np.log(prior / (1 - prior))
    momentum, scale = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, how.steps + 1):
        margin = np.bincount(owner, values[columns], len(rows)) + values[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss_if_clean = np.logaddexp(0, margin)
        clean_risk = loss_if_clean[~confirmed].sum() / n_unlabelled - prior * loss_if_clean[confirmed].sum() / n_confirmed
        as_clean = np.where(confirmed, -prior / n_confirmed, 1 / n_unlabelled) * toxic
        as_toxic = np.where(confirmed, prior / n_confirmed, 0) * (toxic - 1)
        # Below zero the estimated risk of clean text is overfitted: step back from it.
        slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        gradient = np.append(np.bincount(columns, slope[owner], size), slope.sum()) + how.decay * np.append(values[:-1], 0)
        momentum += 0.1 * (gradient - momentum)
        scale += 0.01 * (gradient**2 - scale)
        values -= how.rate * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return values[:-1], float(values[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, how: Learning = Learning()) -> ToxicityModel:
    """Train on documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic``).

    The class prior is the toxic share of the labelled documents, or less if toxic word pieces are
    rarer in the unlabelled ones; clean labels serve for nothing else.  Held-out documents are not used.  Without a confirmed example every text
    scores 0.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    known = stage(spark, known_labels(labels, "toxic"), "toxicity_labels")
    prior = known.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < prior:
        return ToxicityModel({}, -30.0)
    prior = min(prior, 0.9)
    drawn = F.xxhash64("doc_id")
    confirmed = known.where("label = 1").orderBy(drawn).limit(how.confirmed).select("doc_id", F.lit(True).alias("confirmed"))
    unlabelled = (docs.where(~held_out()).select("doc_id").distinct().orderBy(drawn).limit(how.unlabelled)
                  .select("doc_id", F.lit(False).alias("confirmed")))
    # At most confirmed + unlabelled ids, so they fit on every worker.
    sample = (docs.select("doc_id", "text").join(F.broadcast(confirmed.union(unlabelled)), "doc_id")
              .dropDuplicates(["doc_id", "confirmed"]).select("text", "confirmed"))
    sample = stage(spark, sample, "toxicity_sample")
    totals = {r.confirmed: r["count"] for r in sample.groupBy("confirmed").count().collect()}
    n, m = totals.get(True, 0), totals.get(False, 0)
    if not n or not m:
        return ToxicityModel({}, -30.0)
    counted = (sample.mapInPandas(_count_pieces, "piece long, unlabelled long, confirmed long").groupBy("piece")
               .agg((F.sum("confirmed") / n).alias("p"), (F.sum("unlabelled") / m).alias("u")))
    # How many standard errors more frequent a piece is in confirmed examples.
    excess = (F.col("p") - F.col("u")) / F.sqrt((F.col("p") * (1 - F.col("p")) + 1 / n) / n
                                                + (F.col("u") * (1 - F.col("u")) + 1 / m) / m)
    # A piece tells something if at least half of the texts that have it would be toxic.
    telling = prior * F.col("p") >= 0.5 * (F.col("u") + 0.5 / m)
    most = min(how.pieces, max(16, int(how.pieces_per_example * n)))
    chosen = (counted.where(telling).withColumn("z", excess).where("z > 2").orderBy(F.desc("z"), "piece").limit(most)
              .orderBy("piece").toPandas())
    if chosen.empty:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    pieces = chosen["piece"].to_numpy()
    # Pieces of toxic text only are as frequent among all texts as the toxic share lets them be.
    prior = min(prior, max(1 / m, float((chosen["u"] / chosen["p"]).median())))

    def present(texts: pd.Series) -> pd.Series:
        wanted = _marked(pieces)
        return pd.Series([word_pieces(text, wanted) for text in texts], dtype=object)

    rows = sample.select("confirmed", F.pandas_udf(present, "array<bigint>")("text").alias("pieces")).toPandas()
    weights, bias = learn_from_unlabelled([np.searchsorted(pieces, r) for r in rows["pieces"]],
                                          rows["confirmed"].to_numpy(bool), len(pieces), prior, how)
    return ToxicityModel(dict(zip(pieces.tolist(), weights.tolist())), bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the estimated probability ``name`` that the text is toxic.  Null and empty
    texts score like any text without a known piece."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        wanted = _marked(model.weights)
        margins = np.array([sum(map(model.weights.__getitem__, word_pieces(text, wanted).tolist())) for text in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(margins + model.bias, -30, 30))))

    return docs.withColumn(name, F.pandas_udf(score, "double")(F.col(text)))


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``most``."""
    rows = with_toxicity(docs.select(F.struct("*").alias("doc")), model, f"doc.{text}")
    return rows.where(F.col("score") < most).select("doc.*")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    docs = read_table(spark, tables, "documents")
    scored = with_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, read_table(spark, tables, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
