"""Which tokens of one tokenizer correspond to which of another, over a whole corpus.

The tokens of a text are rows of a sparse matrix whose columns are the text's bytes.  With the
tokens of both tokenizers as matrices A and B, the product A·Bᵀ holds every pair of tokens that share
bytes; with only the last byte of each token in the matrices it holds the pairs that end together.
These common ends cut the tokens into groups, and the product of the matrices of tokens and groups holds
the pairs inside a group.

Words repeat, so texts are cut at spaces that no token crosses, and each different piece of a block of
documents is tokenized and aligned once.  Pair counts over the corpus come back to a block
for the pairs that it holds, so a block needs memory for its own pairs only.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskloop.llm.words import bound_batches, read_table
from maskloop.session import LARGE_ROWS, stage

#: Characters of text after which a block of documents is closed.
BLOCK_CHARS = 4_000_000

#: Different pieces that are tokenized and aligned at once.  Token lists take far more memory than what is kept of them.
PIECES = 8192


@dataclass(frozen=True)
class Csr:
    """A sparse matrix in compressed rows: row i has the columns ``columns[starts[i]:starts[i+1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @staticmethod
    def of_ranges(first: np.ndarray, last: np.ndarray, width: int) -> Csr:
        """Row i holds the columns from ``first[i]`` up to, not including, ``last[i]``."""
        starts = np.concatenate([[0], np.cumsum(last - first)])
        return Csr(starts, np.arange(starts[-1]) + np.repeat(first - starts[:-1], last - first), width)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Csr(starts, self.rows()[order], len(self.starts) - 1)

    def times(self, other: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product, row by row as Gustavson does: each entry of a
        row adds the row of ``other`` that its column names."""
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.starts[self.columns] - ends + sizes, sizes)
        places = np.repeat(self.rows(), sizes) * other.width + other.columns[taken]
        if len(places) and (np.diff(places) <= 0).any():
            places, values = np.unique(places, return_counts=True)
        else:
            values = np.ones(len(places), np.int64)
        return places // max(1, other.width), places % max(1, other.width), values


def token_links(ends_a: np.ndarray, ends_b: np.ndarray, kind: str = "overlap") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens (places in a, places in b, weight) of two tokenizations of the same bytes.

    ``ends_*`` are the byte positions behind each token; both end at the same one.  ``overlap``
    links tokens that share bytes (the weight counts them), ``end`` those that end together,
    ``group`` all tokens between two common ends.
    """
    size = int(ends_a[-1]) if len(ends_a) else 0
    if kind == "end":
        a, b = (Csr.of_ranges(ends - 1, ends, size) for ends in (ends_a, ends_b))
    elif kind == "group":
        common = ends_a[token_links(ends_a, ends_b, "end")[0]]
        groups = [np.searchsorted(common, ends) for ends in (ends_a, ends_b)]
        a, b = (Csr.of_ranges(group, group + 1, len(common)) for group in groups)
    else:
        a, b = (Csr.of_ranges(np.concatenate([[0], ends[:-1]]).astype(np.int64), ends, size) for ends in (ends_a, ends_b))
    return a.times(b.transposed())


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1 characters
    for themselves, the others in order from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level tokenizer (a ``tokenizers`` JSON file).  Texts get a space before them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        with open(path, encoding="utf-8") as file:
            special = {token["content"] for token in json.load(file).get("added_tokens", [])}
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, at in self.tokenizer.get_vocab().items():
            self.bytes[at] = token.encode() if token in special else bytes(letters[c] for c in token)

    def encode(self, texts: list[str]) -> list[list[int]]:
        # The library keeps much more than the ids of a batch, so batches are small.
        return [found.ids for start in range(0, len(texts), 4096) for found in self.tokenizer.encode_batch_fast(
            [" " + text for text in texts[start:start + 4096]], add_special_tokens=False)]


class PieceTokens:
    """A ``sentencepiece`` model, which puts a space before texts itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        piece = self.model.id_to_piece
        self.bytes = [bytes([int(piece(i)[3:5], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode()
                      for i in range(self.model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Vocabulary:
    """Both tokenizers, with the byte length of every token and its id as text."""

    def __init__(self, path_a: str, path_b: str):
        self.sides = ByteTokens(path_a), PieceTokens(path_b)
        self.lengths = [np.array([len(b) for b in side.bytes]) for side in self.sides]
        # Ids as text, with the mark that follows: inside a group, or at the end of its A or B tokens.
        self.shown = [b"%d%s" % (i, mark) for side, last in zip(self.sides, (b"|", b";"))
                      for mark in (b",", last) for i in range(len(side.bytes))]
        self.shown_length = np.array([len(s) for s in self.shown])


@lru_cache(maxsize=1)
def vocabulary(path_a: str, path_b: str) -> Vocabulary:
    return Vocabulary(path_a, path_b)


# White space that is not a single space between two words; there, tokens may cross the border.
_LOOSE = re.compile(r"\s | \s|^ | $")
_BORDER = re.compile(r"(?<=\S)(?= \S)")


def pieces(text: str) -> list[str]:
    """``text`` cut at single spaces, which belong to the piece behind them and are left out."""
    return [piece[1:] for piece in _BORDER.split(" " + text)] if _LOOSE.search(text) else text.split(" ")


@dataclass
class AlignedPieces:
    """Different pieces of text with their tokens aligned; a piece whose tokens do not give back its
    bytes is not ``valid`` and has none."""

    valid: np.ndarray
    tokens: tuple[np.ndarray, np.ndarray]  # tokens per piece
    links: np.ndarray                      # links before each piece, and all of them at the end
    pairs: np.ndarray                      # id pair of each link, as one number
    groups: list[bytes]                    # groups of each piece as text


def align_pieces(texts: list[str], both: Vocabulary) -> AlignedPieces:
    """Tokenize and align each text of ``texts`` (without the space that goes before it), ``PIECES`` at a time."""
    parts = [_align_pieces(texts[at:at + PIECES], both) for at in range(0, max(1, len(texts)), PIECES)]
    before = np.cumsum([0, *(len(part.pairs) for part in parts)])
    return AlignedPieces(
        np.concatenate([part.valid for part in parts]), tuple(map(np.concatenate, zip(*(part.tokens for part in parts)))),
        np.concatenate([[0], *(part.links[1:] + start for part, start in zip(parts, before))]),
        np.concatenate([part.pairs for part in parts]), [group for part in parts for group in part.groups])


def _align_pieces(texts: list[str], both: Vocabulary) -> AlignedPieces:
    raw = [b" " + text.encode("utf-8") for text in texts]
    encoded = [side.encode(texts) for side in both.sides]
    valid = np.ones(len(texts), bool)
    for side, found in zip(both.sides, encoded):
        known = side.bytes.__getitem__
        if b"".join(known(i) for ids in found for i in ids) != b"".join(raw):
            valid &= [b"".join(map(known, ids)) == piece for ids, piece in zip(found, raw)]
    counts = [np.array([len(ids) for ids in found], np.int64) * valid for found in encoded]
    flat = [np.fromiter((i for ids, ok in zip(found, valid) if ok for i in ids), np.int64, int(n.sum()))
            for found, n in zip(encoded, counts)]
    ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(both.lengths, flat)]
    at_a, at_b, _ = token_links(*ends, "end")
    size_a, size_b = (len(side.bytes) for side in both.sides)
    # Group k ends at link k.  Its A tokens come first, then its B tokens; the last of either has a mark of its own.
    before_a, before_b = (np.concatenate([[0], at + 1]) for at in (at_a, at_b))
    order = np.zeros(len(flat[0]) + len(flat[1]), np.int64)
    shown_a, shown_b = flat[0].copy(), flat[1] + 2 * size_a
    shown_a[at_a] += size_a
    shown_b[at_b] += size_b
    order[np.arange(len(shown_a)) + np.repeat(before_b[:-1], np.diff(before_a))] = shown_a
    order[np.arange(len(shown_b)) + np.repeat(before_a[1:], np.diff(before_b))] = shown_b
    text = b"".join(map(both.shown.__getitem__, order.tolist()))
    behind = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
    cuts = np.concatenate([[0], np.cumsum(both.shown_length[order])])[behind].tolist()
    links = np.searchsorted(at_a, np.concatenate([[0], np.cumsum(counts[0])]))
    return AlignedPieces(valid, tuple(counts), links, flat[0][at_a] * size_b + flat[1][at_b],
                         [text[a:b] for a, b in zip(cuts, cuts[1:])])


_BLOCK = ("block long, id array<{id}>, n_a array<long>, n_b array<long>, n_links array<long>, groups_sha256 array<string>, "
          "doc_ends array<int>, pieces array<int>, link_ends array<int>, links array<int>, pairs array<long>, pair_counts array<long>")


def _align_block(ids: list, texts: list, both: Vocabulary, number: int) -> pd.DataFrame:
    places: dict[str, int] = {}
    used = [[places.setdefault(piece, len(places)) for piece in pieces(text)] if text else [] for text in texts]
    found = align_pieces(list(places), both)
    if not found.valid.all():
        used = [places if found.valid[places].all() else [] for places in used]
    doc_ends = np.cumsum([len(places) for places in used])
    flat = np.fromiter((place for places in used for place in places), np.int64, doc_ends[-1])
    per_doc = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[flat])])[np.concatenate([[0], doc_ends])])
    digests = [sha256(b"".join(map(found.groups.__getitem__, places))[:-1]).hexdigest() if places else "" for places in used]
    pairs, links = np.unique(found.pairs, return_inverse=True)
    piece_links = np.diff(found.links)
    occurrences = np.repeat(np.bincount(flat, minlength=len(places)), piece_links)
    row = [number, ids, *map(per_doc, found.tokens), per_doc(piece_links), digests, doc_ends, flat, found.links[1:], links,
           pairs, np.bincount(links, occurrences, len(pairs)).astype(np.int64)]
    return pd.DataFrame({name.split()[0]: [value] for name, value in zip(_BLOCK.split(", "), row)})


def aligned_blocks(docs: DataFrame, path_a: str, path_b: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of documents with their token counts, groups, and the links of each different piece."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, ids, texts, chars = vocabulary(path_a, path_b), [], [], 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc, content in zip(batch["id"], batch["text"]):
                ids.append(None if pd.isna(doc) else doc)
                texts.append(content)
                chars += len(content or "")
                if chars >= BLOCK_CHARS:
                    yield _align_block(ids, texts, both, number)
                    ids, texts, chars, number = [], [], 0, number + 1
        if ids:
            yield _align_block(ids, texts, both, number)

    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(align, _BLOCK.format(id=rows.schema["id"].dataType.simpleString()))


def pair_totals(blocks: DataFrame, size_b: int) -> DataFrame:
    """``pair`` (an id pair as one number), ``total`` (its links in the corpus) and ``best``: whether no other pair with
    the same B id has more."""
    counted = (blocks.select(F.inline(F.arrays_zip("pairs", "pair_counts"))).groupBy(F.col("pairs").alias("pair"))
               .agg(F.sum("pair_counts").alias("total")))
    highest = F.max("total").over(Window.partitionBy(F.col("pair") % size_b))
    return counted.withColumn("best", F.col("total") == highest)


def _score_block(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    row = block.iloc[0]
    totals, best = (np.zeros(len(known), np.int64) for _ in range(2))
    totals[known["place"]], best[known["place"]] = known["total"], known["best"]
    ends = lambda name: np.concatenate([[0], row[name]]).astype(np.int64)
    summed = lambda values, name: np.diff(np.concatenate([[0], np.cumsum(values)])[ends(name)])
    per_doc = lambda values: summed(summed(values[row["links"]], "link_ends")[row["pieces"]], "doc_ends")
    kept = ["id", "n_a", "n_b", "n_links", "groups_sha256"]
    return pd.DataFrame({name: row[name] for name in kept} | {"n_best": per_doc(best), "count_sum": per_doc(totals)})


def aligned_documents(docs: DataFrame, path_a: str, path_b: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment of every document's tokens: ``id``, numbers of tokens and links, ``groups_sha256``, ``n_best``
    (links whose pair is the commonest of its B id in the corpus) and ``count_sum`` (corpus counts of the
    pairs, summed over the links).

    Null and empty texts, and texts that the tokens of either side do not give back, have no tokens.
    Repeated rows count as often as they stand.
    """
    spark = docs.sparkSession
    blocks = stage(spark, aligned_blocks(docs, path_a, path_b, id, text), "token_blocks", LARGE_ROWS)
    totals = pair_totals(blocks, len(PieceTokens(path_b).bytes))
    known = blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair")).join(totals, "pair").drop("pair")
    schema = (f"id {blocks.schema['id'].dataType.elementType.simpleString()}, n_a long, n_b long, n_links long, "
              "groups_sha256 string, n_best long, count_sum long")
    return (blocks.drop("pairs", "pair_counts").groupBy("block").cogroup(known.groupBy("of"))
            .applyInPandas(_score_block, schema))


def token_alignment(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over every document.  ``tokenizers`` is the
    folder of both, by default the one that the environment variable TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = aligned_documents(read_table(spark, tables, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best",
                        "count_sum", "groups_sha256")
