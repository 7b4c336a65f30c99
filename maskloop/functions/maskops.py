"""Vectorised run-length mask kernels, run as Arrow-batched pandas UDFs.

Run lengths are column-major and start with background.  Overlap never expands a mask to
pixels: with ``S`` the running sums of the runs, the foreground is the union of
``[S1, S2), [S3, S4), …``, so the toggle points are ``S1 … Sm`` (m even).  Merging the toggles
of two masks and summing alternate gaps gives the pixels in exactly one of them (XOR), and
``I = (P + T − XOR) / 2``.  Edge pixels need neighbours, so boundary F1 decodes one mask at a
time to a boolean grid.
"""

from __future__ import annotations

import base64
import binascii

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from maskloop.functions.png import decode_png


def toggles(counts) -> np.ndarray:
    s = np.cumsum(np.asarray(counts, dtype=np.int64))
    return s[: len(s) - (len(s) % 2)]


def area_of(t: np.ndarray) -> int:
    return int((t[1::2] - t[0::2]).sum())


def xor_area(ta: np.ndarray, tb: np.ndarray) -> int:
    merged = np.sort(np.concatenate([ta, tb]))
    return int((merged[1::2] - merged[0::2]).sum())


def decode_grid(counts, height: int, width: int) -> np.ndarray:
    """Boolean ``(height, width)`` grid of a column-major run-length mask."""
    counts = np.asarray(counts, dtype=np.int64)
    flat = np.repeat((np.arange(len(counts)) % 2).astype(bool), counts)
    return flat[: height * width].reshape(width, height).T


def encode_grid(grid: np.ndarray) -> list[int]:
    """Column-major runs of a boolean grid, starting with background."""
    flat = grid.T.reshape(-1).astype(np.int8)
    change = np.flatnonzero(np.diff(flat)) + 1
    bounds = np.concatenate([[0], change, [flat.size]])
    runs = np.diff(bounds).tolist()
    return ([0] + runs) if flat.size and flat[0] == 1 else runs


def edges(grid: np.ndarray) -> np.ndarray:
    """Pixels that differ from the pixel above or to the left (outside counts as equal)."""
    e = np.zeros_like(grid, dtype=bool)
    e[1:, :] |= grid[1:, :] != grid[:-1, :]
    e[:, 1:] |= grid[:, 1:] != grid[:, :-1]
    return e


def tight_box(counts, height: int) -> tuple | None:
    """Inclusive ``(x0, y0, x1, y1)`` of the foreground, or None when empty."""
    t = toggles(counts)
    starts, ends = t[0::2], t[1::2] - 1
    keep = ends >= starts
    starts, ends = starts[keep], ends[keep]
    if starts.size == 0:
        return None
    c0, c1 = starts // height, ends // height
    r0 = np.where(c1 > c0, 0, starts % height)
    r1 = np.where(c1 > c0, height - 1, ends % height)
    return int(c0.min()), int(r0.min()), int(c1.max()), int(r1.max())


OVERLAP = T.StructType([T.StructField("intersection", T.LongType()),
                        T.StructField("pred_area", T.LongType()),
                        T.StructField("truth_area", T.LongType())])


@pandas_udf(OVERLAP)
def rle_overlap(pred: pd.Series, truth: pd.Series) -> pd.DataFrame:
    """(intersection, pred_area, truth_area) of two run lists; a null prediction is empty."""
    out = np.zeros((len(pred), 3), dtype=np.int64)
    for i, (p, t) in enumerate(zip(pred, truth)):
        tt = toggles(t) if t is not None else np.zeros(0, np.int64)
        ta = area_of(tt)
        if p is None:
            out[i] = (0, 0, ta)
            continue
        tp = toggles(p)
        pa = area_of(tp)
        out[i] = ((pa + ta - xor_area(tp, tt)) // 2, pa, ta)
    return pd.DataFrame(out, columns=["intersection", "pred_area", "truth_area"])


@pandas_udf(T.LongType())
def rle_xor(a: pd.Series, b: pd.Series) -> pd.Series:
    """Pixels foreground in exactly one of two masks of the same size."""
    return pd.Series([None if x is None or y is None else xor_area(toggles(x), toggles(y))
                      for x, y in zip(a, b)], dtype="Int64")


EDGE_COUNTS = T.StructType([T.StructField("tp", T.LongType()), T.StructField("fp", T.LongType()),
                            T.StructField("fn", T.LongType())])


@pandas_udf(EDGE_COUNTS)
def edge_match(pred: pd.Series, truth: pd.Series, height: pd.Series, width: pd.Series) -> pd.DataFrame:
    """Edge pixels in both, only in the prediction, only in the truth (prediction may be null)."""
    out = np.zeros((len(pred), 3), dtype=np.int64)
    for i, (p, t, h, w) in enumerate(zip(pred, truth, height, width)):
        et = edges(decode_grid(t, int(h), int(w)))
        ep = edges(decode_grid(p, int(h), int(w))) if p is not None else np.zeros_like(et)
        out[i] = (int((ep & et).sum()), int((ep & ~et).sum()), int((~ep & et).sum()))
    return pd.DataFrame(out, columns=["tp", "fp", "fn"])


PROFILE = T.StructType([T.StructField("area", T.LongType()),
                        T.StructField("box", T.ArrayType(T.IntegerType()))])


@pandas_udf(PROFILE)
def rle_profile(counts: pd.Series, height: pd.Series) -> pd.DataFrame:
    """Foreground area and inclusive tight box ``[x0, y0, x1, y1]`` (null when empty)."""
    areas, boxes = [], []
    for c, h in zip(counts, height):
        if c is None or h is None:
            areas.append(None)
            boxes.append(None)
            continue
        areas.append(area_of(toggles(c)))
        b = tight_box(c, int(h))
        boxes.append(list(b) if b else None)
    return pd.DataFrame({"area": pd.array(areas, dtype="Int64"), "box": boxes})


DECODED = T.StructType([T.StructField("height", T.IntegerType()),
                        T.StructField("width", T.IntegerType()),
                        T.StructField("counts", T.ArrayType(T.LongType())),
                        T.StructField("error", T.StringType())])


def png_mask(text: str) -> tuple:
    """(height, width, counts, error) of a base64 PNG mask; foreground is first channel > 127."""
    try:
        raw = base64.b64decode(text)
    except (binascii.Error, ValueError):
        return None, None, None, "invalid_base64"
    try:
        px = decode_png(raw)
    except Exception:  # not a readable PNG: reported as data
        return None, None, None, "invalid_png"
    grid = px[:, :, 0] > 127
    return int(grid.shape[0]), int(grid.shape[1]), encode_grid(grid), None


@pandas_udf(DECODED)
def decode_png_masks(text: pd.Series) -> pd.DataFrame:
    rows = [png_mask(t) if t is not None else (None, None, None, "missing") for t in text]
    return pd.DataFrame(rows, columns=["height", "width", "counts", "error"])


def canonical(height, width, counts):
    """A MASK struct column."""
    return F.struct(height.cast("int").alias("height"), width.cast("int").alias("width"),
                    counts.alias("counts"))
