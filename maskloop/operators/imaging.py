"""Pixel outputs: model inputs, training targets and transparent cut-outs.

Each image is decoded, resized and written inside one Arrow batch function; the tensors
themselves go to storage, and the query results carry their sizes and checksums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from maskloop.functions.maskops import decode_grid, encode_grid
from maskloop.functions.pictures import as_rgb, decode_picture
from maskloop.session import spread_for_cpu
from maskloop.sources.pictures import with_readable_pictures

SIDE = 1024
TARGET = 256
PIXEL_MEAN = np.array([123.675, 116.28, 103.53])  # per-channel RGB means of the model input
PIXEL_STD = np.array([58.395, 57.12, 57.375])  # per-channel RGB deviations of the model input


def resized_size(h: int, w: int, side: int = SIDE, half_even: bool = True) -> tuple[int, int]:
    """Size with the long side scaled to ``side``; halves to even (training) or up (serving)."""
    s = side / max(h, w)
    r = (lambda v: int(np.rint(v))) if half_even else (lambda v: int(np.floor(v + 0.5)))
    return r(h * s), r(w * s)


def bilinear(img: np.ndarray, nh: int, nw: int) -> np.ndarray:
    """Bilinear resize of an (H, W, C) array with pixel centres aligned."""
    out = np.empty((img.shape[2], nh, nw), np.float32)
    for rows, part in _bilinear_parts(img, nh, nw):
        out[:, rows] = part
    return out.transpose(1, 2, 0)


def _bilinear_parts(img: np.ndarray, nh: int, nw: int, step: int = 32) -> Iterator[tuple[slice, np.ndarray]]:
    """The resized picture, channels first, in strips of rows that are small enough for the processor's cache.  A strip
    is valid until the next one."""
    h, w = img.shape[:2]
    ys = np.clip((np.arange(nh) + 0.5) * h / nh - 0.5, 0, h - 1)
    xs = np.clip((np.arange(nw) + 0.5) * w / nw - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    fy, fx = (ys - y0).astype(np.float32)[:, None], (xs - x0).astype(np.float32)
    a = np.ascontiguousarray(img.transpose(2, 0, 1), np.float32)
    near, far = (np.empty((len(a), step, nw), np.float32) for _ in range(2))
    for top in range(0, nh, step):
        strip = slice(top, min(top + step, nh))
        rows = a[:, y0[strip]] * (1 - fy[strip]) + a[:, y1[strip]] * fy[strip]  # separable: rows first, then columns
        left, right = (buffer[:, :rows.shape[1]] for buffer in (near, far))
        for channel, l, r in zip(rows, left, right):
            np.take(channel, x0, axis=1, out=l, mode="clip")
            np.take(channel, x1, axis=1, out=r, mode="clip")
        left *= 1 - fx
        right *= fx
        left += right
        yield strip, left


def nearest(grid: np.ndarray, nh: int, nw: int) -> np.ndarray:
    h, w = grid.shape
    ys = np.minimum((np.arange(nh) * h / nh).astype(int), h - 1)
    xs = np.minimum((np.arange(nw) * w / nw).astype(int), w - 1)
    return grid[ys][:, xs]


def model_input(rgb: np.ndarray, training: bool = True, out: np.ndarray | None = None) -> tuple[np.ndarray, int, int]:
    """(3, 1024, 1024) float32 input: resize, normalise, pad bottom/right, channels first.

    Training pads after normalising (padding is 0 in normalised units); serving pads the raw
    pixels first, so its padding normalises to −mean/std.  ``out`` takes the input, if given.
    """
    h, w = rgb.shape[:2]
    nh, nw = resized_size(h, w, SIDE, half_even=training)
    mean, std = (v.astype(np.float32)[:, None, None] for v in (PIXEL_MEAN, PIXEL_STD))
    out = np.empty((3, SIDE, SIDE), dtype=np.float32) if out is None else out
    out[:, nh:] = out[:, :nh, nw:] = 0 if training else -mean / std  # raw zero padding is normalised afterwards
    for rows, part in _bilinear_parts(rgb[:, :, :3], nh, nw):
        part -= mean
        np.divide(part, std, out=out[:, rows, :nw])
    return out, nh, nw


INPUTS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("new_height", T.IntegerType()),
    T.StructField("new_width", T.IntegerType()), T.StructField("channel_means", T.ArrayType(T.DoubleType())),
    T.StructField("tensor_sha1", T.StringType()), T.StructField("tensor", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def preprocess_images(images: DataFrame, training: bool = True, keep_tensor: bool = False) -> DataFrame:
    """Model inputs of ``(path, content)`` images.  The float32 tensor bytes are kept only when
    asked (they are 12 MB per image); the result always has sizes, channel means and SHA-1."""
    def describe(path: str, data: bytes | None, tensor: np.ndarray) -> tuple:
        try:
            rgb = as_rgb(decode_picture(data))
        except ValueError as exc:  # unreadable images are reported as data
            return path, None, None, None, None, None, None, None, str(exc)
        x, nh, nw = model_input(rgb, training, tensor)
        return (path, *rgb.shape[:2], nh, nw, [float(c) for c in x.reshape(3, -1).mean(axis=1)],
                hashlib.sha1(x).hexdigest(), x.tobytes() if keep_tensor else None, None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tensor = np.empty((3, SIDE, SIDE), np.float32)  # used again for every image, since new memory costs time
        for pdf in batches:
            # One image at a time where tensors are kept: one takes 12 MB.
            step = 1 if keep_tensor else len(pdf)
            for at in range(0, len(pdf), max(1, step)):
                rows = pdf.iloc[at:at + step]
                yield pd.DataFrame([describe(*row, tensor) for row in zip(rows["path"], rows["content"])], columns=[f.name for f in INPUTS.fields])

    return spread_for_cpu(with_readable_pictures(images).select("path", "content")).mapInPandas(run, INPUTS)


TARGETS = T.StructType([
    T.StructField("sample_id", T.StringType()), T.StructField("ann_idx", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("target", T.StructType([T.StructField("height", T.IntegerType()),
                                          T.StructField("width", T.IntegerType()),
                                          T.StructField("counts", T.ArrayType(T.LongType()))])),
    T.StructField("target_area", T.LongType()),
    T.StructField("box", T.ArrayType(T.DoubleType())),
])


def training_targets(instances: DataFrame) -> DataFrame:
    """A 256 × 256 target and a model-space box per instance ``(sample_id, ann_idx, split, mask,
    bbox)``.

    The mask is resized by nearest neighbour to the model size, padded to 1024², then reduced
    to 256² the same way; the box is the annotated one in model pixels, or where there is none the
    resized mask's tight box with inclusive maxima.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            targets, areas, boxes = [], [], []
            for m, bbox in zip(pdf["mask"], pdf["bbox"]):
                h, w = int(m["height"]), int(m["width"])
                grid = decode_grid(m["counts"], h, w)
                nh, nw = resized_size(h, w)
                # Source row/column of every model-space pixel (nearest neighbour).
                ys = np.minimum((np.arange(nh) * h / nh).astype(int), h - 1)
                xs = np.minimum((np.arange(nw) * w / nw).astype(int), w - 1)
                # The 256² target samples every fourth pixel of the padded 1024² canvas.
                ty = np.arange(TARGET) * (SIDE // TARGET)
                tx = np.arange(TARGET) * (SIDE // TARGET)
                small = np.zeros((TARGET, TARGET), dtype=bool)
                iy, ix = ty[ty < nh], tx[tx < nw]
                small[: iy.size, : ix.size] = grid[ys[iy]][:, xs[ix]]
                targets.append({"height": TARGET, "width": TARGET, "counts": encode_grid(small)})
                areas.append(int(small.sum()))
                if bbox is not None and len(bbox) == 4:
                    x, y, bw, bh = bbox
                    boxes.append([x * nw / w, y * nh / h, (x + bw) * nw / w, (y + bh) * nh / h])
                    continue
                rows_on = np.flatnonzero(grid.any(axis=1)[ys])
                cols_on = np.flatnonzero(grid.any(axis=0)[xs])
                boxes.append(None if rows_on.size == 0 else
                             [float(cols_on.min()), float(rows_on.min()), float(cols_on.max()), float(rows_on.max())])
            yield pd.DataFrame({"sample_id": pdf["sample_id"], "ann_idx": pdf["ann_idx"], "split": pdf["split"],
                                "target": targets, "target_area": areas, "box": boxes})

    return spread_for_cpu(instances.select("sample_id", "ann_idx", "split", "mask", "bbox")).mapInPandas(run, TARGETS)
