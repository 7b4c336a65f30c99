"""Pictures of all kinds: PNG in every layout, and JPEGs through Spark's image source."""

from __future__ import annotations

import io
import os
import struct
import tarfile
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from maskloop.functions.png import SIGNATURE, decode_png, encode_png


def _png(samples: np.ndarray, depth: int, color: int, interlaced: bool = False, palette: bytes = b"") -> bytes:
    """A PNG of unfiltered (H, W, C) samples."""
    passes = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
    rows = b""
    for x, y, dx, dy in passes if interlaced else [(0, 0, 1, 1)]:
        for row in samples[y::dy, x::dx]:
            if row.size:
                bits = (row.reshape(-1, 1) >> np.arange(depth)[::-1] & 1).astype(np.uint8)
                rows += b"\0" + np.packbits(bits).tobytes()
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    header = struct.pack(">IIBBBBB", samples.shape[1], samples.shape[0], depth, color, 0, 0, interlaced)
    return SIGNATURE + chunk(b"IHDR", header) + (chunk(b"PLTE", palette) if palette else b"") + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("depth, color, channels", [(1, 0, 1), (2, 0, 1), (4, 0, 1), (8, 0, 1), (16, 0, 1), (8, 2, 3), (16, 2, 3), (8, 4, 2), (16, 6, 4)])
@pytest.mark.parametrize("shape", [(1, 1), (5, 3), (19, 22)])
def test_every_layout_is_read(shape, depth, color, channels, interlaced):
    samples = np.random.default_rng(depth).integers(0, 1 << depth, (*shape, channels))
    want = samples >> 8 if depth == 16 else samples * 255 // ((1 << depth) - 1)
    assert (decode_png(_png(samples, depth, color, interlaced)) == want).all()


def test_palette_of_two_colours():
    samples = np.array([[[0], [1], [1]], [[1], [0], [0]]])
    pixels = decode_png(_png(samples, 1, 3, palette=bytes([0, 0, 0, 255, 250, 245])))
    assert pixels[0, 1].tolist() == [255, 250, 245] and pixels[1, 1].tolist() == [0, 0, 0]


def _jpeg(spark, pixels: np.ndarray, progressive: bool) -> bytes:
    """The pixels as a JPEG, written by the Java runtime."""
    jvm = spark.sparkContext._jvm
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(encode_png(pixels)))
    out = jvm.java.io.ByteArrayOutputStream()
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("jpg").next()
    settings = writer.getDefaultWriteParam()
    if progressive:
        settings.setProgressiveMode(1)
    stream = jvm.javax.imageio.ImageIO.createImageOutputStream(out)
    writer.setOutput(stream)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), settings)
    stream.close()
    return bytes(out.toByteArray())
