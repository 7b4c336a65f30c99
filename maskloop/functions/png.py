"""A PNG reader and writer (zlib + NumPy) for masks and pictures inside Arrow batch functions.

All colour types, bit depths and interlaced files are read.  ``decode_png`` returns an
``(H, W, C)`` uint8 array or raises ``ValueError``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Channels by colour type.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: First column, first row and steps of the seven passes of an interlaced file.
_PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    rows = raw.reshape(height, stride + 1)
    for r in range(height):
        kind = int(rows[r, 0])
        line = rows[r, 1:].astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 1:  # Sub: running sum per channel, modulo 256
            cur = line.copy()
            for c in range(bpp):
                cur[c::bpp] = np.cumsum(line[c::bpp]) & 0xFF
        elif kind == 2:  # Up
            cur = (line + prev) & 0xFF
        elif kind in (3, 4):  # Average and Paeth depend on the left neighbour: walk the row
            cur = np.zeros(stride, dtype=np.int32)
            for i in range(stride):
                left = cur[i - bpp] if i >= bpp else 0
                up = prev[i]
                if kind == 3:
                    pred = (left + up) >> 1
                else:
                    ul = prev[i - bpp] if i >= bpp else 0
                    p = left + up - ul
                    pa, pb, pc = abs(p - left), abs(p - up), abs(p - ul)
                    pred = left if pa <= pb and pa <= pc else (up if pb <= pc else ul)
                cur[i] = (line[i] + pred) & 0xFF
        else:
            raise ValueError(f"bad filter type {kind}")
        out[r] = cur
        prev = cur
    return out


def decode_png(data: bytes) -> np.ndarray:
    """Pixels of a PNG as an ``(H, W, C)`` uint8 array (palette images are expanded to RGB)."""
    if not data or not data.startswith(SIGNATURE):
        raise ValueError("not a PNG")
    pos, idat, palette, header = 8, [], None, None
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) < length:
            raise ValueError("truncated PNG")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            break
        pos += 12 + length
    if header is None:
        raise ValueError("PNG without header")
    width, height, depth, color, _, _, interlace = header
    if color not in CHANNELS or depth not in (1, 2, 4, 8, 16) or width == 0 or height == 0:
        raise ValueError("unsupported PNG layout")
    channels = CHANNELS[color]
    raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    pixels = np.zeros((height, width, channels), np.uint8)
    at = 0
    for x, y, step_x, step_y in _PASSES if interlace else [(0, 0, 1, 1)]:
        rows, columns = len(range(y, height, step_y)), len(range(x, width, step_x))
        if not rows or not columns:
            continue
        stride = (columns * channels * depth + 7) // 8
        part = raw[at:at + rows * (stride + 1)]
        if part.size != rows * (stride + 1):
            raise ValueError("PNG data size mismatch")
        at += part.size
        data = _unfilter(part, rows, stride, max(1, channels * depth // 8))
        pixels[y::step_y, x::step_x] = _samples(data, depth, columns * channels, color == 3).reshape(rows, columns, channels)
    if at != raw.size:
        raise ValueError("PNG data size mismatch")
    if color == 3:
        if palette is None or pixels.max() >= len(palette):
            raise ValueError("palette PNG without its colours")
        pixels = palette[pixels[:, :, 0]]
    return pixels


def _samples(data: np.ndarray, depth: int, count: int, as_is: bool) -> np.ndarray:
    """Rows of ``count`` samples scaled to 8 bits; palette places (``as_is``) are not scaled."""
    if depth == 16:
        return data[:, ::2]
    if depth == 8:
        return data
    bits = np.unpackbits(data, axis=1).reshape(len(data), -1, depth)[:, :count]
    values = bits @ (1 << np.arange(depth)[::-1]).astype(np.uint8)
    return values if as_is else values * np.uint8(255 // ((1 << depth) - 1))


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode an ``(H, W)`` grey or ``(H, W, C)`` uint8 array (C in 1-4) without filtering."""
    if pixels.ndim == 2:
        pixels = pixels[:, :, None]
    height, width, channels = pixels.shape
    color = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    rows = np.concatenate([np.zeros((height, 1), np.uint8),
                           pixels.reshape(height, width * channels).astype(np.uint8)], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0)
    return (SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows.tobytes()))
            + chunk(b"IEND", b""))


def grey(pixels: np.ndarray) -> np.ndarray:
    """8-bit luma 0.299 R + 0.587 G + 0.114 B (rounded), or the grey channel itself."""
    if pixels.shape[2] in (1, 2):
        return pixels[:, :, 0].astype(np.float64)
    rgb = pixels[:, :, :3].astype(np.int64)
    return ((rgb[:, :, 0] * 19595 + rgb[:, :, 1] * 38470 + rgb[:, :, 2] * 7471 + 0x8000) >> 16
            ).astype(np.float64)
