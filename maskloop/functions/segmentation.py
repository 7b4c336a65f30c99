"""Annotated segmentations as they are delivered: run lengths as numbers or as packed text, or polygons.

:func:`segmentation_profile` gives the size, area and tight box of one segmentation without
expanding run lengths to pixels; polygons are drawn in strips of rows.
"""

from __future__ import annotations

import json

import numpy as np

from maskloop.functions.maskops import area_of, tight_box, toggles

#: Pixels of a polygon mask that are drawn at once.
STRIP_PIXELS = 4_000_000


def unpack_counts(text: str) -> np.ndarray:
    """Run lengths of a mask in COCO's packed text.

    A character less 48 has five value bits, lowest first, and a sixth that tells that the number goes on;
    the highest value bit of the last one is the sign.  From the fourth run on, the difference to
    the run two places before is stored.
    """
    codes = np.frombuffer(text.encode("ascii"), np.uint8).astype(np.int64) - 48
    if len(codes) and (codes.min() < 0 or codes.max() > 63 or codes[-1] & 32):
        raise ValueError("not packed run lengths")
    ends = np.flatnonzero(codes & 32 == 0)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(int)[:len(ends)]
    if not len(ends):
        return np.zeros(0, np.int64)
    sizes = ends - starts + 1
    if sizes.max() > 12:
        raise ValueError("run length out of range")
    shifts = 5 * (np.arange(len(codes)) - np.repeat(starts, sizes))
    values = np.add.reduceat((codes & 31) << shifts, starts)
    values -= np.where(codes[ends] & 16, np.int64(1) << (5 * sizes), 0)
    values[1::2] = np.cumsum(values[1::2])
    values[2::2] = np.cumsum(values[2::2])
    return values


def polygon_rows(polygons: list[np.ndarray], width: int, first: int, last: int) -> np.ndarray:
    """Boolean rows ``first`` to ``last`` (exclusive) of the mask whose pixels have their centre inside any polygon."""
    mask = np.zeros((last - first, width), bool)
    for corners in polygons:
        # crossed[y, k]: edges that row y crosses to the right of exactly k pixel centres.
        crossed = np.zeros((last - first, width + 1), np.int64)
        for (x0, y0), (x1, y1) in zip(corners, np.roll(corners, -1, axis=0)):
            low, high = sorted((y0, y1))
            rows = np.arange(max(first, int(np.ceil(low - 0.5))), min(last, int(np.ceil(high - 0.5))))
            if len(rows):
                x = x0 + (rows + 0.5 - y0) * (x1 - x0) / (y1 - y0)
                np.add.at(crossed, (rows - first, np.clip(np.ceil(x - 0.5), 0, width).astype(int)), 1)
        mask |= crossed[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:] % 2 == 1
    return mask


def _whole(value: object, least: int = 0) -> bool:
    return isinstance(value, int) and not isinstance(value, bool) and value >= least


def _run_profile(size: object, counts: object) -> tuple:
    if not (isinstance(size, list) and len(size) == 2 and all(_whole(side, 1) for side in size)):
        raise ValueError("no size")
    if isinstance(counts, str):
        runs = unpack_counts(counts)
    elif isinstance(counts, list) and all(map(_whole, counts)):
        runs = np.array(counts, np.int64)
    else:
        raise ValueError("no run lengths")
    if (runs < 0).any() or runs.sum() != size[0] * size[1]:
        raise ValueError("run lengths don't fill the mask")
    return *size, area_of(toggles(runs)), tight_box(runs, size[0])


def _polygon_profile(listed: list, height: int | None, width: int | None) -> tuple:
    if not listed or not height or not width or height < 0 or width < 0:
        raise ValueError("no polygons, or no picture to draw them on")
    polygons = [np.array(corners, float).reshape(-1, 2) for corners in listed]
    if any(len(corners) < 3 or not np.isfinite(corners).all() for corners in polygons):
        raise ValueError("not a polygon")
    area, columns, rows = 0, np.zeros(width, bool), []
    step = max(1, STRIP_PIXELS // width)
    top = max(0, int(min(corners[:, 1].min() for corners in polygons)))
    bottom = min(height, int(np.ceil(max(corners[:, 1].max() for corners in polygons))))
    for first in range(top, bottom, step):
        strip = polygon_rows(polygons, width, first, min(bottom, first + step))
        area += int(strip.sum())
        columns |= strip.any(axis=0)
        rows += (first + np.flatnonzero(strip.any(axis=1))[[0, -1]]).tolist() if strip.any() else []
    if not area:
        return height, width, 0, None
    across = np.flatnonzero(columns)
    return height, width, area, (int(across[0]), rows[0], int(across[-1]), rows[-1])


def segmentation_profile(text: str | None, height: int | None, width: int | None) -> tuple | None:
    """(height, width, area, inclusive tight box or None) of a segmentation given as JSON text; polygons
    are drawn on a picture of ``height`` × ``width``.  None for anything that is no mask."""
    try:
        value = json.loads(text or "null")
        if isinstance(value, dict):
            return _run_profile(value.get("size"), value.get("counts"))
        if isinstance(value, list):
            return _polygon_profile(value, height, width)
    except (ValueError, TypeError, OverflowError):
        pass
    return None
