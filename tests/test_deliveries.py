"""Delivered archives, labels and redrawn masks against plain Python over the same files."""

import io
import json
import posixpath
import tarfile
from datetime import datetime, timezone

import numpy as np
import pytest
from maskloop.functions.segmentation import segmentation_profile, unpack_counts
from maskloop.operators import feedback as fb
from maskloop.sources import archives
from maskloop.sources.tables import Tables

NOW = datetime(2024, 4, 2, tzinfo=timezone.utc)


def _packed(counts):
    """Run lengths as COCO's packed text, one number after the other."""
    text = ""
    for i, value in enumerate(counts):
        value -= counts[i - 2] if i > 2 else 0
        while True:
            bits, value = value & 31, value >> 5
            more = value != (-1 if bits & 16 else 0)
            text += chr(48 + bits + 32 * more)
            if not more:
                break
    return text


def _members(content):
    """Files of a tar by path, or None if it can't be read or is unsafe."""
    try:
        with tarfile.open(fileobj=io.BytesIO(content)) as tar:
            found = tar.getmembers()
            if any(m.name.startswith("/") or posixpath.normpath(m.name).startswith("..") for m in found):
                return None
            return {posixpath.normpath(m.name): tar.extractfile(m).read() for m in found if m.isfile()}
    except (tarfile.TarError, EOFError):
        return None


@pytest.fixture(scope="module")
def unpacked(spark, sf001):
    rows = Tables(spark, sf001).deliveries.where("generationId is null").collect()
    return {r.path: _members(bytes(r.content)) for r in rows}


def test_packed_counts_round_trip():
    rng = np.random.default_rng(4)
    for _ in range(50):
        counts = rng.integers(0, rng.choice([3, 40, 5000, 10**7]), rng.integers(0, 30)).tolist()
        assert unpack_counts(_packed(counts)).tolist() == counts


@pytest.mark.parametrize("shape", [[[1, 1, 9, 2, 5, 8]], [[0, 0, 6, 0, 6, 6, 0, 6], [4, 4, 12, 4, 12, 9, 4, 9]], [[-3, -2, 20, 4, 3, 30]]])
def test_polygon_masks_hold_the_pixels_with_their_centre_inside(shape):
    def inside(x, y, corners):
        odd = False
        for (x0, y0), (x1, y1) in zip(corners, corners[1:] + corners[:1]):
            odd ^= (y0 <= y) != (y1 <= y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
        return odd

    polygons = [list(zip(flat[::2], flat[1::2])) for flat in shape]
    grid = np.array([[any(inside(x + 0.5, y + 0.5, p) for p in polygons) for x in range(14)] for y in range(11)])
    height, width, area, box = segmentation_profile(json.dumps(shape), 11, 14)
    ys, xs = np.nonzero(grid)
    assert (height, width, area) == (11, 14, grid.sum()) and box == (xs.min(), ys.min(), xs.max(), ys.max())


@pytest.mark.parametrize("broken", ["null", "[]", "7", "[[1, 2, 3, 4]]", '{"size": [2, 2]}', '{"size": [2, 2], "counts": [1, 2]}',
                                    '{"size": [2, 2], "counts": [6, -2]}', '{"size": [2, 2], "counts": "~"}', "[[1, 2, 3, 4, 5]]"])
def test_what_is_no_mask_has_no_profile(broken):
    assert segmentation_profile(broken, 5, 5) is None


def test_archives_are_read_in_small_batches(spark, sf001, unpacked, monkeypatch):
    monkeypatch.setattr(archives, "BATCH_BYTES", 2000)
    for r in Tables(spark, sf001).deliveries.where("generationId is null").collect():
        got = {m[1]: m[3] for m in archives.read_members(r.path, bytes(r.content)) if m[4] is None}
        assert got == (unpacked[r.path] or {})
