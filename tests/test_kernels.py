"""Mask, hash, rank and statistic kernels against brute force on small inputs built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from maskloop.functions.cvm import Reference, cvm_z, cvm_z_brute
from maskloop.functions.maskops import decode_grid, edges, encode_grid, tight_box
from maskloop.operators import corpus as co
from maskloop.operators import evaluation as ev
from maskloop.operators.ordering import exact_percentiles, with_global_rank, with_group_rank

MASK_DDL = "struct<height:int,width:int,counts:array<bigint>>"


def random_grid(rng, h, w, p):
    return rng.random((h, w)) < p


def test_rle_round_trip_and_box():
    rng = np.random.default_rng(0)
    for _ in range(50):
        h, w = rng.integers(1, 9, size=2)
        g = random_grid(rng, h, w, rng.random())
        runs = encode_grid(g)
        assert sum(runs) == h * w
        assert (decode_grid(runs, h, w) == g).all()
        ys, xs = np.nonzero(g)
        expected = None if ys.size == 0 else (xs.min(), ys.min(), xs.max(), ys.max())
        assert tight_box(runs, h) == expected


def test_overlap_and_edges_match_dense_masks(spark):
    rng = np.random.default_rng(1)
    rows, expected = [], {}
    for i in range(40):
        h, w = int(rng.integers(1, 12)), int(rng.integers(1, 12))
        t = random_grid(rng, h, w, rng.random())
        p = random_grid(rng, h, w, rng.random())
        if i % 7 == 0:
            p_mask = None  # a missing prediction counts as empty
            p = np.zeros_like(t)
        elif i % 11 == 0:
            p_mask = (h + 1, w, encode_grid(np.zeros((h + 1, w), bool)))  # another size: empty
            p = np.zeros_like(t)
        else:
            p_mask = (h, w, encode_grid(p))
        rows.append(("r", f"s{i}", 0, 0, p_mask, (h, w, encode_grid(t))))
        inter = int((p & t).sum())
        P, T = int(p.sum()), int(t.sum())
        ep, et = edges(p), edges(t)
        tp, fp, fn = int((ep & et).sum()), int((ep & ~et).sum()), int((~ep & et).sum())
        expected[f"s{i}"] = (inter, inter / (P + T - inter + 1e-6), 2 * inter / (P + T + 1e-6),
                             (2 * tp + 1e-6) / (2 * tp + fp + fn + 1e-6))
    df = spark.createDataFrame(rows, f"run_id string, sample_id string, ann_idx int, jitter_idx int, "
                                     f"pmask {MASK_DDL}, tmask {MASK_DDL}")
    preds = df.select("run_id", "sample_id", "ann_idx", "jitter_idx", F.col("pmask").alias("mask"))
    truth = df.select("sample_id", "ann_idx", F.lit("test").alias("split"), F.col("tmask").alias("mask"))
    for r in ev.mask_overlap(preds, truth).collect():
        e = expected[r.sample_id]
        assert r.intersection == e[0]
        assert r.iou == pytest.approx(e[1]) and r.dice == pytest.approx(e[2])
    for r in ev.boundary_f1(preds, truth).collect():
        assert r.f1 == pytest.approx(expected[r.sample_id][3])


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(-2**63, 2**63 - 1, size=20, dtype=np.int64)]
    hashes = []
    for i in range(300):
        h = base[i % 20] & (2**64 - 1)
        for bit in rng.choice(64, size=int(rng.integers(0, 6)), replace=False):
            h ^= 1 << int(bit)
        if h >= 2**63:
            h -= 2**64
        hashes.append((f"s{i:03d}", h))
    hashes.append(("s999", 0))
    hashes.append(("s998", 0))  # made-up flat images share hash 0
    df = spark.createDataFrame(hashes, "sample_id string, hash bigint")
    for blocks in (4, 6):
        got = {r.sample_id: r.nearest_earlier for r in co.near_duplicates(df, 3, blocks).collect()}
        for sid, h in hashes:
            near = [t for t, g in hashes if t < sid and bin((h ^ g) & (2**64 - 1)).count("1") <= 3]
            assert got[sid] == (min(near) if near else None)


def test_global_and_group_rank_are_exact_under_skew(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int")
    ranked = with_global_rank(df, ["k", "v"], "r", slices=5).collect()
    order = sorted(rows)
    assert sorted((r.r, r.k, r.v) for r in ranked) == [(i + 1, k, v) for i, (k, v) in enumerate(order)]
    grouped = with_group_rank(df, ["k"], ["v"], "pos").collect()
    for r in grouped:
        assert r.pos == sorted(v for k, v in rows if k == r.k).index(r.v) + 1


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    rows = [("a" if i % 4 else "b", float(rng.normal())) for i in range(999)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in "ab":
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].p50 == pytest.approx(np.percentile(vals, 50))
        assert got[g].p99 == pytest.approx(np.percentile(vals, 99))


def test_cvm_matches_pooled_definition():
    rng = np.random.default_rng(5)
    ref = np.round(rng.normal(size=400), 1)
    wins = np.round(rng.normal(0.2, 1.1, size=(30, 25)), 1)
    values, counts = np.unique(ref, return_counts=True)
    z = cvm_z(Reference(values, counts), wins)
    assert np.allclose(z, [cvm_z_brute(ref, w) for w in wins])


def test_model_input_and_targets_follow_the_canvas(spark):
    from maskloop.operators import imaging as im
    rng = np.random.default_rng(6)
    img = rng.integers(0, 256, size=(30, 50, 3), dtype=np.uint8)
    x, nh, nw = im.model_input(img, training=True)
    assert (nh, nw) == (614, 1024) and x.shape == (3, 1024, 1024)
    assert np.all(x[:, nh:, :] == 0)
    served, _, _ = im.model_input(img, training=False)
    assert np.allclose(served[:, nh:, :], (-im.PIXEL_MEAN / im.PIXEL_STD)[:, None, None])
    flat = np.full((4, 4, 3), 100, np.uint8)
    assert np.allclose(im.bilinear(flat, 9, 7), 100)
    grid = random_grid(rng, 30, 50, 0.3)
    rows = [("s", i, "train", (30, 50, encode_grid(grid)), box) for i, box in enumerate([None, [5.0, 3.0, 10.0, 15.0]])]
    df = spark.createDataFrame(rows, f"sample_id string, ann_idx int, split string, mask {MASK_DDL}, bbox array<double>")
    got, boxed = im.training_targets(df).orderBy("ann_idx").collect()
    assert np.allclose(boxed.box, [5 * 1024 / 50, 3 * 614 / 30, 15 * 1024 / 50, 18 * 614 / 30])
    ys = np.minimum((np.arange(614) * 30 / 614).astype(int), 29)
    xs = np.minimum((np.arange(1024) * 50 / 1024).astype(int), 49)
    big = np.zeros((1024, 1024), bool)
    big[:614, :] = grid[ys][:, xs]
    small = big[::4, ::4]
    assert (decode_grid(got.target.counts, 256, 256) == small).all()
    yy, xx = np.nonzero(big)
    assert got.box == [xx.min(), yy.min(), xx.max(), yy.max()]


def test_sidecar_lookup_next_to_and_above_the_image(spark):
    paths = ["a.jpg", "a.json", "d1/b.jpg", "b.json", "d1/d2/c.jpg", "d1/c.json", "d1/d2/c.json",
             "d3/e.jpg", "x/e.json"]
    rows = [(p, p.rsplit("/", 1)[-1].rsplit(".", 1)[0], "." + p.rsplit(".", 1)[1], 1, b"x") for p in paths]
    objects = spark.createDataFrame(rows, "path string, stem string, ext string, length bigint, content binary")
    maps = spark.createDataFrame([(s, "teacher", [4, 4, 4], [0.0] * 64) for s in "abce"],
                                 "sample_id string, producer string, shape array<int>, values array<float>")
    got = {r.sample_id: r.annotation_path for r in co.attach_sidecars(objects, maps).collect()}
    assert got == {"a": "a.json", "b": "b.json", "c": "d1/d2/c.json", "e": None}


def test_rows_of_one_row_group_reach_several_tasks(spark, out_dir):
    from maskloop.session import spread_for_cpu

    spark.range(0, 400, 1, 1).selectExpr("id", "repeat(uuid(), 3000) AS text").write.parquet(out_dir + "/rows")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        rows = spread_for_cpu(spark.read.parquet(out_dir + "/rows")).selectExpr("spark_partition_id() AS task").distinct()
        assert rows.count() >= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
