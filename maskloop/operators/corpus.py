"""Image/annotation corpus work: listing, pairing, annotation parsing, image profiles,
duplicate detection, sample classification, routing and the run summary.

Files are rows of an object table ``(path, stem, ext, length, content)``.  Content is read only
where a step needs bytes (hashes and image profiles); everything else works on paths, and the
bytes are attached last so they never travel through a shuffle they do not need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskloop.config import IngestRules
from maskloop.functions.jsonfields import element_double, parse_json_text
from maskloop.functions.paths import ext_of, file_name, parent_of, stem_of
from maskloop.functions.pictures import decode_picture
from maskloop.functions.png import grey
from maskloop.session import spread_for_cpu
from maskloop.sources.pictures import with_readable_pictures


def scan_objects(objects: DataFrame, prefix: str = "") -> DataFrame:
    """Objects under ``prefix`` with name, stem, extension and size; content is never read."""
    rows = objects.select("path", "length")
    if prefix:
        rows = rows.where(F.col("path").startswith(F.lit(prefix)))
    p = F.col("path")
    return rows.select("path", file_name(p).alias("name"), stem_of(p).alias("stem"),
                       ext_of(p).alias("ext"), "length")


def _first_per_stem(files: DataFrame, alias: str) -> DataFrame:
    """The first path (binary order) of each stem, as ``(sample_id, <alias>)``."""
    return (files.select(stem_of(F.col("path")).alias("sample_id"), "path")
            .groupBy("sample_id").agg(F.min("path").alias(alias)))


def image_files(objects: DataFrame) -> DataFrame:
    return objects.where(F.lower(F.col("path")).endswith(".jpg"))


def annotation_files(objects: DataFrame) -> DataFrame:
    return objects.where(F.lower(ext_of(F.col("path"))) == ".json")


def pair_by_stem(objects: DataFrame) -> DataFrame:
    """Full outer match of the winning image and annotation file of every stem."""
    images = _first_per_stem(image_files(objects).select("path"), "image_path")
    annotations = _first_per_stem(annotation_files(objects).select("path"), "annotation_path")
    return (images.join(annotations, "sample_id", "full")
            .withColumn("orphan_reason",
                        F.when(F.col("annotation_path").isNull(), F.lit("missing_annotation_for_image"))
                        .when(F.col("image_path").isNull(), F.lit("missing_image_for_annotation"))))


def complete_pairs(objects: DataFrame) -> DataFrame:
    """Stems with both a '.jpg' and a '.json' file, extensions matched exactly."""
    images = objects.where(F.col("ext") == ".jpg").select("stem")
    annotations = objects.where(F.col("ext") == ".json").select("stem")
    return images.intersect(annotations)


def with_content(paths: DataFrame, objects: DataFrame, path_col: str) -> DataFrame:
    """Attach the bytes of ``path_col`` (a join on path; bytes come last)."""
    files = objects.select(F.col("path").alias("_path"), F.col("content"))
    return paths.join(files, F.col(path_col) == F.col("_path"), "left").drop("_path")


def annotation_docs(objects: DataFrame) -> DataFrame:
    """Every annotation file parsed where it is read: ``(stem, path, doc)`` (doc null when the
    file is empty or not one JSON document).  No shuffle touches the file bytes."""
    return annotation_files(objects).select(
        stem_of(F.col("path")).alias("stem"), "path",
        parse_json_text(F.col("content").cast("string")).alias("doc"))


def winning_annotations(objects: DataFrame) -> DataFrame:
    """The first annotation path (binary order) of each stem: ``(stem, path)``."""
    return _first_per_stem(annotation_files(objects).select("path"), "path").withColumnRenamed(
        "sample_id", "stem")


def parsed_annotation_files(objects: DataFrame) -> DataFrame:
    """Winning annotation file per stem with its parsed document: ``(stem, path, doc)``."""
    return annotation_docs(objects).join(winning_annotations(objects).select("path"), "path",
                                         "left_semi")


def _annotation_list(doc: Column) -> Column:
    """The annotations of a document: its 'annotations' list, or the document itself when it
    is an object with a 'bbox' or 'segmentation' key; null otherwise."""
    listed = F.try_variant_get(doc, "$.annotations", "array<variant>")
    single = (F.schema_of_variant(doc).startswith("OBJECT")
              & (F.try_variant_get(doc, "$.bbox", "variant").isNotNull()
                 | F.try_variant_get(doc, "$.segmentation", "variant").isNotNull()))
    return F.when(listed.isNotNull(), listed).when(single, F.array(doc))


def _numbers(items: Column, allow_text: bool) -> Column:
    """Doubles of a variant list, or null when any element is not a number."""
    if allow_text:
        nums = F.transform(items, lambda e: element_double(e))
    else:
        nums = F.transform(items, lambda e: F.when(
            F.schema_of_variant(e).isin("BIGINT", "DOUBLE", "FLOAT")
            | F.schema_of_variant(e).startswith("DECIMAL"), F.try_variant_get(e, "$", "double")))
    return F.when(~F.exists(nums, lambda v: v.isNull()), nums)


def scan_annotations(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per annotation object: ``(stem, ann_idx, bbox, has_segmentation, annotation)``.  The
    columns ``keep`` of its document take the place of ``stem``."""
    keep = keep or ("stem",)
    objs = F.filter(_annotation_list(F.col("doc")),
                    lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    rows = parsed.select(*keep, F.posexplode(objs).alias("ann_idx", "annotation"))
    ann = F.col("annotation")
    return rows.select(
        *keep, F.col("ann_idx").cast("int").alias("ann_idx"),
        _numbers(F.try_variant_get(ann, "$.bbox", "array<variant>"), False).alias("bbox"),
        F.coalesce(~F.is_variant_null(F.try_variant_get(ann, "$.segmentation", "variant")),
                   F.lit(False)).alias("has_segmentation"),
        "annotation")


def annotation_profile(docs: DataFrame) -> DataFrame:
    """Per annotation file: whether it parses, its annotation count and box statistics.

    Valid boxes are lists of four numbers with w, h > 0; ratios are box area over image area
    (image.width × image.height); ``outside`` flags a valid box beyond the image.  Counts and
    ratios are null when the document has no 'annotations' list.  All per-file work is array
    functions over the file's own list, so no shuffle is needed.
    """
    doc = F.col("doc")
    anns = F.try_variant_get(doc, "$.annotations", "array<variant>")
    width = F.try_variant_get(doc, "$.image.width", "double")
    height = F.try_variant_get(doc, "$.image.height", "double")
    rows = docs.select("stem", "path", doc.isNotNull().alias("json_ok"), anns.alias("_anns"),
                       width.alias("_W"), height.alias("_H"))
    boxes = F.transform(F.col("_anns"), lambda a: _numbers(
        F.try_variant_get(a, "$.bbox", "array<variant>"), True))
    rows = rows.withColumn("_boxes", F.filter(boxes, lambda b: (F.size(b) == 4)
                                              & (F.get(b, 2) > 0) & (F.get(b, 3) > 0)
                                              & ~F.isnan(F.get(b, 2)) & ~F.isnan(F.get(b, 3))))
    ratios = F.transform(F.col("_boxes"), lambda b: F.try_divide(F.get(b, 2) * F.get(b, 3),
                                                                 F.col("_W") * F.col("_H")))
    rows = rows.withColumn("_ratios", ratios)
    n = F.size("_boxes")
    total = F.aggregate(F.col("_ratios"), F.lit(0.0), lambda acc, r: acc + r)
    outside = F.exists(F.col("_boxes"), lambda b: (F.get(b, 0) + F.get(b, 2) < 0) | (F.get(b, 1) + F.get(b, 3) < 0)
                       | (F.get(b, 0) > F.col("_W")) | (F.get(b, 1) > F.col("_H")))
    listed = F.col("_anns").isNotNull()
    return rows.select(
        "stem", "path", "json_ok", listed.alias("has_list"),
        F.when(listed, F.size("_anns")).alias("annotation_count"),
        F.when(listed, n).alias("valid_bbox_count"),
        F.when(listed & (n > 0), F.array_min("_ratios")).alias("ratio_min"),
        F.when(listed & (n > 0), F.array_max("_ratios")).alias("ratio_max"),
        F.when(listed & (n > 0), total / n).alias("ratio_mean"),
        F.when(listed, F.coalesce(outside, F.lit(False))).alias("outside"),
        F.when(listed, F.col("_boxes")).alias("valid_boxes"))


BBOX_COLUMNS = ["annotation_count", "valid_bbox_count", "ratio_min", "ratio_max", "ratio_mean", "outside"]


def bbox_stats(objects: DataFrame) -> DataFrame:
    """Box statistics of the winning annotation file of each stem that has an 'annotations'
    list.  Files are profiled where they are read; only the small profiles are joined."""
    profiles = annotation_profile(annotation_docs(objects)).where(F.col("has_list"))
    return (profiles.join(winning_annotations(objects).select("path"), "path", "left_semi")
            .select("stem", *BBOX_COLUMNS))


def exact_duplicates(images: DataFrame) -> DataFrame:
    """``images`` has sample_id and content.  Adds sha256 and duplicate_of (first stem with the
    same bytes, when it is another stem).  The first stem per digest is a partial aggregate,
    so a digest shared by a third of all images never lands in one task."""
    hashed = images.where(F.length("content") > 0).select("sample_id", F.sha2("content", 256).alias("sha256"))
    firsts = hashed.groupBy("sha256").agg(F.min("sample_id").alias("_first"))
    return (hashed.join(firsts, "sha256")
            .select("sample_id", "sha256",
                    F.when(F.col("_first") != F.col("sample_id"), F.col("_first")).alias("duplicate_of")))


def sign_hash(values: Column) -> Column:
    """64-bit hash of the first 64 values: bit i (0 = most significant) set when value i > 0."""
    bits = F.transform(F.slice(values, 1, 64),
                       lambda v: F.when(v > 0, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"),
                       lambda acc, b: F.shiftleft(acc, 1).bitwiseOR(b))


def _block_keys(hash_col: Column, max_bits: int, blocks: int) -> Column:
    """Array of (combination, key) for every choice of ``blocks − max_bits`` of the hash's
    ``blocks`` bit blocks; two hashes within ``max_bits`` bits agree on at least one key."""
    sizes = [64 // blocks + (1 if i < 64 % blocks else 0) for i in range(blocks)]
    starts = [sum(sizes[:i]) for i in range(blocks)]
    parts = [F.shiftrightunsigned(hash_col, 64 - starts[i] - sizes[i]).bitwiseAND((1 << sizes[i]) - 1)
             for i in range(blocks)]
    keys = []
    for combo_id, combo in enumerate(combinations(range(blocks), blocks - max_bits)):
        key = F.lit(0).cast("long")
        for i in combo:
            key = F.shiftleft(key, sizes[i]).bitwiseOR(parts[i])
        keys.append(F.struct(F.lit(combo_id).alias("_combo"), key.alias("_key")))
    return F.array(*keys)


def near_duplicates(hashes: DataFrame, max_bits: int = 3, blocks: int | None = None) -> DataFrame:
    """``hashes`` has sample_id and hash (bigint).  Adds ``nearest_earlier`` (smallest sample_id
    among samples with a hash within ``max_bits`` bits and a smaller id) and ``flagged``.

    Hashes are first collapsed to distinct values with their smallest sample, so a hash shared
    by many samples (every flat image hashes alike) is one row.  The 64 bits are cut into
    ``blocks`` blocks; two hashes within d bits agree on at least blocks − d of them, so an
    equi-join on every combination of blocks − d blocks finds every pair, and ``bit_count``
    of the XOR checks it exactly.  2d blocks give keys of half the hash and few chance collisions
    per key (Manku, Jain and Das Sarma, 2007).
    """
    distinct = hashes.groupBy("hash").agg(F.min("sample_id").alias("_min_id"))
    blocks = blocks or 2 * max_bits
    banded = distinct.select("hash", "_min_id",
                             F.explode(_block_keys(F.col("hash"), max_bits, blocks)).alias("_k"))
    banded = banded.select("hash", "_min_id", "_k._combo", "_k._key")
    other = banded.select(F.col("hash").alias("_h2"), F.col("_min_id").alias("_m2"), "_combo", "_key")
    pairs = (banded.join(other, ["_combo", "_key"])
             .where(F.bit_count(F.col("hash").bitwiseXOR(F.col("_h2"))) <= max_bits))
    nearest = pairs.groupBy("hash").agg(F.min("_m2").alias("_near"))
    out = hashes.join(nearest, "hash", "left")
    earlier = F.when(F.col("_near") < F.col("sample_id"), F.col("_near"))
    return (out.withColumn("nearest_earlier", earlier)
            .withColumn("flagged", F.col("nearest_earlier").isNotNull())
            .drop("_near"))


def attach_sidecars(objects: DataFrame, encoder_maps: DataFrame) -> DataFrame:
    """Winning image per stem ⋈ teacher embedding, with the annotation file found next to the
    image, else one folder up."""
    images = _first_per_stem(image_files(objects).select("path"), "image_path")
    teacher = (encoder_maps.where(F.col("producer") == "teacher")
               .select("sample_id", "shape").dropDuplicates(["sample_id"]))
    paired = images.join(teacher, "sample_id")
    name = F.concat(F.col("sample_id"), F.lit(".json"))
    folder = parent_of(F.col("image_path"))
    inside = lambda f: F.when(f == "", name).otherwise(F.concat(f, F.lit("/"), name))
    near = inside(folder)
    # An image at the top level has no folder above its own.
    up = F.when(folder != "", inside(parent_of(folder)))
    paired = paired.withColumn("_near", near).withColumn("_up", up)
    anns = objects.where(F.col("ext") == ".json").select("path")
    a1 = anns.select(F.col("path").alias("_a1"))
    a2 = anns.select(F.col("path").alias("_a2"))
    return (paired.join(a1, F.col("_near") == F.col("_a1"), "left")
            .join(a2, F.col("_up") == F.col("_a2"), "left")
            .select("sample_id", "image_path", "shape",
                    F.coalesce("_a1", "_a2").alias("annotation_path")))


IMAGE_STATS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()), T.StructField("aspect", T.DoubleType()),
    T.StructField("brightness", T.DoubleType()), T.StructField("blur", T.DoubleType()),
    T.StructField("ahash", T.LongType()), T.StructField("decode_error", T.StringType()),
    T.StructField("sha256", T.StringType()),
])


def _shrink(g: np.ndarray, size: int = 8) -> np.ndarray:
    """Area-average a grey image to ``size`` × ``size`` (box filter over a fractional grid)."""
    h, w = g.shape
    ys = np.linspace(0, h, size + 1)
    xs = np.linspace(0, w, size + 1)
    out = np.empty((size, size))
    for i in range(size):
        for j in range(size):
            y0, y1 = int(ys[i]), max(int(np.ceil(ys[i + 1])), int(ys[i]) + 1)
            x0, x1 = int(xs[j]), max(int(np.ceil(xs[j + 1])), int(xs[j]) + 1)
            out[i, j] = g[y0:y1, x0:x1].mean()
    return out


def profile_image(data: bytes | None) -> tuple:
    """(width, height, aspect, brightness, blur, ahash, decode_error) of one encoded image."""
    try:
        px = decode_picture(data)
    except ValueError as exc:  # any unreadable file is a decode failure, reported as data
        return None, None, None, None, None, None, str(exc)
    h, w = px.shape[:2]
    g = grey(px)
    lap = (-4.0 * g + np.roll(g, 1, 0) + np.roll(g, -1, 0) + np.roll(g, 1, 1) + np.roll(g, -1, 1))
    small = _shrink(g)
    bits = (small > small.mean()).flatten()
    value = 0
    for b in bits:
        value = (value << 1) | int(b)
    if value >= 1 << 63:
        value -= 1 << 64
    return (int(w), int(h), float(max(w, h) / max(min(w, h), 1)), float(g.mean() / 255.0),
            float(lap.var()), value, None)


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        cols = list(zip(*[profile_image(c) for c in contents])) or [[]] * 7
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(cols[0], pa.int32()), pa.array(cols[1], pa.int32()),
             pa.array(cols[2], pa.float64()), pa.array(cols[3], pa.float64()),
             pa.array(cols[4], pa.float64()), pa.array(cols[5], pa.int64()),
             pa.array(cols[6], pa.string()), batch.column("sha256")], schema=pa.schema([
                 ("path", pa.string()), ("width", pa.int32()), ("height", pa.int32()),
                 ("aspect", pa.float64()), ("brightness", pa.float64()), ("blur", pa.float64()),
                 ("ahash", pa.int64()), ("decode_error", pa.string()), ("sha256", pa.string())]))


def image_stats(images: DataFrame) -> DataFrame:
    """Profile ``(path, content)`` rows in Arrow batches: size, aspect, brightness, blur,
    64-bit average hash, SHA-256 of the bytes and the decode error of unreadable files.

    Grey is 8-bit luma; blur is the variance of the four-neighbour Laplacian with wrap-around
    edges; the hash shrinks grey to 8 × 8 by area averaging and sets a bit, row by row, where a
    cell is above the mean.
    """
    return spread_for_cpu(with_readable_pictures(images)).mapInArrow(_profile_batches, IMAGE_STATS)


def stop_reason(df: DataFrame) -> Column:
    """The rule that stops a sample before its annotations are checked, or null."""
    return (F.when(F.col("orphan_reason").isNotNull(), F.col("orphan_reason"))
            .when(F.coalesce(F.col("image_length"), F.lit(0)) == 0, F.lit("missing_or_empty_image"))
            .when(F.coalesce(F.col("annotation_length"), F.lit(0)) == 0,
                  F.lit("missing_or_empty_annotation"))
            .when(F.col("decode_error").isNotNull(), F.lit("image_decode_failed")))


def classify_samples(pairs: DataFrame, stats: DataFrame, profiles: DataFrame,
                     rules: IngestRules = IngestRules()) -> DataFrame:
    """Reasons and status per sample, rules in order; a stopping rule skips all later ones.

    ``pairs`` comes from :func:`pair_by_stem` with ``image_length``/``annotation_length``;
    ``stats`` from :func:`image_stats` (plus ``exact_dup``/``near_dup`` marks) and ``profiles``
    from :func:`annotation_profile`, all keyed by sample_id.
    """
    df = (pairs.join(stats, "sample_id", "left")
          .join(profiles.drop("ratio_min", "ratio_max", "ratio_mean", "outside"), "sample_id", "left"))
    r = rules
    W, H = F.col("width"), F.col("height")
    # Box checks measure boxes against the decoded image, whatever the file claims.
    ratios = F.transform("valid_boxes", lambda b: F.try_divide(F.get(b, 2) * F.get(b, 3), W * H))
    df = (df.withColumn("ratio_min", F.array_min(ratios)).withColumn("ratio_max", F.array_max(ratios))
          .withColumn("outside", F.exists("valid_boxes", lambda b: (F.get(b, 0) + F.get(b, 2) < 0)
                                          | (F.get(b, 1) + F.get(b, 3) < 0) | (F.get(b, 0) > W)
                                          | (F.get(b, 1) > H))))
    bad_json = ~F.coalesce(F.col("json_ok"), F.lit(False))
    stop = stop_reason(df)
    is_list = F.col("annotation_count").isNotNull()
    hard = F.array(
        F.when((W < r.min_side) | (H < r.min_side), F.lit("image_too_small")),
        F.when((W > r.max_side) | (H > r.max_side), F.lit("image_too_large")),
        F.when(~F.coalesce(is_list, F.lit(False)), F.lit("annotations_not_list")),
        F.when(F.coalesce(F.col("annotation_count"), F.lit(0)) < r.min_annotations,
               F.lit("too_few_annotations")),
        F.when(F.col("ratio_min") < r.hard_min_bbox_ratio, F.lit("bbox_area_too_small")),
        F.when(F.col("ratio_max") > r.hard_max_bbox_ratio, F.lit("bbox_area_too_large")),
        F.when(F.coalesce(F.col("valid_bbox_count"), F.lit(0)) == 0, F.lit("no_valid_bbox")),
        F.when(F.col("exact_dup"), F.lit("exact_duplicate_image")))
    soft = F.array(
        F.when(F.col("aspect") > r.max_aspect_ratio, F.lit("extreme_aspect_ratio")),
        F.when((F.col("brightness") < r.min_brightness) | (F.col("brightness") > r.max_brightness),
               F.lit("extreme_brightness")),
        F.when(F.col("blur") < r.min_blur_variance, F.lit("blurry_image")),
        F.when(F.col("ratio_min") < r.soft_min_bbox_ratio, F.lit("tiny_bbox")),
        F.when(F.col("ratio_max") > r.soft_max_bbox_ratio, F.lit("huge_bbox")),
        F.when(F.col("outside"), F.lit("bbox_outside_image")),
        F.when(F.col("near_dup"), F.lit("near_duplicate_image")))
    image_soft = F.array(soft[0], soft[1], soft[2])
    image_hard = F.array(hard[0], hard[1], F.lit("annotation_json_invalid"))
    df = df.withColumn("_stop", stop)
    hard_list = (F.when(F.col("_stop").isNotNull(), F.array(F.col("_stop")))
                 .when(bad_json, F.array_compact(image_hard))
                 .otherwise(F.array_sort(F.array_distinct(F.array_compact(hard)))))
    soft_list = (F.when(F.col("_stop").isNotNull(), F.array().cast("array<string>"))
                 .when(bad_json, F.array_sort(F.array_distinct(F.array_compact(image_soft))))
                 .otherwise(F.array_sort(F.array_distinct(F.array_compact(soft)))))
    df = df.withColumn("hard_reasons", hard_list).withColumn("soft_reasons", soft_list)
    status = (F.when(F.size("hard_reasons") > 0, F.lit("hard_fail"))
              .when(F.size("soft_reasons") > 0, F.lit("soft_warn")).otherwise(F.lit("pass")))
    return df.withColumn("status", status).withColumn("stopped", F.col("_stop").isNotNull()
                                                      | bad_json).drop("_stop")


def ingest_summary(report: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """One row: status counts, rates (0.0 when empty), and the run gate (fail on hard rate,
    warn on soft rate)."""
    s = report.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.col("status") == "pass").alias("pass_count"),
                   F.count_if(F.col("status") == "soft_warn").alias("soft_warn_count"),
                   F.count_if(F.col("status") == "hard_fail").alias("hard_fail_count"))
    rate = lambda c: F.when(F.col("total") > 0, F.col(c) / F.col("total")).otherwise(F.lit(0.0))
    s = (s.withColumn("hard_fail_rate", rate("hard_fail_count"))
         .withColumn("soft_warn_rate", rate("soft_warn_count")))
    return (s.withColumn("run_failed", F.col("hard_fail_rate") > rules.max_hard_fail_rate)
            .withColumn("soft_warning", F.col("soft_warn_rate") > rules.max_soft_warn_rate))


def route_samples(report: DataFrame) -> DataFrame:
    """Target of every file of every sample: accepted files to ``images/`` and
    ``annotations/``; failures to ``quarantine/<first reason>/images|annotations/``; orphans
    straight to ``quarantine/<reason>/``.  One row per (sample, file)."""
    first = F.get(F.col("hard_reasons"), 0)
    accepted = F.col("status") != "hard_fail"
    orphan = F.col("orphan_reason").isNotNull()
    files = report.select(
        "sample_id", "status", "orphan_reason", first.alias("_first"),
        F.explode(F.array(
            F.struct(F.lit("image").alias("kind"), F.col("image_path").alias("source_path")),
            F.struct(F.lit("annotation").alias("kind"), F.col("annotation_path").alias("source_path"))
        )).alias("_f")).where(F.col("_f.source_path").isNotNull())
    name = file_name(F.col("_f.source_path"))
    folder = F.when(F.col("_f.kind") == "image", F.lit("images")).otherwise(F.lit("annotations"))
    zone = F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantine"))
    reason = F.when(accepted, F.lit(None).cast("string")).otherwise(F.col("_first"))
    target = (F.when(accepted, F.concat_ws("/", folder, name))
              .when(orphan, F.concat_ws("/", F.lit("quarantine"), F.col("orphan_reason"), name))
              .otherwise(F.concat_ws("/", F.lit("quarantine"), F.col("_first"), folder, name)))
    return files.select("sample_id", F.col("_f.kind").alias("kind"),
                        F.col("_f.source_path").alias("source_path"), zone.alias("zone"),
                        reason.alias("reason"), target.alias("target_path"))
