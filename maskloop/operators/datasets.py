"""Training-set work: manifests, splits, compiling feedback into annotations, lineage.

Manifests are read as tables (one row per line).  Splits are exact-count and repeatable: they
rank rows globally (see :mod:`maskloop.operators.ordering`) instead of sampling, so no split
depends on partitioning and no window runs in a single task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskloop.functions.jsonfields import (is_blank, parse_json_text, with_bbox_check,
                                           with_rle_mask_check)
from maskloop.functions.paths import ext_of, resolve_uri, stem_of
from maskloop.functions.rle import fg_area
from maskloop.operators.ordering import with_global_rank, with_group_rank

KEPT_IMAGE_EXTS = (".png", ".jpeg", ".jpg")


def scan_manifest(manifests: DataFrame, root: str) -> DataFrame:
    """Manifest lines with a non-blank image URI, URIs resolved against ``root``; ann_idx 0 when null."""
    return (manifests.where(F.col("image_uri").isNotNull() & ~is_blank(F.col("image_uri")))
            .select("manifest",
                    resolve_uri(F.col("image_uri"), root).alias("image_path"),
                    resolve_uri(F.col("annotation_uri"), root).alias("annotation_path"),
                    F.coalesce(F.col("ann_idx"), F.lit(0)).cast("int").alias("ann_idx")))


def audit_manifest(manifests: DataFrame, objects: DataFrame, encoder_maps: DataFrame) -> DataFrame:
    """Per manifest: lines, and lines whose image, annotation or teacher embedding is missing.

    Paths are compared as object keys (bucket dropped).  Each lookup is a left join against a
    table with one row per key, so lines are never multiplied.
    """
    lines = scan_manifest(manifests, "")
    paths = objects.select(F.col("path").alias("_p"))
    teacher = (encoder_maps.where(F.col("producer") == "teacher")
               .select(F.col("sample_id").alias("_sid")).distinct())
    joined = (lines.withColumn("_stem", stem_of(F.col("image_path")))
              .join(paths.withColumn("_img", F.lit(True)), F.col("image_path") == F.col("_p"), "left")
              .drop("_p")
              .join(paths.withColumn("_ann", F.lit(True)), F.col("annotation_path") == F.col("_p"), "left")
              .drop("_p")
              .join(teacher.withColumn("_emb", F.lit(True)), F.col("_stem") == F.col("_sid"), "left"))
    return (joined.groupBy("manifest")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("_img").isNull()).alias("missing_images"),
                 F.count_if(F.col("_ann").isNull()).alias("missing_annotations"),
                 F.count_if(F.col("_emb").isNull()).alias("missing_embeddings"))
            .withColumn("ok", (F.col("missing_images") == 0) & (F.col("missing_annotations") == 0)
                        & (F.col("missing_embeddings") == 0)))


def merge_manifests(manifests: DataFrame, root: str,
                    splits: tuple[str, ...] = ("train", "val", "test")) -> DataFrame:
    """Distinct (image, annotation) pairs of the split manifests with the splits listing them."""
    lines = scan_manifest(manifests.where(F.col("manifest").isin(*splits)), root)
    return (lines.groupBy("image_path", "annotation_path")
            .agg(F.array_sort(F.collect_set("manifest")).alias("splits")))


def take_fraction(lines: DataFrame, fraction: float) -> DataFrame:
    """The first ``max(1, floor(f n))`` lines of each manifest by (image, annotation, ann_idx)."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    exact = _exact(fraction)
    # Repeated lines are equal in every ordered column; the row id only makes the order total.
    keyed = lines.withColumn("_row", F.monotonically_increasing_id())
    ranked = with_group_rank(keyed, ["manifest"],
                             [F.col("image_path").asc_nulls_first(),
                              F.col("annotation_path").asc_nulls_first(), "ann_idx", "_row"])
    keep = F.greatest(F.lit(1), F.expr(f"_group_n * {exact.numerator}L div {exact.denominator}L"))
    return (ranked.where(F.col("position") <= keep)
            .select("manifest", "image_path", "annotation_path",
                    F.col("position").cast("int").alias("position")))


def _exact(fraction: float) -> Fraction:
    """The decimal fraction as written: 0.7 is seven tenths, so 90 items give 63, not 62."""
    return Fraction(str(fraction))


def split_counts(n: int, fractions: tuple[float, float, float]) -> tuple[int, int, int]:
    """Exact part sizes: floor the first two, the rest to the last; no empty part."""
    if abs(sum(fractions) - 1.0) > 1e-9:
        raise ValueError("split fractions must sum to 1")
    first = int(n * _exact(fractions[0]))
    second = int(n * _exact(fractions[1]))
    parts = (first, second, n - first - second)
    if min(parts) <= 0:
        raise ValueError(f"split of {n} items leaves an empty part: {parts}")
    return parts


def split_seeded(stems: DataFrame, n: int, seed: int = 42,
                 fractions: tuple[float, float, float] = (0.7, 0.1, 0.2),
                 names: tuple[str, str, str] = ("train", "val", "test")) -> DataFrame:
    """Exact-count three-way split of distinct ``stem`` rows in a seeded hash order.

    The order is ``md5(seed:stem)`` then the stem, so it repeats for the same seed and stems
    whatever the partitioning.
    """
    return split_by_counts(stems, split_counts(n, fractions), seed, names)


def two_stage_counts(n: int, fractions: tuple[float, float, float] = (0.7, 0.15, 0.15)) -> tuple[int, int, int]:
    """Part sizes of a split made in two stages: the first part takes floor(f1 n), then the
    second takes floor(f2 / (f2 + f3) × rest) of what is left, and the third the remainder."""
    if abs(sum(fractions) - 1.0) > 1e-9:
        raise ValueError("split fractions must sum to 1")
    first = int(n * _exact(fractions[0]))
    rest = n - first
    second = int(rest * _exact(fractions[1]) / (_exact(fractions[1]) + _exact(fractions[2])))
    return first, second, rest - second


def split_by_counts(stems: DataFrame, counts: tuple[int, int, int], seed: int,
                    names: tuple[str, str, str]) -> DataFrame:
    """Assign parts of the given sizes in the seeded hash order of the stems."""
    a, b, _ = counts
    ranked = with_global_rank(
        stems.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("stem")))), ["_h", "stem"])
    r = F.col("rank")
    return ranked.select("stem", F.when(r <= a, F.lit(names[0]))
                         .when(r <= a + b, F.lit(names[1])).otherwise(F.lit(names[2])).alias("split"))


def ordered_val_count(n: int, val_fraction: float = 0.1) -> int:
    """Validation size of the ordered split: min(n - 1, max(1, round-half-even(f n)))."""
    if n < 2:
        raise ValueError("an ordered split needs at least 2 rows")
    return min(n - 1, max(1, round(val_fraction * n)))


def split_ordered(rows: DataFrame, n: int, val_fraction: float = 0.1,
                  fixed_validation: bool = False) -> DataFrame:
    """'train'/'val' per ``generationId``: ids sorted as text, the last part is validation.

    With a fixed validation manifest every row trains.
    """
    if fixed_validation:
        return rows.select("generationId", F.lit("train").alias("split"))
    val = ordered_val_count(n, val_fraction)
    ranked = with_global_rank(rows.select("generationId"), ["generationId"])
    return ranked.select("generationId", F.when(F.col("rank") > n - val, F.lit("val"))
                         .otherwise(F.lit("train")).alias("split"))


def _point_pairs_ok(col: str) -> Column:
    """True for a null or JSON-null value, or a JSON list of two-number pairs."""
    parsed = parse_json_text(F.col(col))
    items = F.try_variant_get(parsed, "$", "array<variant>")
    pair_ok = lambda e: F.coalesce(
        (F.size(F.try_variant_get(e, "$", "array<variant>")) == 2)
        & F.forall(F.try_variant_get(e, "$", "array<variant>"),
                   lambda v: F.schema_of_variant(v).isin("BIGINT", "DOUBLE", "FLOAT")
                   | F.schema_of_variant(v).startswith("DECIMAL")), F.lit(False))
    return (F.col(col).isNull() | F.coalesce(F.is_variant_null(parsed), F.lit(False))
            | F.coalesce(F.forall(items, pair_ok), F.lit(False)))


def compile_annotations(batch: DataFrame, run_id: str) -> DataFrame:
    """Selected rows → annotation document and target paths, or the first skip reason.

    ``batch`` has generationId, bbox, pointCoords, userSavedMask and originalPath.  Adds
    skip_reason, ext, image_target, annotation_target, area, mask and annotation_json.
    """
    rows = with_bbox_check(batch, "bbox", "_box")
    rows = with_rle_mask_check(rows, "userSavedMask", "_mask")
    path = F.col("originalPath")
    mask_ok = F.col("_mask.err").isNull() & (F.col("_mask.kind") == "rle")
    skip = (F.when(path.isNull() | is_blank(path), F.lit("missing_original_image"))
            .when(F.col("_box.err").isNotNull(), F.lit("invalid_row:bbox"))
            .when(~mask_ok, F.lit("invalid_row:mask"))
            .when(~_point_pairs_ok("pointCoords"), F.lit("invalid_row:points")))
    ext = F.lower(ext_of(path))
    ext = F.when(ext.isin(*KEPT_IMAGE_EXTS), ext).otherwise(F.lit(".jpg"))
    rows = rows.withColumn("skip_reason", skip).withColumn("ext", ext)
    ok = F.col("skip_reason").isNull()
    mask = F.col("_mask.mask")
    points = F.try_variant_get(parse_json_text(F.col("pointCoords")), "$", "array<array<double>>")
    doc = F.to_json(F.struct(
        F.struct(F.col("generationId").alias("generation_id"),
                 F.concat(F.col("generationId"), F.col("ext")).alias("file_name"),
                 mask.getField("height").alias("height"), mask.getField("width").alias("width"))
        .alias("image"),
        F.array(F.struct(
            F.array(*[F.col(f"_box.{c}") for c in "xywh"]).alias("bbox"),
            F.struct(F.array(mask.getField("height"), mask.getField("width")).alias("size"),
                     mask.getField("counts").alias("counts")).alias("segmentation"),
            points.alias("point_coords"))).alias("annotations")))
    base = F.lit(f"retraining_runs/{run_id}/")
    return (rows
            .withColumn("image_target", F.when(ok, F.concat(base, F.lit("images/"),
                                                            F.col("generationId"), F.col("ext"))))
            .withColumn("annotation_target", F.when(ok, F.concat(base, F.lit("annotations/"),
                                                                 F.col("generationId"), F.lit(".json"))))
            .withColumn("area", F.when(ok, fg_area(mask)))
            .withColumn("annotation_json", F.when(ok, doc))
            .drop("_box", "_mask"))


def filter_existing_objects(batch: DataFrame, objects: DataFrame) -> DataFrame:
    """Adds ``exists``: some object path equals the row's originalPath exactly."""
    paths = objects.select(F.col("path").alias("_p"), F.lit(True).alias("_hit"))
    return (batch.join(paths, F.col("originalPath") == F.col("_p"), "left")
            .withColumn("exists", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_p", "_hit"))


def skip_missing_photos(compiled: DataFrame, photos: DataFrame) -> DataFrame:
    """``compiled`` rows whose photo is not stored get the skip reason ``photo_not_stored``, unless
    they have another one."""
    stored = filter_existing_objects(compiled, photos)
    missing = F.when(~F.col("exists"), F.lit("photo_not_stored"))
    return stored.withColumn("skip_reason", F.coalesce("skip_reason", missing)).drop("exists")


def mark_used(generations: DataFrame, ids: DataFrame, run_id: str,
              at: Column) -> tuple[DataFrame, DataFrame]:
    """Stamp ``ids`` (a generationId column) as used by ``run_id`` at ``at``.

    Returns (new snapshot, lineage rows).  Rows already stamped by the same run keep their
    first stamp, so a rerun with the same ids and run changes nothing further.
    """
    marks = ids.select(F.col("generationId").alias("_gid")).distinct().withColumn("_m", F.lit(True))
    joined = generations.join(marks, F.col("id") == F.col("_gid"), "left")
    again = (F.col("usedForTraining") == F.lit(True)) & (F.col("retrainRunId") == F.lit(run_id))
    hit = F.col("_m").isNotNull() & ~F.coalesce(again, F.lit(False))
    stamp = at.cast("timestamp")
    cols = []
    for name in generations.columns:
        c = F.col(name)
        if name == "usedForTraining":
            c = F.when(hit, F.lit(True)).otherwise(c)
        elif name in ("usedForTrainingAt", "updatedAt"):
            c = F.when(hit, stamp).otherwise(c)
        elif name == "retrainRunId":
            c = F.when(hit, F.lit(run_id)).otherwise(c)
        cols.append(c.alias(name))
    snapshot = joined.select(*cols)
    lineage = (joined.where(F.col("_m").isNotNull())
               .select(F.col("id").alias("generationId"), "userId", "assetId", "createdAt",
                       F.lit(run_id).alias("retrainRunId"),
                       F.coalesce(F.when(again, F.col("usedForTrainingAt")), stamp)
                       .alias("selectedForRetrainingAt")))
    return snapshot, lineage


def _json_string(col: Column) -> Column:
    """A string column as a JSON string literal (quotes and escapes included)."""
    return F.regexp_extract(F.to_json(F.array(col)), r"^\[(.*)\]$", 1)


def dataset_metadata(compiled: DataFrame, splits: DataFrame, run_id: str, uri_prefix: str = "",
                     order: tuple[str, ...] = ("createdAt", "generationId")) -> DataFrame:
    """One row: requested, accepted, skipped, train and val counts, and a content SHA-1.

    The hash is that of the JSON array of the accepted rows in selection order, each written as
    ``{"annotation_uri": …, "generationId": …, "image_uri": …}`` (keys sorted, ``", "`` and
    ``": "`` separators) with the targets under ``uri_prefix``.  A dataset is one training batch,
    whose size the selection limits, so one task can hold the list.
    """
    accepted = compiled.where(F.col("skip_reason").isNull())
    prefix = F.lit(uri_prefix)
    text = F.format_string('{"annotation_uri": %s, "generationId": %s, "image_uri": %s}',
                           _json_string(F.concat(prefix, F.col("annotation_target"))),
                           _json_string(F.col("generationId")),
                           _json_string(F.concat(prefix, F.col("image_target"))))
    items = F.transform(F.sort_array(F.collect_list(F.struct(*order, text.alias("_t")))), lambda row: row["_t"])
    digest = accepted.agg(F.sha1(F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))).alias("content_sha1"))
    counts = compiled.agg(F.count(F.lit(1)).alias("requested"),
                          F.count_if(F.col("skip_reason").isNull()).alias("accepted"),
                          F.count_if(F.col("skip_reason").isNotNull()).alias("skipped"))
    split_counts_df = splits.agg(F.count_if(F.col("split") == "train").alias("train_count"),
                                 F.count_if(F.col("split") == "val").alias("val_count"))
    return (counts.crossJoin(split_counts_df).crossJoin(digest)
            .select(F.lit(run_id).alias("run_id"), "requested", "accepted", "skipped",
                    "train_count", "val_count", "content_sha1"))
