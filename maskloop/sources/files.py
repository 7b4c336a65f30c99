"""Readers for data that lives as files or in the application database rather than in tables:
object folders, manifest files, annotation files and the feedback table over JDBC.

Each reader returns the same shape as the corresponding table, so every operator works on
either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.functions.jsonfields import parse_json_text
from maskloop.functions.paths import ext_of, stem_of
from maskloop.schemas import TABLES

IMAGE_COLUMNS = ("image_uri", "image_path", "jpg", "image")


def list_objects(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    """Files under ``root`` (recursively) as an object table ``(path, stem, ext, length,
    content)`` with paths relative to the root.  Without content the bytes are never read:
    the binary file source prunes the column.

    Zero-byte files produce no file splits, so the binary file source does not list them; an
    ingest over a folder therefore sees an empty file's partner as an orphan (both are hard,
    stopping failures).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + base.replace(".", r"\.").lstrip("/"), "")
    cols = [rel.alias("path"), stem_of(rel).alias("stem"), ext_of(rel).alias("ext"), F.col("length")]
    if with_content:
        cols.append(F.col("content"))
    return files.select(*cols)


def read_manifest_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """CSV manifests (header row) as the manifest table: ``{manifest name: path}``.

    The image column is the first of image_uri, image_path, jpg and image; ann_idx is kept
    when present.
    """
    frames = []
    for name, path in paths.items():
        df = spark.read.option("header", True).csv(path)
        image = next((c for c in IMAGE_COLUMNS if c in df.columns), None)
        if image is None:
            raise ValueError(f"manifest {path} has no image column ({', '.join(IMAGE_COLUMNS)})")
        ann = F.col("annotation_uri") if "annotation_uri" in df.columns else F.lit(None).cast("string")
        idx = F.col("ann_idx").cast("int") if "ann_idx" in df.columns else F.lit(None).cast("int")
        frames.append(df.select(F.lit(name).alias("manifest"), F.col(image).alias("image_uri"),
                                ann.alias("annotation_uri"), idx.alias("ann_idx")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_split_record(spark: SparkSession, path: str,
                      splits: tuple[str, ...] = ("train", "val", "test")) -> DataFrame:
    """A stored JSON split record as dataset lines: ``split``, ``position`` in its list,
    ``image_path`` and ``embedding_path``.

    An entry is an object with ``jpg`` and ``npy``, or just the image path; its embedding then has
    the same path with the extension ``.npy``.
    """
    doc = spark.read.text(path, wholetext=True).select(parse_json_text(F.col("value")).alias("doc"))
    lists = [F.struct(F.lit(split).alias("split"), F.try_variant_get("doc", f"$.{split}", "array<variant>").alias("lines"))
             for split in splits]
    lines = doc.select(F.inline(F.array(*lists))).select("split", F.posexplode("lines").alias("position", "entry"))
    plain = F.when(F.schema_of_variant("entry") == "STRING", F.try_variant_get("entry", "$", "string"))
    beside = F.concat(F.regexp_replace(plain, r"\.[^./]*$", ""), F.lit(".npy"))
    return lines.select("split", "position",
                        F.coalesce(plain, F.try_variant_get("entry", "$.jpg", "string")).alias("image_path"),
                        F.coalesce(beside, F.try_variant_get("entry", "$.npy", "string")).alias("embedding_path"))


def read_feedback_jdbc(spark: SparkSession, url: str, table: str, lower: str, upper: str,
                       partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """The feedback table from the application database, read in ``partitions`` parallel
    slices of ``createdAt`` between ``lower`` and ``upper`` (timestamps as text), under the
    declared schema's column names."""
    df = spark.read.jdbc(url, table, column='"createdAt"', lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    wanted = [f.name for f in TABLES["generations"].fields]
    return df.select(*[F.col(c).cast(TABLES["generations"][c].dataType) for c in wanted])
