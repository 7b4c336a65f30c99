"""Tolerant checks of the JSON text columns of the feedback table: boxes, points and masks.

The rules follow Python's ``json.loads`` plus ``float()`` / ``int()`` coercion, which is what the
feedback rows were written against: numeric strings and booleans count as numbers, ``3.9`` is
the integer 3, and ``"7.0"`` is not an integer.  Everything is a built-in expression over the
VARIANT type, so no Python worker runs.

The helpers take a DataFrame and add columns in steps, so each text is parsed once per row and
intermediate values are not re-evaluated at every use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bare NaN / Infinity tokens are valid for Python's json module but not for Spark's parser;
# quoting them gives the same float() result downstream.
_NON_FINITE_TOKEN = r'(?<!["\w])(-?Infinity|NaN)(?!["\w])'


def is_blank(col: Column) -> Column:
    """True when a string is empty or only whitespace (``trim`` alone leaves tabs)."""
    return F.coalesce(col.rlike(r"^\s*$"), F.lit(False))


def parse_json_text(col: Column) -> Column:
    """Variant of a JSON text, or null when it is not a single JSON document."""
    parsed = F.try_parse_json(F.regexp_replace(col, _NON_FINITE_TOKEN, '"$1"'))
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    # try_parse_json accepts trailing text after a complete document; Python does not.
    unbalanced = ((F.startswith(trimmed, F.lit("[")) & ~F.endswith(trimmed, F.lit("]")))
                  | (F.startswith(trimmed, F.lit("{")) & ~F.endswith(trimmed, F.lit("}"))))
    return F.when(~unbalanced, parsed)


def element_double(e: Column, allow_bool: bool = True) -> Column:
    kind = F.schema_of_variant(e)
    ok = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL") | (kind == "STRING")
    if allow_bool:
        ok = ok | (kind == "BOOLEAN")
    return F.when(ok, F.try_variant_get(e, "$", "double"))


def with_json_list(df: DataFrame, source: str, prefix: str) -> DataFrame:
    """Add ``<prefix>items`` (array<variant> or null) and ``<prefix>lerr``.

    lerr is missing_value (SQL or JSON null), invalid_json or not_list, else null.
    """
    df = df.withColumn(prefix + "parsed", parse_json_text(F.col(source)))
    parsed = F.col(prefix + "parsed")
    df = df.withColumn(prefix + "items", F.try_variant_get(parsed, "$", "array<variant>"))
    err = (F.when(F.col(source).isNull(), F.lit("missing_value"))
           .when(parsed.isNull(), F.lit("invalid_json"))
           .when(F.is_variant_null(parsed), F.lit("missing_value"))
           .when(F.col(prefix + "items").isNull(), F.lit("not_list")))
    return df.withColumn(prefix + "lerr", err).drop(prefix + "parsed")


def with_bbox_check(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add struct ``target`` (err, x, y, w, h) for an ``[x, y, w, h]`` text.

    err is the first failing check: missing_value, invalid_json, not_list, invalid_length,
    non_numeric, or non_positive_area (w or h not above 0, NaN included); the numbers are set
    only when err is null.
    """
    p = f"_{target}_"
    df = with_json_list(df, source, p)
    df = df.withColumn(p + "nums", F.transform(F.col(p + "items"), lambda e: element_double(e)))
    nums = F.col(p + "nums")
    w, h = F.try_element_at(nums, F.lit(3)), F.try_element_at(nums, F.lit(4))
    err = (F.when(F.col(p + "lerr").isNotNull(), F.col(p + "lerr"))
           .when(F.size(F.col(p + "items")) != 4, F.lit("invalid_length"))
           .when(F.exists(nums, lambda v: v.isNull()), F.lit("non_numeric"))
           .when((w <= 0) | (h <= 0) | F.isnan(w) | F.isnan(h), F.lit("non_positive_area")))
    df = df.withColumn(p + "err", err)
    valid = F.col(p + "err").isNull()
    box = F.struct(F.col(p + "err").alias("err"),
                   *[F.when(valid, F.try_element_at(nums, F.lit(i + 1))).alias(n)
                     for i, n in enumerate(["x", "y", "w", "h"])])
    return df.withColumn(target, box).drop(p + "items", p + "lerr", p + "nums", p + "err")


def with_box_numbers(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the four numbers of a JSON list of exactly four numbers or numeric
    strings (booleans excluded), else null."""
    p = f"_{target}_"
    df = with_json_list(df, source, p)
    df = df.withColumn(p + "nums", F.transform(F.col(p + "items"),
                                               lambda e: element_double(e, allow_bool=False)))
    ok = (F.size(F.col(p + "items")) == 4) & ~F.exists(F.col(p + "nums"), lambda v: v.isNull())
    return (df.withColumn(target, F.when(ok, F.col(p + "nums")))
            .drop(p + "items", p + "lerr", p + "nums"))


def with_points_check(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add struct ``target`` (err, n): err in missing_value, invalid_json, not_list,
    empty_points; n is the list length when the text is a JSON list."""
    p = f"_{target}_"
    df = with_json_list(df, source, p)
    n = F.size(F.col(p + "items"))
    err = F.when(F.col(p + "lerr").isNotNull(), F.col(p + "lerr")).when(n == 0, F.lit("empty_points"))
    return (df.withColumn(target, F.struct(err.alias("err"),
                                           F.when(F.col(p + "items").isNotNull(), n).alias("n")))
            .drop(p + "items", p + "lerr"))


def base64_error(col: Column) -> Column:
    """Error of lenient base64 decoding as Python's ``b64decode`` does it, or null when it decodes.

    Characters outside the alphabet are skipped; the data before the first padding must form
    whole quanta or be closed by enough ``=``; non-ASCII text is rejected; fewer than 8 decoded
    bytes is too short for an image.
    """
    cleaned = F.regexp_replace(col, r"[^A-Za-z0-9+/=]", "")
    n = F.length(F.regexp_extract(cleaned, r"^([A-Za-z0-9+/]*)", 1))
    pads = F.length(F.regexp_extract(cleaned, r"^[A-Za-z0-9+/]*(=*)", 1))
    rest = n % 4
    decodes = (rest == 0) | ((rest == 2) & (pads >= 2)) | ((rest == 3) & (pads >= 1))
    return (F.when(col.rlike(r"[^\x00-\x7F]") | ~decodes, F.lit("invalid_base64"))
            .when(F.floor(n * 3 / 4) < 8, F.lit("invalid_mask_too_short")))


def with_rle_mask_check(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add struct ``target`` (err, kind, mask) for a mask text.

    kind is 'rle' for text starting with ``{`` and 'base64' otherwise.  err follows the check
    order: missing_mask, empty_mask, then invalid_base64 / invalid_mask_too_short for base64, or
    invalid_json, invalid_size, invalid_counts, invalid_size (values), invalid_count_value /
    negative_count (first bad run), invalid_counts_total.  mask is the canonical
    ``struct<height, width, counts>`` of a valid JSON mask, else null.
    """
    p = f"_{target}_"
    src = F.col(source)
    is_json = F.startswith(F.regexp_replace(src, r"^\s+", ""), F.lit("{"))
    df = df.withColumn(p + "json", is_json)
    df = df.withColumn(p + "parsed", F.when(F.col(p + "json"), parse_json_text(src)))
    parsed = F.col(p + "parsed")
    df = (df.withColumn(p + "size", F.try_variant_get(parsed, "$.size", "array<variant>"))
          .withColumn(p + "cv", F.try_variant_get(parsed, "$.counts", "array<variant>")))
    size = F.col(p + "size")
    df = (df.withColumn(p + "h", F.try_variant_get(F.try_element_at(size, F.lit(1)), "$", "bigint"))
          .withColumn(p + "w", F.try_variant_get(F.try_element_at(size, F.lit(2)), "$", "bigint"))
          # One cast of the whole list is the fast path; element by element only where it fails.
          .withColumn(p + "counts", F.coalesce(
              F.try_variant_get(parsed, "$.counts", "array<bigint>"),
              F.transform(F.col(p + "cv"), lambda e: F.try_variant_get(e, "$", "bigint")))))
    counts, h, w = F.col(p + "counts"), F.col(p + "h"), F.col(p + "w")
    first_bad = F.try_element_at(
        F.filter(F.transform(counts, lambda c: F.when(c.isNull(), F.lit("invalid_count_value"))
                             .when(c < 0, F.lit("negative_count"))),
                 lambda r: r.isNotNull()),
        F.lit(1))
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, c: acc + c)
    json_err = (F.when(parsed.isNull(), F.lit("invalid_json"))
                .when(size.isNull() | (F.size(size) != 2), F.lit("invalid_size"))
                .when(F.col(p + "cv").isNull(), F.lit("invalid_counts"))
                .when(h.isNull() | w.isNull() | (h <= 0) | (w <= 0), F.lit("invalid_size"))
                .when(first_bad.isNotNull(), first_bad)
                .when(total != h * w, F.lit("invalid_counts_total")))
    df = df.withColumn(p + "jerr", F.when(F.col(p + "json"), json_err))
    err = (F.when(src.isNull(), F.lit("missing_mask"))
           .when(is_blank(src), F.lit("empty_mask"))
           .when(~F.col(p + "json"), base64_error(src))
           .otherwise(F.col(p + "jerr")))
    ok = src.isNotNull() & ~is_blank(src) & F.col(p + "json") & F.col(p + "jerr").isNull()
    mask = F.when(ok, F.struct(h.cast("int").alias("height"), w.cast("int").alias("width"),
                               counts.alias("counts")))
    kind = F.when(src.isNull(), F.lit(None)).when(F.col(p + "json"), F.lit("rle")).otherwise(F.lit("base64"))
    return (df.withColumn(target, F.struct(err.alias("err"), kind.alias("kind"), mask.alias("mask")))
            .drop(*[p + s for s in ("json", "parsed", "size", "cv", "h", "w", "counts", "jerr")]))
