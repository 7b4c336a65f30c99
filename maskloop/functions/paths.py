"""Path and URI expressions: file names, stems, extensions and manifest URI resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """The part after the last '/' (the whole path when there is none)."""
    return F.substring_index(path, "/", -1)


def stem_of(path: Column) -> Column:
    """File name before its last dot; the whole name when it has no dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def ext_of(path: Column) -> Column:
    """The extension with its dot and original case, '' when the name has no dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_extract(name, r"(\.[^.]*)$", 1)).otherwise(F.lit(""))


def parent_of(path: Column) -> Column:
    """Folder part of a path without the trailing '/', '' for a bare name."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def resolve_uri(uri: Column, root: str) -> Column:
    """Resolve a manifest URI against a data root.

    The URI is trimmed; ``s3://bucket/key`` becomes ``<root>/key``, an absolute path stays, and
    anything else becomes ``<root>/<uri>``.  With an empty root the bucket is dropped and
    relative keys stay relative, which is how keys compare with object-store paths.
    """
    u = F.trim(uri)
    root = root.rstrip("/")
    key = F.regexp_extract(u, r"^s3://[^/]*/?(.*)$", 1)
    prefix = F.lit(f"{root}/" if root else "")
    return (F.when(u.isNull(), F.lit(None).cast("string"))
            .when(u.startswith("s3://"), F.concat(prefix, key))
            .when(u.startswith("/"), u)
            .otherwise(F.concat(prefix, u)))
