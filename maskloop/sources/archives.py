"""Archive shards and embedding array files as tables.

Each shard or file is one row of ``(path, content)`` (Spark's ``binaryFile`` source gives
exactly that).  One task reads one shard; its members stream out in Arrow batches of bounded size, so
memory holds the packed shard and one batch, however much it unpacks to.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import tarfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEMBERS = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()), T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

_MEMBER_SCHEMA = pa.schema([("archive", pa.string()), ("member", pa.string()), ("size", pa.int64()),
                            ("content", pa.binary()), ("error", pa.string())])


def unsafe_member(name: str) -> bool:
    """An absolute path, or one that climbs out of the extraction folder."""
    if name.startswith("/") or name.startswith("\\"):
        return True
    norm = posixpath.normpath(name)
    return norm == ".." or norm.startswith("../")


#: Bytes of members that one batch holds at most, unless a single member is larger.
BATCH_BYTES = 32 << 20
_DAMAGED = (tarfile.TarError, EOFError, OSError, zlib.error, lzma.LZMAError)


def _open(data: bytes) -> tarfile.TarFile:
    return tarfile.open(fileobj=io.BytesIO(data), mode="r:*")


def wanted_members(data: bytes) -> tuple[set[int], str | None]:
    """Where the file members of a shard (plain or compressed tar) begin, and its first unsafe member
    path, if any.  A member stored again replaces the earlier one, as it would on extraction.

    The shard is read to its end, so one that is broken off anywhere raises an error.
    """
    last = {}
    with _open(data) as tar:
        for member in tar:
            if unsafe_member(member.name):
                return set(), member.name
            if member.isfile():
                last[posixpath.normpath(member.name)] = member.offset_data
        while tar.fileobj.read(1 << 20):
            pass
    return set(last.values()), None


def read_members(path: str, data: bytes) -> Iterator[tuple]:
    """Rows of one shard, one member at a time.  A damaged shard, or one with any unsafe member path,
    is rejected whole: one row with the error and no members."""
    try:
        wanted, unsafe = wanted_members(data)
    except _DAMAGED as exc:
        yield path, None, None, None, f"unreadable_archive: {type(exc).__name__}"
        return
    if unsafe is not None:
        yield path, unsafe, None, None, "unsafe_member_path"
        return
    with _open(data) as tar:
        for member in tar:
            if member.isfile() and member.offset_data in wanted:
                body = tar.extractfile(member).read()
                yield path, posixpath.normpath(member.name), len(body), body, None


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _MEMBER_SCHEMA)],
                                      schema=_MEMBER_SCHEMA)


def _member_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            rows, held = [], 0
            for row in read_members(batch["path"][i].as_py(), batch["content"][i].as_py() or b""):
                if rows and held + (row[2] or 0) > BATCH_BYTES:
                    yield _as_batch(rows)
                    rows, held = [], 0
                rows.append(row)
                held += row[2] or 0
            if rows:
                yield _as_batch(rows)


def scan_archives(shards: DataFrame) -> DataFrame:
    """One row per file member of each ``(path, content)`` shard, or one error row per
    rejected shard.  Shards are spread one per task before they are opened."""
    spread = shards.select("path", "content").repartition(
        max(1, int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "path")
    return spread.mapInArrow(_member_batches, MEMBERS)


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Members of the tar shards matching a path pattern."""
    return scan_archives(spark.read.format("binaryFile").load(pattern))


EMBEDDINGS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("sample_id", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())), T.StructField("error", T.StringType()),
])


def parse_npy(data: bytes) -> tuple:
    """(shape, values, error) of one ``.npy`` file; leading axes of size 1 are squeezed and
    the result must have rank 3."""
    try:
        arr = np.load(io.BytesIO(data), allow_pickle=False)
    except Exception as exc:  # unreadable bytes are reported as data
        return None, None, f"unreadable_array: {type(exc).__name__}"
    while arr.ndim > 3 and arr.shape[0] == 1:
        arr = arr[0]
    if arr.ndim != 3:
        return None, None, f"rank_{arr.ndim}_after_squeeze"
    return [int(s) for s in arr.shape], arr.astype(np.float32).reshape(-1).tolist(), None


def _npy_batches(batches):
    import pandas as pd
    for pdf in batches:
        parsed = [parse_npy(b or b"") for b in pdf["content"]]
        stems = [posixpath.splitext(posixpath.basename(p))[0] for p in pdf["path"]]
        yield pd.DataFrame({"path": pdf["path"], "sample_id": stems,
                            "shape": [p[0] for p in parsed], "values": [p[1] for p in parsed],
                            "error": [p[2] for p in parsed]})


def scan_embeddings(files: DataFrame) -> DataFrame:
    """Embedding table of ``(path, content)`` array files, keyed by file stem."""
    return files.select("path", "content").mapInPandas(_npy_batches, EMBEDDINGS)
