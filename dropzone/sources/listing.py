"""File manifests: one row per entry of a directory.

A manifest is a DataFrame ``path, name, is_dir, length, modification_time``.
It comes either from listing a live directory on executors
(:func:`list_directory`) or from an inventory snapshot table that already holds
those columns (:func:`inventory_listing`). Spark's own ``binaryFile`` source is
not used for listing because it silently skips empty files and names starting
with '_' or '.', which an audited move must see.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import filesystem

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("is_dir", T.BooleanType(), False),
        T.StructField("length", T.LongType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        pa.field("path", pa.string(), False),
        pa.field("name", pa.string(), False),
        pa.field("is_dir", pa.bool_(), False),
        pa.field("length", pa.int64()),
        pa.field("modification_time", pa.timestamp("us", tz="UTC")),
    ]
)

_BATCH_ROWS = 8192


def _blocks(directory: str) -> Iterator[dict[str, list]]:
    """The entries of one directory, a few thousand at a time.

    On a local disk a directory gives only names, and each size and time costs a
    call of its own, so these stay null for :func:`_complete_batches`. Other stores
    list them along with the names.
    """
    fs, local = filesystem.resolve(directory)
    rows: dict[str, list] = {f.name: [] for f in _ARROW_SCHEMA}

    def add(name: str, is_dir: bool, length: int | None, mtime_ns: int | None) -> None:
        rows["path"].append(filesystem.child(directory, name))
        rows["name"].append(name)
        rows["is_dir"].append(is_dir)
        rows["length"].append(length)
        rows["modification_time"].append(None if mtime_ns is None else (mtime_ns // 1_000_000) * 1000)

    if isinstance(fs, pafs.LocalFileSystem):
        if not os.path.lexists(local):
            return
        with os.scandir(local) as entries:
            for entry in entries:
                add(entry.name, entry.is_dir(), None, None)
                if len(rows["path"]) >= _BATCH_ROWS:
                    yield rows
                    rows = {f.name: [] for f in _ARROW_SCHEMA}
    else:
        for info in fs.get_file_info(pafs.FileSelector(local, recursive=False, allow_not_found=True)):
            is_dir = info.type == pafs.FileType.Directory
            add(info.base_name, is_dir, 0 if is_dir else int(info.size or 0), info.mtime_ns)
            if len(rows["path"]) >= _BATCH_ROWS:
                yield rows
                rows = {f.name: [] for f in _ARROW_SCHEMA}
    if rows["path"]:
        yield rows


def _list_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for directory in batch.column("directory").to_pylist():
            for rows in _blocks(directory):
                yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)


def _complete_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the sizes and times that the listing left out."""
    for batch in batches:
        rows = batch.to_pydict()
        for i, path in enumerate(rows["path"]):
            if rows["length"][i] is None:
                fs, local = filesystem.resolve(path)
                info = fs.get_file_info(local)
                rows["length"][i] = 0 if rows["is_dir"][i] else int(info.size or 0)
                if info.mtime_ns is not None:
                    rows["modification_time"][i] = (info.mtime_ns // 1_000_000) * 1000
        yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)


def list_names(spark: SparkSession, directories: str | list[str]) -> DataFrame:
    """``path, name, is_dir`` of every entry directly in the given directories, which is all that some uses need."""
    return _listed(spark, directories).select("path", "name", "is_dir")


def _listed(spark: SparkSession, directories: str | list[str]) -> DataFrame:
    dirs = [directories] if isinstance(directories, str) else list(directories)
    names = F.array(*[F.lit(d) for d in dirs])
    seed = spark.range(0, len(dirs), 1, max(1, len(dirs))).select(F.get(names, F.col("id").cast("int")).alias("directory"))
    return seed.mapInArrow(_list_batches, MANIFEST_SCHEMA)


def list_entries(spark: SparkSession, directories: str | list[str]) -> DataFrame:
    """Every entry (files and subdirectories) directly in the given directories.

    The names of each directory are read by one task on an executor, and their
    sizes and times by all tasks; nothing is listed on the driver. Modification
    times are kept to the millisecond.
    """
    entries = _listed(spark, directories).repartition(spark.sparkContext.defaultParallelism)
    return entries.mapInArrow(_complete_batches, MANIFEST_SCHEMA)


def list_directory(spark: SparkSession, directories: str | list[str]) -> DataFrame:
    """Files directly in the given directories: subdirectories and their content are skipped.

    Empty files, hidden names ('.' or '_' first), in-flight '._COPYING_' files
    and names with spaces, '%', '+', ';' or non-ASCII letters are all listed,
    with their raw (never percent-encoded) names.
    """
    return (
        list_entries(spark, directories)
        .where(~F.col("is_dir"))
        .select("path", "name", "modification_time", "length")
    )


def parent_of(path: Column | str) -> Column:
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(col, "/[^/]*\\z", "")


def inventory_listing(inventory: DataFrame, directory: str, *extra: str) -> DataFrame:
    """Files directly in ``directory`` according to an inventory snapshot table.

    The snapshot holds one row per entry of a directory tree with at least
    ``path, name, is_dir, length, modification_time``. This gives the same rows
    as :func:`list_directory` over the live directory, without touching it.
    ``extra`` names more snapshot columns to keep, such as ``content``.
    """
    root = directory.rstrip("/")
    return inventory.where(~F.col("is_dir") & (parent_of("path") == F.lit(root))).select(
        "path", "name", "modification_time", "length", *extra
    )


def snapshot_root(inventory: DataFrame) -> str:
    """The directory an inventory snapshot was taken of: the deepest folder holding every path.

    The smallest and largest paths bound all others lexicographically, so their
    common prefix is every path's common prefix; only that one aggregated row
    reaches the driver. An empty snapshot gives ''. Where all entries may lie
    in one subfolder, name the directory instead.
    """
    row = inventory.agg(F.min("path").alias("lo"), F.max("path").alias("hi")).first()
    if row["lo"] is None:
        return ""
    lo, hi = row["lo"], row["hi"]
    size = 0
    while size < min(len(lo), len(hi)) and lo[size] == hi[size]:
        size += 1
    prefix = lo[:size]
    if lo == hi:
        return filesystem.parent(lo)
    return prefix[: prefix.rfind("/")] if "/" in prefix else prefix
