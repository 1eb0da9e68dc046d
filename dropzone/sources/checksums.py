"""Content checksums: MD5 of each file's raw bytes.

Files are hashed on executors by streaming their bytes in fixed-size chunks,
so memory stays bounded whatever the file size, and compressed files are
hashed as stored. The manifest is spread round-robin over tasks first,
because one directory lists into one partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone import filesystem
from dropzone.functions.columns import as_column


def _hash_batches(path_column: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for uri in batch.column(path_column).to_pylist():
                fs, local = filesystem.resolve(uri)
                sums.append(filesystem.md5_of(fs, local))
            yield batch.append_column("checksum", pa.array(sums, pa.string()))

    return run


def with_file_checksums(
    manifest: DataFrame, path_column: str = "path", num_partitions: int | None = None, spread: bool = True
) -> DataFrame:
    """Add ``checksum``, the lowercase hex MD5 of the bytes at each row's path.

    ``num_partitions`` defaults to the cluster's default parallelism, so every
    core hashes; rows are dealt round-robin so a directory's files spread evenly.
    A manifest that is spread already, as a live listing is, needs no dealing (``spread``).
    """
    spark = manifest.sparkSession
    parts = num_partitions or spark.sparkContext.defaultParallelism
    schema = T.StructType(manifest.schema.fields + [T.StructField("checksum", T.StringType())])
    dealt = manifest.repartition(parts) if spread else manifest
    return dealt.mapInArrow(_hash_batches(path_column), schema)


def content_checksum(content: Column | str) -> Column:
    """MD5 of binary content held in a column; a null content counts as zero bytes."""
    col = F.col(content) if isinstance(content, str) else content
    return F.md5(F.coalesce(col, F.lit(b"").cast("binary")))


def plain_checksums(content: Column | str) -> Column:
    """MD5 of a text file's content in the four forms that it may be sent in, or null if it holds no text.

    The first is the plain form: without a byte-order mark, and with LF for each
    CR LF. The others have CR LF for each LF, a mark, or both. Bytes are compared as
    they are, so any encoding that keeps ASCII will do.
    """
    mark = F.unhex(F.lit("EFBBBF"))
    body = as_column(content)
    body = F.when(F.substring(body, 1, 3) == mark, F.substring(body, 4, 2**31 - 1)).otherwise(body)
    # The cast to text keeps all bytes.
    plain = F.replace(body.cast("string"), F.lit("\r\n"), F.lit("\n"))
    windows = F.replace(plain, F.lit("\n"), F.lit("\r\n"))
    forms = [form.cast("binary") for form in (plain, windows)]
    return F.when(F.octet_length(plain) > 0, F.array(*map(F.md5, forms), *[F.md5(F.concat(mark, form)) for form in forms]))
