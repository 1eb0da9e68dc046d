"""Shared pieces of the text operators: attaching results, splits by document id, working tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone import session

FILTER_BITS = 26  # a filter has two to this power bits, 8 MB, however much it holds


def quoted(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_name(frame: DataFrame, wish: str) -> str:
    """``wish``, or ``wish`` with underscores added until no column has the name."""
    taken = {name.lower() for name in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def with_fields(frame: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``frame`` with the fields ``names`` of the struct column ``result`` added.

    An input column whose name equals a result's, in any case, is replaced.
    """
    replaced = {name.lower() for name in names}
    kept = [name for name in frame.columns if name.lower() not in replaced]
    held = unused_name(frame, "result")
    staged = frame.select(*map(quoted, kept), result.alias(held))
    return staged.select(*map(quoted, kept), *[F.col(held)[name].alias(name) for name in names])


def id_remainder(doc_id: Column | str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a null id counts as an empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")), F.lit(0)) % divisor


def saved(frame: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """``frame`` written once to the session's shared folder and read back.

    Later reads then don't repeat the work, and a lost executor loses nothing.
    ``batch_rows`` limits the rows that Python gets at once (see :func:`dropzone.session.small_batches`).
    """
    spark: SparkSession = frame.sparkSession
    folder = f"{session.shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    with session.small_batches(spark, batch_rows) if batch_rows else nullcontext():
        frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def filter_places(value: Column) -> list[Column]:
    """The three bits of a filter that stand for a value."""
    return [F.shiftrightunsigned(F.xxhash64(value, F.lit(i)), 64 - FILTER_BITS) for i in range(3)]


def likely_in(value: Column, known: DataFrame) -> Column:
    """False only where ``value`` is not in the single column of ``known``.

    Rows dropped by this need no shuffle before an exact join. The Bloom filter
    behind it has a fixed size; one that holds too much lets more rows pass.
    """
    places = known.select(F.explode(F.array(*filter_places(F.col(known.columns[0])))).alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word"))
    bits = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    held = known.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def test(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            found = np.ones(len(columns[0]), bool)
            for column in columns:
                place = column.to_numpy(zero_copy_only=False)
                found &= (held.value[place >> 6] >> (place & 63)) & 1 == 1
            yield pa.array(found)

    return test(*filter_places(value))
