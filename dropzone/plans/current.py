"""The current state of a feed whose deliveries repeat and correct each other.

A row that is delivered again replaces the one before it as a whole, so a value
that the newer delivery leaves out is missing and not filled from the older one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.functions.paths import source_file_name
from dropzone.plans.load import scan_and_tag
from dropzone.sources.feeds import FeedSettings


def latest_rows(
    spark: SparkSession, settings: FeedSettings, paths: str | list[str], arrivals: DataFrame, key: str | list[str]
) -> DataFrame:
    """One row for each ``key``, which is one column or several, in a feed's files: the one delivered last, with its file tag and ``n_deliveries``.

    ``arrivals`` has a ``name`` and ``landed_at`` for each file. Files that landed
    at an unknown time count as the earliest; between files that landed together
    the greater name wins, and within a file the later line. Rows without a key
    or part of it are left out. ``n_deliveries`` is the number of files that hold the key.

    The winner of each key comes from an aggregation that first runs within each
    scan task, so repeated rows are dropped before the shuffle.
    """
    rows = scan_and_tag(spark, settings, paths)
    columns = [name for name in rows.columns if name != settings.tag_column] + [settings.tag_column]
    # Within a block of a file, one task numbers the lines in order.
    line = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    rows = rows.select(F.struct(*columns).alias("_row"), source_file_name().alias("_name"), line.alias("_line"))
    landed = arrivals.select(F.col("name").alias("_name"), F.col("landed_at").alias("_landed_at"))
    keys = [F.col("_row")[name] for name in ([key] if isinstance(key, str) else key)]
    winner = F.max_by("_row", F.struct("_landed_at", "_name", "_line"))
    latest = (
        rows.where(reduce(Column.__and__, [part.isNotNull() for part in keys]))
        .join(landed, "_name", "left")
        .groupBy(*[part.alias(f"_key{i}") for i, part in enumerate(keys)])
        .agg(winner.alias("_row"), F.count_distinct("_name").alias("n_deliveries"))
    )
    return latest.select("_row.*", "n_deliveries")


def write_current(
    spark: SparkSession, settings: FeedSettings, paths: str | list[str], arrivals: DataFrame, key: str, output_dir: str
) -> DataFrame:
    """Write :func:`latest_rows` as Parquet to a new folder; return the table read back."""
    latest_rows(spark, settings, paths, arrivals, key).write.parquet(output_dir)
    return spark.read.parquet(output_dir)
