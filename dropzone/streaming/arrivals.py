"""Lateness of arrivals against an event-time watermark.

Files are taken in arrival order (``landed_at``). The watermark a file meets is the greatest modification time among
files that arrived strictly earlier, minus an allowed delay; a file older
than its watermark is late. This is the watermark a streaming aggregation
over arrivals keeps when each arrival time forms its own micro-batch. A file
whose arrival time is unknown has no place in that order: it meets no watermark,
so it is never late, and it moves no other file's watermark.

The running maximum is computed in two levels so that no task holds the
whole history: a prefix maximum over arrival days (one row per day), then a
running maximum within each day over its distinct arrival times (at most one
row per second of the day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions.ledger import utc_date


def arrival_watermarks(listing: DataFrame, delay_hours: float = 48.0) -> DataFrame:
    """Add ``watermark`` (null when nothing arrived earlier) and ``late`` to each listed file."""
    keyed = listing.withColumn("_day", utc_date("landed_at")).withColumn("_at", F.col("landed_at"))
    per_instant = keyed.where(F.col("_at").isNotNull()).groupBy("_day", "_at").agg(F.max("modification_time").alias("_max_at"))
    per_day = per_instant.groupBy("_day").agg(F.max("_max_at").alias("_max_day"))
    before_day = per_day.withColumn(
        "_before_day",
        F.max("_max_day").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_max_day")
    within = per_instant.withColumn(
        "_before_in_day",
        F.max("_max_at").over(Window.partitionBy("_day").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_max_at")
    marks = within.join(before_day, "_day").select(
        "_day",
        "_at",
        (F.greatest("_before_day", "_before_in_day") - F.expr(f"INTERVAL {int(delay_hours * 3600)} SECONDS")).alias(
            "watermark"
        ),
    )
    return (
        keyed.join(marks, ["_day", "_at"], "left")
        .withColumn("late", F.coalesce(F.col("modification_time") < F.col("watermark"), F.lit(False)))
        .drop("_day", "_at")
    )


def daily_arrival_counts(marked: DataFrame) -> DataFrame:
    """Per UTC day of modification time: on-time files and bytes, and late files."""
    return marked.groupBy(utc_date("modification_time").alias("day")).agg(
        F.count_if(~F.col("late")).alias("n_files"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("length"))), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.count_if(F.col("late")).alias("n_late"),
    )
