"""Admission decisions for an audited move.

A listed file is admitted (moved) only when its name is new in the archive
and its content checksum is new to the ledger. Both checks are existence
joins that yield a flag, because every listed file gets a ledger row whatever
the outcome, so a semi or anti join would lose rows.

Decisions are made for the whole listing at once against the ledger as it
stood before the run, so two new files with identical bytes in one run are
both admitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions.ledger import ledger_date_text, outcome_message, outcome_state


def flag_name_taken(files: DataFrame, archive_entries: DataFrame) -> DataFrame:
    """Add ``name_taken``: the archive holds an entry (file or directory) with exactly this name.

    Names compare exactly: case, white space and Unicode form matter, and
    nothing is percent-decoded. Archive content is never compared.
    """
    taken = archive_entries.select(F.col("name").alias("_taken")).distinct()
    return (
        files.join(taken, files["name"] == taken["_taken"], "left")
        .withColumn("name_taken", F.col("_taken").isNotNull())
        .drop("_taken")
    )


def flag_checksum_seen(files: DataFrame, known_checksums: DataFrame) -> DataFrame:
    """Add ``checksum_seen``: the file's checksum equals, as exact text, a known checksum.

    ``known_checksums`` has a ``checksum`` column (repeats allowed), of which the
    join sees one row per value. A checksum that very many files share (that of
    empty markers) is split over several tasks by adaptive execution.
    """
    flags = known_checksums.select("checksum").distinct().withColumn("checksum_seen", F.lit(True))
    return files.join(flags, "checksum", "left").withColumn("checksum_seen", F.coalesce("checksum_seen", F.lit(False)))


def classify_files(
    files: DataFrame, archive_entries: DataFrame, known_checksums: DataFrame
) -> DataFrame:
    """Add both flags, the ledger ``State`` and ``Message``, and ``admitted``.

    ``files`` is a listing with checksums (``path, name, length,
    modification_time, checksum``); nothing is moved or written.
    """
    flagged = flag_checksum_seen(flag_name_taken(files, archive_entries), known_checksums)
    return (
        flagged.withColumn("State", outcome_state("name_taken", "checksum_seen"))
        .withColumn("Message", outcome_message("name_taken", "checksum_seen"))
        .withColumn("admitted", ~F.col("name_taken") & ~F.col("checksum_seen"))
    )


def trace_rows(classified: DataFrame, destination_dir: str, *extra: str) -> DataFrame:
    """Ledger records for classified files, in ledger column order.

    Destination is the destination directory, one '/', then the name (given
    with or without a trailing '/'). Size is the decimal length and
    LastModifiedDate the modification time as ``dd/MM/yyyy HH:mm:ss`` in UTC.
    ``extra`` names classified columns to carry after the eight ledger columns.
    """
    prefix = destination_dir.rstrip("/") + "/"
    return classified.select(
        F.col("name").alias("File"),
        F.col("path").alias("Source"),
        F.concat(F.lit(prefix), F.col("name")).alias("Destination"),
        F.col("State"),
        F.col("checksum").alias("Cheksum"),
        F.col("Message"),
        F.col("length").cast("string").alias("Size"),
        ledger_date_text("modification_time").alias("LastModifiedDate"),
        *extra,
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Files, bytes and distinct checksums for each of the four flag combinations.

    All four combinations appear, with zeros where no file falls.
    """
    spark = classified.sparkSession
    cells = spark.createDataFrame(
        [(False, False), (False, True), (True, False), (True, True)],
        "name_taken boolean, checksum_seen boolean",
    )
    counts = classified.groupBy("name_taken", "checksum_seen").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").alias("n_bytes"),
        F.count_distinct("checksum").alias("n_distinct_checksums"),
    )
    return cells.join(F.broadcast(counts), ["name_taken", "checksum_seen"], "left").select(
        "name_taken",
        "checksum_seen",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce("n_distinct_checksums", F.lit(0)).cast("bigint").alias("n_distinct_checksums"),
    )


def admitted_twins(classified: DataFrame) -> DataFrame:
    """Checksums shared by two or more admitted files, with the admitted names sorted."""
    return (
        classified.where("admitted")
        .groupBy("checksum")
        .agg(F.count(F.lit(1)).alias("n_admitted"), F.sort_array(F.collect_list("name")).alias("names"))
        .where(F.col("n_admitted") >= 2)
    )
