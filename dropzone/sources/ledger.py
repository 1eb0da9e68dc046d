"""Reading the trace ledger: a catalog table, or a folder of ';'-separated CSV files.

CSV ledger files are read as text lines, so a file splits across tasks like
any text input, and each line is parsed with native string expressions.
Two row layouts are accepted: old six-field rows (no Size and
LastModifiedDate) and eight-field rows quoted where needed. A header line is
skipped wherever it appears, and a trailing carriage return is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.functions.ledger import (
    is_ledger_record,
    ledger_columns_from_fields,
    ledger_record_text,
    split_ledger_fields,
)


def parse_ledger_lines(lines: DataFrame, line_column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Ledger records from raw CSV ledger lines: one row per record line.

    ``keep`` names input columns to carry along (such as the file path and
    line number). Fields bind to the eight ledger columns by position; missing
    trailing fields are null, fields past the eighth are ignored, quotes are
    removed and values are not trimmed.
    """
    text = ledger_record_text(line_column)
    records = lines.select(*keep, text.alias("_record")).where(is_ledger_record("_record"))
    fields = split_ledger_fields("_record")
    return records.select(*keep, *ledger_columns_from_fields(fields))


def read_csv_ledger(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All records of CSV ledger files, given as files or folders, with ``ledger_path``.

    Hidden files ('.' or '_' first, such as write markers) are skipped.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("ledger_path"), F.col("value").alias("line")
    )
    return parse_ledger_lines(lines, keep=("ledger_path",))


def recorded_checksums(ledger: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Distinct checksums recorded in a ledger, whatever the outcome, as stored (``checksum``).

    ``among`` asks only about the checksums of some files, so that those of a long
    history need not be sorted out.
    """
    recorded = ledger.select(F.col("Cheksum").alias("checksum")).where(F.col("checksum").isNotNull())
    if among is not None:
        recorded = recorded.join(among.select("checksum"), "checksum", "left_semi")
    return recorded.distinct()
