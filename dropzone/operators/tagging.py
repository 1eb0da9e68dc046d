"""Tagging scanned rows with the file they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dropzone.functions.paths import source_file_stem


def tag_file_name(df: DataFrame, column: str = "fileName") -> DataFrame:
    """Add (or replace) ``column`` with the stem of each row's source file.

    Apply it straight after a file scan: the file name comes from the scan's
    hidden ``_metadata`` column, which aggregations do not carry. The value is
    the name as the reader reports it (URI-encoded, so a space is '%20'),
    without its last extension; a name with no '.' is kept whole.
    """
    return df.withColumn(column, source_file_stem())
