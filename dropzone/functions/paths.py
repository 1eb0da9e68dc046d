"""Column expressions over file paths and names.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dropzone.functions.columns import as_column


def base_name(path: Column | str) -> Column:
    """Text after the last '/', or the whole value when it has none."""
    return F.substring_index(as_column(path), "/", -1)


def strip_last_extension(name: Column | str) -> Column:
    """Drop the last '.' and what follows it; a name without '.' stays whole.

    'a.b.csv' gives 'a.b', 'g.csv.gz' gives 'g.csv', '.a.swp' gives '.a' and
    'README_7' stays as it is.
    """
    return F.regexp_replace(as_column(name), r"\.[^.]*\z", "")


def file_stem(path: Column | str) -> Column:
    """Stem of a path: the base name without its last extension."""
    return strip_last_extension(base_name(path))


def extension(name: Column | str) -> Column:
    """Lower-cased text after the last '.', or '' when the name has no '.'."""
    col = as_column(name)
    return F.when(F.instr(col, ".") > 0, F.lower(F.substring_index(col, ".", -1))).otherwise(
        F.lit("")
    )


def glob_to_regex(glob: str) -> str:
    """Anchored Java regex for a file-name glob where '*' is any text and '?' one character.

    Matching is case-sensitive, and every other character is literal.
    """
    out = ["(?s)^"]
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch if ch not in "\t" else "\\t")
    out.append("$")
    return "".join(out)


def name_matches(name: Column | str, glob: str) -> Column:
    """True where a base name matches a file-name glob (see :func:`glob_to_regex`)."""
    return as_column(name).rlike(glob_to_regex(glob))


def source_file_stem() -> Column:
    """Stem of the file each scanned row came from, as the file reader reports its name.

    Uses the hidden ``_metadata`` column of file sources, which survives
    projections and repartitioning (unlike ``input_file_name()`` after a
    shuffle). The reported name is URI-encoded, so a space reads as '%20'.
    """
    return strip_last_extension(F.col("_metadata.file_name"))


def source_file_name() -> Column:
    """Name of the file each scanned row came from, as the directory lists it."""
    return decoded_name(F.col("_metadata.file_name"))


def decoded_name(name: Column | str) -> Column:
    """A URI-encoded name as the directory lists it; a '+' in it stands for itself."""
    return F.url_decode(F.regexp_replace(as_column(name), r"\+", "%2B"))


def register_file_name_function(spark: SparkSession, name: str = "file_name") -> None:
    """Register a SQL function ``file_name(path)`` that returns a path's stem.

    It is a SQL-bodied function, so calls are inlined into the plan as native
    expressions rather than executed as a Python UDF.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(path STRING) RETURNS STRING "
        r"RETURN regexp_replace(substring_index(path, '/', -1), '\\.[^.]*\\z', '')"
    )
