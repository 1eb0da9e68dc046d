"""CSV scans driven by a small set of string settings.

Settings arrive as strings, as they do from a settings table or a config
file, and an empty string means "unset, use Spark's default". Values are not
trimmed, so a space or a tab is a valid delimiter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.session import shared_listing

# Reader settings this scan accepts; anything else is rejected.
CSV_OPTION_NAMES = (
    "header",
    "delimiter",
    "quote",
    "escape",
    "mode",
    "charset",
    "inferSchema",
    "comment",
    "nullValue",
    "dateFormat",
)

MALFORMED_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")


def reader_options(settings: Mapping[str, str | None]) -> dict[str, str]:
    """Spark reader options from string settings: empty or null values are dropped.

    The malformed-row mode is validated, since Spark treats an unknown mode as
    PERMISSIVE without complaint.
    """
    options: dict[str, str] = {}
    for key, value in settings.items():
        if key not in CSV_OPTION_NAMES:
            raise ValueError(f"unknown CSV setting {key!r}")
        if value is None or value == "":
            continue
        options[key] = value
    if "mode" in options:
        mode = options["mode"].upper()
        if mode not in MALFORMED_MODES:
            raise ValueError(f"unknown malformed-row mode {options['mode']!r}")
        options["mode"] = mode
    return options


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    settings: Mapping[str, str | None] | None = None,
    schema: T.StructType | str | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Read CSV files, a directory or a glob under string settings.

    With a schema, columns bind by position whatever the header says; without
    one, every column is text (or inferred when ``inferSchema`` is true).
    Timestamps without an offset are read in ``time_zone``.

    With DROPMALFORMED or FAILFAST, rows are always judged on every field:
    CSV column pruning is switched off for the read and the scan keeps all
    columns required. Otherwise a query that reads only some columns (or a
    bare count) would keep or accept rows that a full read drops.
    """
    options = reader_options(settings or {})
    strict = options.get("mode", "PERMISSIVE") != "PERMISSIVE"
    if strict:
        options["columnPruning"] = "false"
    reader = spark.read.options(**options).option("timeZone", time_zone)
    if schema is not None:
        reader = reader.schema(schema)
    with shared_listing(spark):
        df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if strict and df.columns:
        # A predicate over every column keeps all of them required, so even a
        # bare count() parses whole rows and drops (or fails on) malformed ones.
        df = df.where(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]) >= -(1 << 63))
    return df


def parse_schema(ddl: str) -> T.StructType:
    """StructType for a DDL column list such as ``a BIGINT, b STRING``."""
    parsed = T.DataType.fromDDL(ddl)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"not a column list: {ddl!r}")
    return parsed
