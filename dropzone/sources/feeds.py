"""Feed settings: how each delivery feed in a landing directory is read and loaded.

A settings table holds one row per feed with its file-name glob, the CSV
reader settings (strings, '' meaning unset), an optional explicit schema and
the column that receives the file stem and partitions the output. The table
is small configuration (one row per feed), so it is read to the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from dropzone.sources.csv import CSV_OPTION_NAMES, parse_schema, read_csv


@dataclass(frozen=True)
class FeedSettings:
    feed: str
    name_glob: str
    options: dict[str, str] = field(default_factory=dict)
    schema_ddl: str | None = None
    partition_column: str = "fileName"
    tag_column: str = "fileName"

    @classmethod
    def from_row(cls, row) -> "FeedSettings":
        values = row.asDict()
        return cls(
            feed=values["feed"],
            name_glob=values["name_glob"],
            options={k: values.get(k) or "" for k in CSV_OPTION_NAMES},
            schema_ddl=values.get("schema_ddl"),
            partition_column=values.get("partition_column") or "fileName",
            tag_column=values.get("tag_column") or "fileName",
        )

    @property
    def schema(self) -> T.StructType | None:
        return parse_schema(self.schema_ddl) if self.schema_ddl else None


def read_feed_settings(settings: DataFrame) -> dict[str, FeedSettings]:
    """Settings per feed name from a feed settings table."""
    return {row["feed"]: FeedSettings.from_row(row) for row in settings.collect()}


def feed_glob_path(landing_dir: str, settings: FeedSettings) -> str:
    """Glob that matches a feed's files directly in the landing directory (not in subfolders)."""
    return landing_dir.rstrip("/") + "/" + settings.name_glob


def scan_feed(
    spark: SparkSession,
    settings: FeedSettings,
    paths: str | list[str],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a feed's files with its own reader settings and schema.

    ``paths`` is a glob, a directory or an explicit list of files. A glob that
    matches no file gives an empty result with the feed's schema rather than
    an error, because a day without deliveries is normal. A listed file that
    is missing is an error. Listed names are taken as they are, not as patterns.
    """
    schema = schema or settings.schema
    if isinstance(paths, list) and not paths:
        return _empty(spark, schema)
    if isinstance(paths, list):
        return read_csv(spark, [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths], settings.options, schema)
    try:
        return read_csv(spark, paths, settings.options, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return _empty(spark, schema)
        raise


def _empty(spark: SparkSession, schema: T.StructType | None) -> DataFrame:
    """A scan of no files, which can be tagged with file names like any other."""
    return spark.read.schema(schema or T.StructType([])).csv([])
