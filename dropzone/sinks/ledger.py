"""Ledger stores: where an audited move reads its history and appends its records.

Both stores are append-only. A table ledger is a catalog table created on
first use; a CSV ledger is a folder to which each run adds new part files,
so no existing file is ever rewritten and concurrent tasks never write to one
file. A ledger that so far was one CSV file goes on as that file, which is then
only read, and a folder for the new rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from dropzone import filesystem
from dropzone.functions.ledger import LEDGER_COLUMNS, LEDGER_CSV_HEADER, LEDGER_DDL, normalise_message
from dropzone.sources.ledger import read_csv_ledger, recorded_checksums


@dataclass(frozen=True)
class TableLedger:
    """A ledger kept as a catalog table of eight string columns."""

    name: str = "TRACETABLE"
    location: str | None = None

    def ensure(self, spark: SparkSession) -> None:
        """Create the table when it is missing; an existing table is left as it is."""
        if spark.catalog.tableExists(self.name):
            return
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({LEDGER_DDL}) USING parquet{where}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def checksums(self, spark: SparkSession, among: DataFrame | None = None) -> DataFrame:
        return recorded_checksums(self.read(spark), among)

    def files(self, spark: SparkSession) -> list[str]:
        """The data files that hold the ledger now."""
        return [unquote(path) for path in self.read(spark).inputFiles()]

    def count_in(self, spark: SparkSession, files: list[str]) -> int:
        """Records in some of the ledger's files."""
        return spark.read.parquet(*files).count()

    def append(self, rows: DataFrame) -> None:
        """Append records; columns bind by position, so they are selected in ledger order."""
        rows.select(*LEDGER_COLUMNS).write.insertInto(self.name)


@dataclass(frozen=True)
class CsvLedger:
    """A ledger kept as a folder of ';'-separated files with a header line each.

    ``history`` is an older ledger file, or a folder of them, that counts as part
    of the ledger but is never written.
    """

    folder: str
    history: str | None = None

    @classmethod
    def taking_over(cls, file: str) -> CsvLedger:
        """A ledger that goes on from one existing file; new rows go to the folder ``<file>.rows`` beside it."""
        return cls(file + ".rows", file)

    def ensure(self, spark: SparkSession) -> None:
        """Create the folder, and a header-only file when it holds no ledger file yet."""
        if filesystem.is_file(self.folder):
            raise NotADirectoryError(f"{self.folder} is one file; CsvLedger.taking_over goes on from it")
        if self.history and not filesystem.path_exists(self.history):
            raise FileNotFoundError(self.history)
        filesystem.ensure_dir(self.folder)
        if not filesystem.has_visible_files(self.folder):
            filesystem.write_text(f"{self.folder.rstrip('/')}/trace_header.csv", LEDGER_CSV_HEADER + "\n")

    def read(self, spark: SparkSession) -> DataFrame:
        return read_csv_ledger(spark, [self.folder, self.history] if self.history else self.folder)

    def checksums(self, spark: SparkSession, among: DataFrame | None = None) -> DataFrame:
        return recorded_checksums(self.read(spark), among)

    def files(self, spark: SparkSession) -> list[str]:
        """The files in the ledger's folder now."""
        return [unquote(path) for path in spark.read.text(self.folder).inputFiles()]

    def count_in(self, spark: SparkSession, files: list[str]) -> int:
        """Records in some of the ledger's files."""
        return read_csv_ledger(spark, files).count()

    def append(self, rows: DataFrame) -> None:
        """Add the records as new files, each starting with the header line.

        All eight fields are written; a value with ';' or '"' is double-quoted
        with '""' for a quote, and values keep their spaces.
        """
        out = rows.select(*LEDGER_COLUMNS).withColumn("Message", normalise_message("Message"))
        (
            out.write.mode("append")
            .option("header", True)
            .option("sep", ";")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(self.folder)
        )


def migrate_csv_ledger(records: DataFrame, target: TableLedger) -> None:
    """Copy CSV ledger records into a ledger table, normalising blank messages to ''.

    Old six-field rows keep null Size and LastModifiedDate; repeated records
    stay repeated. The CSV files are only read.
    """
    spark = records.sparkSession
    target.ensure(spark)
    target.append(records.select(*LEDGER_COLUMNS).withColumn("Message", normalise_message("Message")))


def copy_ledger(rows: DataFrame, target: TableLedger) -> None:
    """Create ``target`` if needed and append ``rows`` unchanged."""
    target.ensure(rows.sparkSession)
    target.append(rows)
