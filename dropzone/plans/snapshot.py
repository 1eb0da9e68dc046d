"""Reports and dry runs over a snapshot folder of inventory and ledger tables.

A snapshot folder holds Parquet exports named after what they describe:

- ``landing_files``: every entry under the landing directory (``path, name,
  is_dir, length, modification_time, landed_at, content``);
- ``destination_entries``: the entries of the archive directory;
- ``trace_ledger``: the table ledger's rows;
- ``trace_csv_lines``: the CSV ledger's raw lines (``ledger_path, line_no, line``);
- ``feed_settings``: one row of reader settings per feed;
- ``move_runs``: when the audited move ran.

Inventory snapshots let the admission decision, the audits and the
reconciliations run as plain distributed queries, without touching the live
directories. Each ``*_from_snapshot`` function takes ``(spark, folder)`` and, by
keyword, ``landing_dir`` and ``archive_dir``, the directories the snapshot shows.
Without them, each is taken to be the deepest folder that holds all its entries.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropzone.functions.ledger import utc_date
from dropzone.streaming.admission import batch_outcome_counts, batched_admission
from dropzone.streaming.arrivals import arrival_watermarks, daily_arrival_counts

from dropzone.operators.validation import settings_problems
from dropzone.operators.admission import admitted_twins, classify_files, flag_name_taken, outcome_counts, trace_rows
from dropzone.plans import reports
from dropzone.plans.schedule import daily_histories, daily_runs, planned_rows
from dropzone.sinks.ledger import TableLedger, migrate_csv_ledger
from dropzone.session import new_work_dir
from dropzone.sources.checksums import content_checksum, plain_checksums
from dropzone.sources.feeds import read_feed_settings
from dropzone.sources.ledger import parse_ledger_lines, recorded_checksums
from dropzone.sources.listing import inventory_listing, snapshot_root

# The days of the first and last planned run of the daily move.
FIRST_RUN, LAST_RUN = "2026-03-02", "2026-06-29"
# When the landing directory was listed.
BACKLOG_TIME = dt.datetime(2026, 6, 29, tzinfo=dt.timezone.utc)


class Snapshot:
    """Lazy access to the tables of a snapshot folder."""

    def __init__(self, spark: SparkSession, folder: str, landing_dir: str | None = None, archive_dir: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._landing_dir = landing_dir
        self._archive_dir = archive_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def landing_dir(self) -> str:
        return self._landing_dir or snapshot_root(self.table("landing_files"))

    @cached_property
    def archive_dir(self) -> str:
        return self._archive_dir or snapshot_root(self.table("destination_entries"))

    def landing_listing(self, *extra: str) -> DataFrame:
        """Files directly in the landing directory (subdirectories and nested files excluded)."""
        return inventory_listing(self.table("landing_files"), self.landing_dir, *extra)

    def landing_with_checksums(self, *extra: str) -> DataFrame:
        """Listed files with the MD5 of their content as ``checksum``.

        The content column is the large one, and admission uses the listing in
        two joins, so the small checksummed listing is checkpointed to the
        shared checkpoint folder: content is read and hashed once.
        """
        listing = self.landing_listing("content", *extra)
        return listing.withColumn("checksum", content_checksum("content")).drop("content").checkpoint()

    def ledger(self) -> DataFrame:
        return self.table("trace_ledger")

    def archive(self) -> DataFrame:
        return self.table("destination_entries")

    def csv_records(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return parse_ledger_lines(self.table("trace_csv_lines"), keep=keep)

    def classified(self, *extra: str) -> DataFrame:
        return classify_files(self.landing_with_checksums(*extra), self.archive(), recorded_checksums(self.ledger()))


# Landing directory -------------------------------------------------------------


def file_stems_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.path_stems(Snapshot(spark, folder, **directories).table("landing_files"))


def inventory_by_extension_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.inventory_by_extension(Snapshot(spark, folder, **directories).landing_listing())


def late_deliveries_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.late_deliveries(Snapshot(spark, folder, **directories).landing_listing("landed_at"))


def stem_collisions_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.stem_collisions(Snapshot(spark, folder, **directories).landing_listing())


def duplicate_content_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.duplicate_content_groups(Snapshot(spark, folder, **directories).landing_with_checksums())


def size_quantiles_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.size_quantiles(Snapshot(spark, folder, **directories).landing_listing())


def renamed_resends_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    snap = Snapshot(spark, folder, **directories)
    return reports.renamed_resends(snap.landing_with_checksums(), snap.ledger())


# Admission dry runs ------------------------------------------------------------


def classify_files_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return Snapshot(spark, folder, **directories).classified().select(
        "name", "checksum", "name_taken", "checksum_seen", "State", "Message", "admitted"
    )


def flag_name_taken_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    snap = Snapshot(spark, folder, **directories)
    return flag_name_taken(snap.landing_listing(), snap.archive()).select("name", "name_taken")


def flag_checksum_seen_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return Snapshot(spark, folder, **directories).classified().select("name", "checksum", "checksum_seen")


def outcome_counts_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return outcome_counts(Snapshot(spark, folder, **directories).classified())


def admitted_twins_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return admitted_twins(Snapshot(spark, folder, **directories).classified())


def trace_rows_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    snap = Snapshot(spark, folder, **directories)
    return trace_rows(snap.classified(), snap.archive_dir)


# Ledger audits -----------------------------------------------------------------


def ledger_checksums_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return recorded_checksums(Snapshot(spark, folder, **directories).ledger())


def ledger_outcome_counts_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.ledger_outcome_counts(Snapshot(spark, folder, **directories).ledger())


def ledger_repeat_rejections_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.ledger_repeat_rejections(Snapshot(spark, folder, **directories).ledger())


def ledger_duplicate_rows_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.ledger_duplicate_rows(Snapshot(spark, folder, **directories).ledger())


def ledger_monthly_outcomes_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.ledger_monthly_outcomes(Snapshot(spark, folder, **directories).ledger())


def checksum_history_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.checksum_history(Snapshot(spark, folder, **directories).ledger())


def approx_distinct_checksums_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.approx_distinct_checksums(Snapshot(spark, folder, **directories).ledger())


def top_checksums_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.top_checksums(Snapshot(spark, folder, **directories).ledger())


def success_missing_in_archive_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    snap = Snapshot(spark, folder, **directories)
    return reports.success_missing_in_archive(snap.ledger(), snap.archive())


def archive_orphans_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    snap = Snapshot(spark, folder, **directories)
    return reports.archive_orphans(snap.archive(), snap.ledger())


def csv_ledger_records_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return Snapshot(spark, folder, **directories).csv_records(keep=("ledger_path", "line_no"))


def csv_ledger_checksums_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return recorded_checksums(Snapshot(spark, folder, **directories).csv_records())


def ledger_consistency_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    snap = Snapshot(spark, folder, **directories)
    return reports.ledger_consistency(snap.ledger(), snap.csv_records())


def migrate_csv_ledger_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    """Write the CSV ledger's records into a new ledger table and return the table's rows."""
    location = new_work_dir(spark, "migrated-ledger") + "/table"
    target = TableLedger(name=f"migrated_ledger_{uuid.uuid4().hex[:12]}", location=location)
    migrate_csv_ledger(Snapshot(spark, folder, **directories).csv_records(), target)
    return target.read(spark)


def feed_settings_validation_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return settings_problems(Snapshot(spark, folder, **directories).table("feed_settings"))


def archive_growth_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return reports.archive_growth(Snapshot(spark, folder, **directories).ledger())


def landing_backlog_from_snapshot(spark: SparkSession, folder: str, as_of: dt.datetime = BACKLOG_TIME, **directories: str) -> DataFrame:
    snap = Snapshot(spark, folder, **directories)
    globs = {name: feed.name_glob for name, feed in read_feed_settings(snap.table("feed_settings")).items()}
    return reports.landing_backlog(snap.classified("landed_at"), globs, as_of)


def never_archived_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    snap = Snapshot(spark, folder, **directories)
    return reports.rejected_but_never_archived(snap.classified(), snap.ledger())


def delivery_gaps_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    """Days without a delivery, over all files that the landing directory, the archive or the ledger name."""
    snap = Snapshot(spark, folder, **directories)
    globs = {name: feed.name_glob for name, feed in read_feed_settings(snap.table("feed_settings")).items()}
    archived = snap.archive().where("not is_dir").select("name")
    names = snap.landing_listing().select("name").unionAll(archived).unionAll(snap.ledger().select("File"))
    return reports.delivery_gaps(names, globs)


def disguised_resends_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    """Files that the next audited move takes for new although only their line ends or byte-order mark are."""
    snap = Snapshot(spark, folder, **directories)
    known = recorded_checksums(snap.ledger())
    hashes = [content_checksum("content").alias("checksum"), plain_checksums("content").alias("plain_checksums")]
    files = snap.landing_listing("content").select("path", "name", "modification_time", "length", *hashes).checkpoint()
    return reports.disguised_resends(classify_files(files, snap.archive(), known), known)


# Batched and continuous admission ------------------------------------------------


def _arrival_files(snap: Snapshot) -> DataFrame:
    return snap.landing_with_checksums("landed_at")


def stream_admission_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    """Final ledger rows of an admission that traces each arrival day as one batch."""
    snap = Snapshot(spark, folder, **directories)
    files = _arrival_files(snap).withColumn("batch_day", utc_date("landed_at"))
    decided = batched_admission(files, "batch_day", snap.archive(), recorded_checksums(snap.ledger()))
    return trace_rows(decided, snap.archive_dir, "batch_day")


def stream_outcome_counts_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    return batch_outcome_counts(stream_admission_from_snapshot(spark, folder, **directories))


def replay_daily_runs_from_snapshot(
    spark: SparkSession, folder: str, first_run: str = FIRST_RUN, last_run: str = LAST_RUN, **directories: str
) -> DataFrame:
    """A daily schedule of audited moves at 00:00 UTC, replayed over the snapshot.

    The schedule has one run on each day from ``first_run`` to ``last_run``. A run
    sees files that landed strictly before it (unknown arrival times count as
    always).
    """
    rows = _planned(spark, folder, daily_runs(spark, first_run, last_run), **directories)
    return daily_histories(rows)


def _planned(spark: SparkSession, folder: str, runs: DataFrame, **directories: str) -> DataFrame:
    snap = Snapshot(spark, folder, **directories)
    return planned_rows(_arrival_files(snap), runs, snap.archive(), recorded_checksums(snap.ledger()))


def planned_runs_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    """The ledger rows that each run in the table ``move_runs`` appends, worked out without moving a file."""
    return _planned(spark, folder, Snapshot(spark, folder).table("move_runs"), **directories)


def arrival_lateness_from_snapshot(spark: SparkSession, folder: str, **directories: str) -> DataFrame:
    """Per modification day: on-time files and bytes, and files later than a 48-hour watermark."""
    listing = Snapshot(spark, folder, **directories).landing_listing("landed_at")
    return daily_arrival_counts(arrival_watermarks(listing, 48.0))
