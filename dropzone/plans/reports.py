"""Audit and inventory reports over ledgers, listings and archives.

Each report is a DataFrame-to-DataFrame function built from native
aggregations and joins. Aggregations run with map-side partial aggregation,
so a hot group (the empty-file checksum, a busy state) is combined within each
task before the shuffle. Wherever a report relates two inputs, it aggregates
each side first, so no ledger row is paired with more than one other row.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropzone.functions.ledger import (
    LEDGER_COLUMNS,
    STATE_MOVED,
    STATE_NAME_TAKEN,
    MESSAGE_BOTH_SEEN,
    digits_only_size,
    parse_ledger_date,
    utc_date,
)
from dropzone.functions.paths import extension, file_stem, name_matches

MOVED_PREFIX = "MOVE SUCCESS"
REJECTED_PREFIX = "MOVE FAILED"
EMPTY_CHECKSUM = hashlib.md5(b"").hexdigest()
FILES_OF_A_TASK = 1000  # with one checksum, that take their names from one row


# Ledger reports ----------------------------------------------------------------


def ledger_outcome_counts(ledger: DataFrame) -> DataFrame:
    """Rows, distinct files and distinct checksums per (State, Message) as stored; null is its own group."""
    return ledger.groupBy("State", "Message").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("File").alias("n_files"),
        F.count_distinct("Cheksum").alias("n_checksums"),
    )


def ledger_repeat_rejections(ledger: DataFrame) -> DataFrame:
    """(File, Cheksum) pairs rejected at least twice, and how many of those rows cite a taken name."""
    rejected = ledger.where(F.col("State").startswith(REJECTED_PREFIX))
    name_cited = (F.col("State") == STATE_NAME_TAKEN) | (F.col("Message") == MESSAGE_BOTH_SEEN)
    return (
        rejected.groupBy("File", "Cheksum")
        .agg(
            F.count(F.lit(1)).alias("n_rejections"),
            F.count_if(F.coalesce(name_cited, F.lit(False))).alias("name_taken_rows"),
        )
        .where(F.col("n_rejections") >= 2)
    )


def ledger_duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Distinct full rows recorded more than once (nulls compare equal), with their copy count."""
    return (
        ledger.groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def ledger_monthly_outcomes(ledger: DataFrame) -> DataFrame:
    """Moves, rejections and moved bytes per UTC month of the traced files' modification time."""
    moved = F.col("State").startswith(MOVED_PREFIX)
    month = F.trunc(utc_date(parse_ledger_date("LastModifiedDate")), "month")
    return ledger.groupBy(month.alias("month")).agg(
        F.count_if(F.coalesce(moved, F.lit(False))).alias("n_moved"),
        F.count_if(F.coalesce(F.col("State").startswith(REJECTED_PREFIX), F.lit(False))).alias("n_rejected"),
        F.sum(F.when(moved, digits_only_size("Size"))).alias("n_bytes_moved"),
    )


def checksum_history(ledger: DataFrame) -> DataFrame:
    """Per checksum as stored: rows, distinct names, whether it ever moved, latest readable mtime."""
    return ledger.groupBy("Cheksum").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("File").alias("n_names"),
        F.coalesce(F.bool_or(F.col("State") == STATE_MOVED), F.lit(False)).alias("ever_moved"),
        F.max(parse_ledger_date("LastModifiedDate")).alias("last_modified"),
    )


def approx_distinct_checksums(ledger: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct checksums (HyperLogLog++) and the exact row count, in one pass."""
    return ledger.agg(
        F.approx_count_distinct("Cheksum", rsd=relative_error).alias("n_checksums"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def top_checksums(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most traced checksums with their row counts.

    Counts come from a partial (map-side) aggregation, and the top rows from a
    per-partition top-k merge, so neither the ledger nor the count table is
    sorted or gathered whole.
    """
    counts = ledger.groupBy(F.col("Cheksum").alias("checksum")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.orderBy(F.col("n_rows").desc(), F.col("checksum")).limit(k)


def success_missing_in_archive(ledger: DataFrame, archive_entries: DataFrame) -> DataFrame:
    """Successful moves (by File, Cheksum) whose File is not a file in the archive."""
    moved = (
        ledger.where(F.col("State") == STATE_MOVED)
        .groupBy("File", "Cheksum")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    archived = archive_entries.where(~F.col("is_dir")).select(F.col("name").alias("File")).distinct()
    return moved.join(archived, "File", "left_anti")


def archive_orphans(archive_entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Archive files whose name no successful ledger row records."""
    moved_names = ledger.where(F.col("State") == STATE_MOVED).select(F.col("File").alias("name")).distinct()
    return (
        archive_entries.where(~F.col("is_dir"))
        .join(moved_names, "name", "left_anti")
        .select("name", "length", "modification_time")
    )


def ledger_consistency(table_ledger: DataFrame, csv_records: DataFrame) -> DataFrame:
    """(File, State, Cheksum) triples counted differently by the table ledger and the CSV ledger."""
    keys = ["File", "State", "Cheksum"]
    t = table_ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_table"))
    c = csv_records.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_csv")).select(
        *[F.col(k).alias(f"_c_{k}") for k in keys], "n_csv"
    )
    cond = None
    for k in keys:
        part = t[k].eqNullSafe(c[f"_c_{k}"])
        cond = part if cond is None else cond & part
    joined = t.join(c, cond, "full_outer")
    return joined.select(
        *[F.coalesce(t[k], c[f"_c_{k}"]).alias(k) for k in keys],
        F.coalesce("n_table", F.lit(0)).cast("bigint").alias("n_table"),
        F.coalesce("n_csv", F.lit(0)).cast("bigint").alias("n_csv"),
    ).where(F.col("n_table") != F.col("n_csv"))


def archive_growth(ledger: DataFrame) -> DataFrame:
    """Files and bytes that audited moves archived per month, with totals up to each month.

    Rows with the same name and checksum are one archived file. Its size is the
    largest one recorded, and its month that of its earliest readable date. Files
    without a date stand first, in a month of null, so every total holds them.
    """
    files = ledger.where(F.col("State") == STATE_MOVED).groupBy("File", "Cheksum").agg(
        F.max(digits_only_size("Size")).alias("size"), F.min(parse_ledger_date("LastModifiedDate")).alias("dated")
    )
    months = files.groupBy(F.trunc(utc_date("dated"), "month").alias("month")).agg(
        F.count("*").alias("n_files"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("n_bytes"),
        F.count_if(F.col("size").isNull()).alias("n_unsized"),
    )
    # One row for each month, so a single task can add them up.
    so_far = Window.orderBy(F.asc_nulls_first("month"))
    return months.select(
        "*", F.sum("n_files").over(so_far).alias("total_files"), F.sum("n_bytes").over(so_far).alias("total_bytes")
    )


# Landing reports ---------------------------------------------------------------


def path_stems(entries: DataFrame) -> DataFrame:
    """Every entry's path with its stem (base name without the last extension)."""
    return entries.select("path", file_stem("path").alias("stem"))


def inventory_by_extension(listing: DataFrame) -> DataFrame:
    """Files, bytes and empty files per lower-cased extension ('' for none)."""
    return listing.groupBy(extension("name").alias("extension")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").cast("bigint").alias("n_bytes"),
        F.count_if(F.col("length") == 0).alias("n_empty"),
    )


def late_deliveries(listing: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``max_lag_hours`` after their own modification time."""
    lag_micros = F.unix_micros("landed_at") - F.unix_micros("modification_time")
    return listing.where(
        F.col("landed_at").isNotNull() & (lag_micros > F.lit(int(max_lag_hours * 3_600_000_000)))
    ).select("name", "modification_time", "landed_at", (lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours"))


def stem_collisions(listing: DataFrame) -> DataFrame:
    """Stems shared by two or more files, which a stem-tagged load would merge into one partition."""
    return (
        listing.groupBy(file_stem("name").alias("stem"))
        .agg(F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("name")).alias("names"))
        .where(F.col("n_files") >= 2)
    )


def duplicate_content_groups(listing_with_checksums: DataFrame) -> DataFrame:
    """Checksums held by two or more files: identical bytes under several names."""
    return (
        listing_with_checksums.groupBy("checksum")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("length").alias("length"),
            F.sort_array(F.collect_list("name")).alias("names"),
        )
        .where(F.col("n_files") >= 2)
    )


def size_quantiles(listing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile lengths, and the exact maximum."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return listing.agg(q.alias("q"), F.max("length").alias("max_length")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_length").cast("bigint").alias("max_length"),
    )


def renamed_resends(listing_with_checksums: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose checksum the ledger recorded under another name, with those names.

    Only ledger rows with a listed file's checksum are gathered, as one row per
    checksum (its distinct names in order and its row count), before they meet
    the listing. Each of many files with one checksum, such as empty markers,
    gets nearly all of its names, so these files are dealt over several tasks.
    """
    files = listing_with_checksums.select("name", "checksum")
    listed = files.groupBy("checksum").agg(F.ceil(F.count("*") / FILES_OF_A_TASK).cast("int").alias("parts"))
    per_checksum = (
        ledger.select(F.col("Cheksum").alias("checksum"), "File")
        .join(listed, "checksum")
        .groupBy("checksum", "parts")
        .agg(F.count(F.lit(1)).alias("n_ledger_rows"), F.sort_array(F.collect_set("File")).alias("_names"))
        .select("checksum", "n_ledger_rows", "_names", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    )
    crowded = F.broadcast(listed.where("parts > 1"))
    part = F.pmod(F.hash("name"), F.coalesce("parts", F.lit(1))).alias("part")
    dealt = files.join(crowded, "checksum", "left").select("name", "checksum", part)
    return (
        # Without a shuffle of both sides, all files with one checksum would stay in one task.
        dealt.hint("merge").join(per_checksum, ["checksum", "part"])
        .select("name", "checksum", F.array_remove("_names", F.col("name")).alias("previous_names"), "n_ledger_rows")
        .where(F.size("previous_names") > 0)
    )


def landing_backlog(classified: DataFrame, feed_globs: dict[str, str], as_of: dt.datetime) -> DataFrame:
    """Waiting files per feed and age, and how many of them an audited move will never take.

    ``classified`` has ``landed_at`` besides the columns of a classified listing.
    A file counts under every feed whose name pattern it matches, or under null.
    """
    matching = F.array_compact(F.array(*[F.when(name_matches("name", glob), F.lit(feed)) for feed, glob in feed_globs.items()]))
    waited = (F.unix_micros(F.lit(as_of)) - F.unix_micros("landed_at")) / 86_400_000_000
    age = (
        F.when(F.col("landed_at").isNull(), "unknown")
        .when(waited < 1, "under 1 day")
        .when(waited < 7, "1 to 7 days")
        .when(waited < 30, "7 to 30 days")
        .otherwise("30 days or more")
    )
    files = classified.select(F.explode_outer(matching).alias("feed"), age.alias("age"), "length", "admitted", "landed_at")
    return files.groupBy("feed", "age").agg(
        F.count("*").alias("n_files"),
        F.sum("length").alias("n_bytes"),
        F.count_if(~F.col("admitted")).alias("n_stuck"),
        F.min("landed_at").alias("oldest_landed_at"),
    )


def rejected_but_never_archived(classified: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files that every audited move rejects although their content is not in the archive.

    Their checksum has no successful ledger row, in whatever case it was written,
    and no waiting file with the same bytes is admitted. Empty files are left out.
    ``n_ledger_rows`` counts the ledger rows with the checksum.
    """
    stuck = classified.where(~F.col("admitted") & (F.col("checksum") != EMPTY_CHECKSUM))
    rescued = classified.where("admitted").select("checksum").distinct()
    history = ledger.groupBy(F.lower("Cheksum").alias("checksum")).agg(
        F.count("*").alias("rows"), F.bool_or(F.col("State") == STATE_MOVED).alias("moved")
    )
    return (
        stuck.join(rescued, "checksum", "left_anti")
        .join(history, "checksum", "left")
        .where(~F.coalesce("moved", F.lit(False)))
        .select("name", "checksum", "length", "name_taken", F.coalesce("rows", F.lit(0)).alias("n_ledger_rows"))
    )


def delivery_gaps(names: DataFrame, feed_globs: dict[str, str]) -> DataFrame:
    """Runs of days on which a feed delivered nothing: ``feed, first_day, last_day, n_days``.

    ``names`` has a ``name`` for each file ever seen, in any number of copies. A
    delivery of a feed matches its name pattern and starts with the feed, '_', its
    day as yyyyMMdd and '_'. The period runs from the first to the last day of any
    feed's deliveries. A feed without deliveries has one gap as long as the period;
    without any delivery at all there is no period and no gap.
    """
    name = F.col("name")
    found = []
    for feed, glob in feed_globs.items():
        day = F.substring(name, len(feed) + 2, 8)
        dated = name.startswith(feed + "_") & day.rlike("^[0-9]{8}$") & (F.substring(name, len(feed) + 10, 1) == "_")
        found.append(F.when(dated & name_matches(name, glob), F.struct(F.lit(feed).alias("feed"), day.alias("day"))))
    if not found:
        return names.sparkSession.createDataFrame([], "feed string, first_day date, last_day date, n_days bigint")
    days = names.select(F.inline(F.array_compact(F.array(*found)))).distinct()
    days = days.select("feed", F.try_to_date("day", "yyyyMMdd").alias("day")).where("day is not null")

    # The days around the period close the first and the last gap of each feed.
    period = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    edges = F.array(F.date_sub("first", 1), F.date_add("last", 1))
    feeds = F.array(*map(F.lit, feed_globs))
    around = period.select(F.explode(feeds).alias("feed"), edges.alias("edges")).select("feed", F.explode("edges").alias("day"))
    following = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    return (
        days.unionAll(around)
        .select("feed", F.date_add("day", 1).alias("first_day"), F.date_sub(following, 1).alias("last_day"))
        .where("first_day <= last_day")
        .withColumn("n_days", (F.datediff("last_day", "first_day") + 1).cast("bigint"))
    )


def disguised_resends(classified: DataFrame, known_checksums: DataFrame) -> DataFrame:
    """Admitted files that differ from known content only by line ends or a byte-order mark.

    ``classified`` has ``plain_checksums`` besides the columns of a classified
    listing (see :func:`~dropzone.sources.checksums.plain_checksums`); files for
    which it is null have no content and are left out. ``in_ledger`` tells whether
    the content was recorded in another form, and ``twins`` names the listed files,
    admitted or not, that hold it in other bytes. Files with neither are left out.
    """
    files = classified.where(F.col("plain_checksums").isNotNull()).withColumn("plain", F.col("plain_checksums")[0])
    forms = files.where("admitted").select("plain", F.explode("plain_checksums").alias("checksum")).distinct()
    recorded = forms.join(known_checksums, "checksum", "left_semi").select("plain").distinct()
    # Most content comes in one form only, so few names are gathered.
    several = files.groupBy("plain").agg(F.min("checksum").alias("a"), F.max("checksum").alias("b")).where("a < b")
    alike = files.join(several, "plain", "left_semi").groupBy("plain").agg(F.collect_list(F.struct("name", "checksum")).alias("alike"))
    others = F.filter("alike", lambda file: file["checksum"] != F.col("checksum"))
    names = F.sort_array(F.transform(others, lambda file: file["name"]))
    return (
        files.where("admitted")
        .join(recorded.withColumn("recorded", F.lit(True)), "plain", "left")
        .join(alike, "plain", "left")
        .select(
            "name",
            "checksum",
            F.coalesce("recorded", F.lit(False)).alias("in_ledger"),
            F.coalesce(names, F.array().cast("array<string>")).alias("twins"),
        )
        .where(F.col("in_ledger") | (F.size("twins") > 0))
    )
