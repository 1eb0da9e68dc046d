"""A whole ingestion run: audited move first, then load only what that run admitted.

:func:`load_missing` catches up where a load stopped or never ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone import filesystem
from dropzone.functions.paths import decoded_name, file_stem, name_matches
from dropzone.plans.load import load_files, scan_and_tag
from dropzone.plans.traced_move import TracedMove
from dropzone.sinks.parquet import add_partitions, read_partitioned
from dropzone.sources.feeds import FeedSettings

LOADING_MARK = "_LOADING"


def admitted_names(job: TracedMove, run_dir: str, settings: FeedSettings) -> DataFrame:
    """``File``, the names of a feed's files that a run admitted."""
    return job.decisions(run_dir).where(F.col("admitted") & name_matches("File", settings.name_glob)).select("File")


def load_missing(job: TracedMove, run_dir: str, settings: FeedSettings, output_dir: str) -> DataFrame:
    """Load a run's admitted feed files that a partitioned dataset lacks; return the rows this added.

    A file is missing if the dataset has no partition for its stem. It is read
    from the archive, and its partition appears whole, so a call after a stop
    loads exactly what is still missing and a call after that adds nothing.
    Existing partitions are not touched. The dataset may not exist yet.
    """
    spark = job.spark
    missing = admitted_names(job, run_dir, settings)
    schema = scan_and_tag(spark, settings, []).schema
    if filesystem.path_exists(output_dir):
        loaded = read_partitioned(spark, output_dir, schema, settings.partition_column)
        stems = loaded.select(decoded_name(settings.partition_column).alias("stem")).distinct()
        missing = missing.join(stems, file_stem("File") == F.col("stem"), "left_anti")
    # The run's admitted file names are bounded by one run's listing.
    found = [row.File for row in missing.collect()]
    rows = scan_and_tag(spark, settings, [filesystem.child(job.archive_dir, name) for name in found])
    if not found:
        return rows
    add_partitions(rows, settings.partition_column, output_dir)
    added = read_partitioned(spark, output_dir, schema, settings.partition_column)
    names = spark.createDataFrame([(name,) for name in found], "File string").select(file_stem("File").alias("stem"))
    return added.join(F.broadcast(names), decoded_name(settings.partition_column) == F.col("stem"), "left_semi")


def ingest_admitted(job: TracedMove, settings: FeedSettings, output_dir: str) -> DataFrame:
    """Run (or finish) a traced move, then load the feed files it admitted from the archive.

    Files rejected for their name or checksum, and files that were already in
    the archive before the run, are not loaded even when their names match
    the feed. Admitted files with equal bytes each load under their own
    stem. Returns the loaded output read back.

    The run counts as complete only when its load is: a call after a stop
    loads the same files. ``output_dir`` must hold no data before the run; if a
    stop left it with part of the load, the next call needs another folder.
    """
    spark = job.spark
    pending = job.pending_runs()
    run_dir = pending[0] if pending else job.plan()
    job.apply(run_dir)
    # The run's admitted file names are bounded by one run's listing.
    paths = [filesystem.child(job.archive_dir, row["File"]) for row in admitted_names(job, run_dir, settings).collect()]
    mark = f"{run_dir}/{LOADING_MARK}"
    started = filesystem.path_exists(mark)
    if started and filesystem.path_exists(f"{output_dir}/_SUCCESS"):
        schema = scan_and_tag(spark, settings, paths).schema
        loaded = read_partitioned(spark, output_dir, schema, settings.partition_column)
    else:
        if any(not name.startswith(("_", ".")) for name, _ in filesystem.list_names(output_dir)):
            raise FileExistsError(f"{output_dir} already holds data")
        if not started:
            filesystem.write_text(mark, output_dir)
        loaded = load_files(spark, settings, paths, output_dir, mode="append")
    job.finish(run_dir)
    return loaded
