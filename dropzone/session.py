"""Session settings and shared working folders.

Jobs that save intermediate state (run decisions, staged outputs) write it
under the shared folder that the cluster names in ``spark.checkpoint.dir``,
never on a machine-local temporary disk, so that any executor and a restarted
driver can read it back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from dropzone import filesystem

# Settings the jobs are written for: adaptive execution (coalescing, skew
# splitting), UTC session time, Arrow transfer for Python stages, no UI, and
# no speculative duplicates of tasks that move files.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dropzone", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, as configured or as set on the context."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root, created empty."""
    path = f"{shared_root(spark)}/dropzone-{label}-{uuid.uuid4().hex[:12]}"
    filesystem.ensure_dir(path)
    return path


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Queries that run within pass at most ``rows`` rows to Python at once, so that whole texts or files take little memory."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Readers made within look up many files or folders in a few tasks for each core, not in one task for each of them."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)
